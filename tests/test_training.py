"""Fitted boosted trees exported to the node table score like the fitted model."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe import presets as P
from riskframe.operators import trees
from riskframe.plans import models, training as jobs
from riskframe.sources.bundles import current_bundles, publish_bundles, versions


FEW = dict(P.BOOSTED_PARAMS, n_trees=4, max_depth=3)


def test_packaged_bundles_are_published_and_score(spark, sf001, scratch):
    table = {r.variant: r for r in jobs.train_and_package(spark, sf001, out_dir=f"{scratch}/out", params=FEW).collect()}
    assert set(table) == {"core", "enhanced"}
    for r in table.values():
        assert r.tn + r.fp + r.fn + r.tp == r.n_test and r.n_train > r.n_test >= r.n_val
        assert all(0 <= r[k] <= 1 for k in ("auroc", "pr_auc", "precision", "recall", "f1", "brier_score", "threshold"))
        assert r.auroc > 0.7
    store = f"{scratch}/out/bundles"
    packaged = models.load_packaged(spark, current_bundles(spark, store))
    vectors = models._adult_vectors(spark, sf001, packaged)
    scored = trees.score_vectors(vectors, packaged.ensembles)
    assert scored.where("probability IS NULL").count() == 0 and scored.select("probability").distinct().count() > 10

    # a writer that stops before publishing changes nothing for readers
    bundles = models.bundles_table(spark, current_bundles(spark, store))
    bundles.limit(0).write.parquet(f"{store}/versions/000000002-stopped/model_bundles.parquet")
    assert len(models.load_packaged(spark, current_bundles(spark, store)).rows) == 2
    folder = publish_bundles(bundles.where("variant = 'core'"), store)
    assert folder == current_bundles(spark, store) and len(versions(spark, store)) == 2
    assert [r["variant"] for r in models.load_packaged(spark, folder).rows] == ["core"]
    with pytest.raises(FileNotFoundError):
        current_bundles(spark, f"{scratch}/nothing")


def test_refit_on_base_features(spark, sf001):
    full, top = jobs.refit_base_inputs(spark, sf001, params=FEW).collect()
    assert (full.model, top.model) == ("full", "top") and set(top.features) <= set(full.features)
    assert 5 <= top.n_features <= 10 and round(top.threshold / 0.002, 6).is_integer()
    assert full.tn + full.fp + full.fn + full.tp == top.tn + top.fp + top.fn + top.tp


def test_refit_needs_five_base_features():
    flags = [f"{c}_missing" for c in "abcdefgh"]
    assert jobs.base_inputs(["a", *flags[:2], "b", "c", "d", "e"]) == list("abcde")
    with pytest.raises(ValueError):
        jobs.base_inputs([*flags, *"abcde"])


def test_baselines_rank_patients(spark, sf001):
    rows = jobs.modelling_rows(spark, sf001)
    test = {r.seqn: r.y for r in rows.where("split = 'test'").collect()}
    found = jobs.fit_predict_logistic(rows, "core", P.FEATURE_SETS["core"]).collect()
    assert {r.seqn for r in found} == set(test)
    sick, well = ([r.p for r in found if r.y == y] for y in (1, 0))
    assert np.mean(sick) > np.mean(well) + 0.1
