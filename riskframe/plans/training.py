"""Training jobs: splits, imputation, baselines, boosted trees, packaging and comparison.

The labelled rows joined to their split are written once per job
(``materialize``); every fit, tuning pass and evaluation reads that table.
Training rows are hash-partitioned and sorted by key before fitting, so a
seeded fit gives the same model whatever layout the inputs had.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import presets as P
from riskframe.operators import explain, metrics, preprocess, splits as sp, trees, training
from riskframe.operators.cohort import labelled_rows
from riskframe.operators.profile import training_data_hash
from riskframe.plans.cohort import labelled_table
from riskframe.session import materialize, run_dir
from riskframe.sources.bundles import BUNDLE_SCHEMA, publish_bundles

ROWS_PER_TRAIN_PARTITION = 50_000


def per_variant(work: Callable[[str, Sequence[str]], object],
                feature_sets: Mapping[str, Sequence[str]] = P.FEATURE_SETS) -> list:
    """Run independent per-variant pipelines as concurrent Spark jobs, in variant order.

    Boosting runs one small job per tree level; two variants in flight keep
    the executors busy instead of waiting on job scheduling.
    """
    with ThreadPoolExecutor(max_workers=len(feature_sets)) as pool:
        futures = [pool.submit(work, v, f) for v, f in feature_sets.items()]
        return [f.result() for f in futures]


def _partitions(spark: SparkSession, n_rows: int) -> int:
    """From the row count alone, so that fitted trees don't depend on the cluster."""
    return max(1, math.ceil(n_rows / ROWS_PER_TRAIN_PARTITION))


def make_splits(spark: SparkSession, root: str, store: str | None = None,
                force: bool = False, stats_out: str | None = None) -> DataFrame:
    """Seeded stratified 70/15/15 split of labelled adults, stored and reused.

    An existing split at ``store`` is reused and never overwritten unless
    ``force``; per-split counts and positive rates go to ``stats_out`` (a new shared folder
    by default).
    """
    labelled = labelled_table(spark, root)
    path = store or run_dir(spark, "splits")
    out = sp.ensure_splits(spark, labelled, path, force=force)
    sp.split_stats(labelled, out).coalesce(1).write.json(
        stats_out or run_dir(spark, "split_stats"))
    return out


def split_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows, positives and positive rate per split and over all labelled rows."""
    labelled = labelled_table(spark, root)
    return sp.split_stats(labelled, sp.make_splits(labelled))


def modelling_rows(spark: SparkSession, root: str, splits: DataFrame | None = None) -> DataFrame:
    """Labelled adults with their split and label ``y``, written once for the job."""
    labelled = labelled_table(spark, root)
    s = splits if splits is not None else sp.make_splits(labelled)
    rows = labelled_rows(labelled).join(s.hint("merge"), P.KEY).withColumn("y", F.col(P.LABEL).cast("int"))
    return materialize(rows, "modelling_rows")


def _train(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("split") == "train")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Positive weight and balanced class weights from the training split."""
    return sp.class_weights(_train(modelling_rows(spark, root)))


def seeded_sample(spark: SparkSession, root: str, n: int = P.IMPORTANCE_SAMPLE) -> DataFrame:
    """Seeded sample of min(n, rows) training and validation keys."""
    rows = modelling_rows(spark, root).filter(F.col("split").isin("train", "val"))
    return sp.seeded_sample(rows, n)


def _imputer_table(spark: SparkSession, root: str, exact: bool) -> DataFrame:
    train = _train(modelling_rows(spark, root))
    out = []
    for variant, feats in P.FEATURE_SETS.items():
        out += preprocess.imputer_rows(preprocess.fit_imputer(train, variant, feats, exact=exact))
    return spark.createDataFrame(out, preprocess.IMPUTER_SCHEMA)


def imputer_fit(spark: SparkSession, root: str) -> DataFrame:
    """Training medians, missing-value flags and input order per feature set."""
    return _imputer_table(spark, root, exact=True)


def imputer_fit_approx(spark: SparkSession, root: str) -> DataFrame:
    """As imputer_fit, with approximate medians for inputs too large to sort."""
    return _imputer_table(spark, root, exact=False)


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Training mean and population deviation of every imputed model input."""
    train = _train(modelling_rows(spark, root))
    out = []
    for variant, feats in P.FEATURE_SETS.items():
        imp = preprocess.fit_imputer(train, variant, feats)
        sc = preprocess.fit_scaler(train.select(*imp.input_columns()), variant, imp.feature_order)
        out += [(variant, f, m, s) for f, m, s in sc.stats]
    return spark.createDataFrame(out, "variant string, feature string, mean double, scale double")


# ------------------------------------------------------------- fitting
@dataclass
class FittedBoosted:
    variant: str
    imputer: preprocess.Imputer
    inputs: tuple[str, ...]
    nodes: list
    ensemble: trees.CompiledEnsemble


def _training_frame(train: DataFrame, imp: preprocess.Imputer, inputs: Sequence[str],
                    weight: F.Column, n_rows: int) -> DataFrame:
    data = train.select(P.KEY, F.col("y").cast("double").alias("y"), weight.alias("w"),
                        *imp.input_columns(inputs))
    data = data.repartition(_partitions(train.sparkSession, n_rows), P.KEY) \
        .sortWithinPartitions(P.KEY)
    return training.assemble(data, inputs).persist(StorageLevel.MEMORY_AND_DISK)


def fit_boosted(spark: SparkSession, rows: DataFrame, variant: str, features: Sequence[str],
                workdir: str, inputs: Sequence[str] | None = None,
                params: Mapping = P.BOOSTED_PARAMS) -> FittedBoosted:
    """Impute on train, fit weighted boosted trees, export and compile their node table."""
    train = _train(rows)
    imp = preprocess.fit_imputer(train, variant, features)
    use = tuple(inputs or imp.feature_order)
    cw = sp.class_weights(train.select(F.col("y").alias(P.LABEL))).collect()[0]
    weight = F.when(F.col("y") == 1, F.lit(float(cw["pos_weight"]))).otherwise(F.lit(1.0))
    data = _training_frame(train, imp, use, weight, cw["negatives"] + cw["positives"])
    model = training.boosted_classifier(params).fit(data)
    data.unpersist()
    nodes = training.export_boosted_trees(spark, model, use, f"{workdir}/{variant}_{len(use)}_gbt")
    node_rows = nodes.collect()  # n_trees * 2^(depth+1) rows at most
    ens = trees.compile_ensemble(variant, use, 0.0, node_rows)
    return FittedBoosted(variant, imp, use, node_rows, ens)


def boosted_vectors(rows: DataFrame, fitted: FittedBoosted) -> DataFrame:
    """(variant, seqn, y, split, features) as a fitted boosted model takes them."""
    return rows.select(F.lit(fitted.variant).alias("variant"), P.KEY, "y", "split",
                       fitted.imputer.vector(fitted.inputs).alias("features"))


def score_boosted(rows: DataFrame, fitted: FittedBoosted) -> DataFrame:
    """(variant, seqn, y, split, features, p) under a fitted boosted model."""
    scored = trees.score_vectors(boosted_vectors(rows, fitted), {fitted.variant: fitted.ensemble}, explain=False)
    return scored.withColumnRenamed("probability", "p")


def _balanced_weight(train: DataFrame) -> tuple[F.Column, float, int]:
    cw = sp.class_weights(train.select(F.col("y").alias(P.LABEL))).collect()[0]
    w0 = float(cw["weight_0"] or 0.0)
    w1 = float(cw["weight_1"] or 0.0)
    total = w0 * cw["negatives"] + w1 * cw["positives"]
    n = cw["negatives"] + cw["positives"]
    return F.when(F.col("y") == 1, F.lit(w1)).otherwise(F.lit(w0)), total, n


def fit_predict_logistic(rows: DataFrame, variant: str, features: Sequence[str]) -> DataFrame:
    """Imputed, standardised, class-balanced logistic model; test-split probabilities."""
    train = _train(rows)
    imp = preprocess.fit_imputer(train, variant, features)
    sc = preprocess.fit_scaler(train.select(*imp.input_columns()), variant, imp.feature_order)
    weight, total, n = _balanced_weight(train)

    def frame(df: DataFrame) -> DataFrame:
        x = df.select(P.KEY, "y", "split", weight.alias("w"), *imp.input_columns())
        return x.select(P.KEY, F.col("y").cast("double").alias("y"), "split", "w", *sc.columns())

    data = training.assemble(frame(train).repartition(_partitions(rows.sparkSession, n), P.KEY)
                             .sortWithinPartitions(P.KEY), imp.feature_order) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    model = training.logistic_classifier(total).fit(data)
    data.unpersist()
    test = training.assemble(frame(rows.filter(F.col("split") == "test")), imp.feature_order)
    out = training.positive_probability(model.transform(test), "p")
    return out.select(F.lit(variant).alias("variant"), P.KEY, F.col("y").cast("int").alias("y"), "p")


def fit_predict_forest(rows: DataFrame, variant: str, features: Sequence[str]) -> DataFrame:
    """Imputed, class-balanced random forest; test-split probabilities."""
    train = _train(rows)
    imp = preprocess.fit_imputer(train, variant, features)
    weight, _, n = _balanced_weight(train)
    data = _training_frame(train, imp, imp.feature_order, weight, n)
    model = training.forest_classifier().fit(data)
    data.unpersist()
    test = rows.filter(F.col("split") == "test").select(P.KEY, "y", *imp.input_columns())
    out = training.positive_probability(model.transform(training.assemble(test, imp.feature_order)), "p")
    return out.select(F.lit(variant).alias("variant"), P.KEY, F.col("y").cast("int").alias("y"), "p")


def _tuned(rows_scored: DataFrame, min_recall: float = P.MIN_RECALL, policy: str = "packaged"):
    val = rows_scored.filter(F.col("split") == "val")
    pick = metrics.pick_threshold(val, ["variant"], [policy], min_recall).collect()[0]
    return float(pick["threshold"]), pick["selection_method"], float(pick["recall"])


def _test_metrics(scored: DataFrame, threshold: float) -> DataFrame:
    test = scored.filter(F.col("split") == "test")
    return metrics.metrics_summary(test, ["variant"], F.lit(threshold))


# ----------------------------------------------------------------- jobs
def train_boosted(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Weighted boosted trees per feature set; test-split probabilities.

    The fitted trees are stored as node-table rows under ``out_dir``.
    """
    rows = modelling_rows(spark, root)
    work = out_dir or run_dir(spark, "train_boosted")

    def one(variant: str, feats: Sequence[str]) -> DataFrame:
        fit = fit_boosted(spark, rows, variant, feats, work)
        spark.createDataFrame(fit.nodes).write.parquet(f"{work}/{variant}_trees")
        return score_boosted(rows.filter(F.col("split") == "test"), fit) \
            .select("variant", P.KEY, F.col("p").alias("probability"))

    parts = per_variant(one)
    return materialize(parts[0].unionByName(parts[1]), "train_boosted")


def train_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Class-balanced logistic baseline per feature set; test-split probabilities."""
    rows = modelling_rows(spark, root)
    parts = per_variant(lambda v, f: fit_predict_logistic(rows, v, f))
    return materialize(parts[0].unionByName(parts[1]), "train_logistic") \
        .select("variant", P.KEY, F.col("p").alias("probability"))


def train_forest(spark: SparkSession, root: str) -> DataFrame:
    """Class-balanced random forest baseline per feature set; test-split probabilities."""
    rows = modelling_rows(spark, root)
    parts = per_variant(lambda v, f: fit_predict_forest(rows, v, f))
    return materialize(parts[0].unionByName(parts[1]), "train_forest") \
        .select("variant", P.KEY, F.col("p").alias("probability"))


METRIC_COLUMNS = ["auroc", "pr_auc", "precision", "recall", "f1", "brier_score",
                  "tn", "fp", "fn", "tp"]


def _importance(rows: DataFrame, fit: FittedBoosted, splits: Sequence[str] = ("train", "val")) -> DataFrame:
    """Mean absolute contribution per input over all rows of the given splits."""
    pool = rows.filter(F.col("split").isin(*splits))
    return explain.shap_importance(boosted_vectors(pool, fit), {fit.variant: fit.ensemble})


def train_and_package(spark: SparkSession, root: str, out_dir: str | None = None,
                      revision: str = "unknown", params: Mapping = P.BOOSTED_PARAMS) -> DataFrame:
    """Per feature set: fit, tune on val, evaluate on test and package a bundle.

    Writes under ``out_dir``: a store of ``bundles`` with one more version, and
    per-variant metrics, model card and importance report, and split stats.
    """
    out = out_dir or run_dir(spark, "package")
    labelled = labelled_table(spark, root)
    splits = sp.ensure_splits(spark, labelled, f"{out}/splits")
    rows = modelling_rows(spark, root, splits)
    sp.split_stats(labelled, splits).coalesce(1).write.json(f"{out}/split_stats.json")
    fingerprint = training_data_hash(labelled).collect()[0]["fingerprint"]
    counts = {r["split"]: r["n"] for r in rows.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = labelled.count()

    def one(variant: str, feats: Sequence[str]):
        fit = fit_boosted(spark, rows, variant, feats, out, params=params)
        scored = materialize(score_boosted(rows, fit), f"scored_{variant}")
        thr, method, _ = _tuned(scored)
        m = _test_metrics(scored, thr).collect()[0].asDict()
        _importance(rows, fit).orderBy("rank").drop("variant").coalesce(1).write \
            .option("header", True).csv(f"{out}/{variant}_shap_importance.csv")
        metric_doc = {k: m[k] for k in METRIC_COLUMNS}
        spark.createDataFrame([json.dumps(metric_doc)], "string").coalesce(1).write.text(
            f"{out}/{variant}_metrics.json")
        card = {"model_id": f"{variant}-gbt-{params['n_trees']}x{params['max_depth']}",
                "timestamp": datetime.now(timezone.utc).isoformat(), "revision": revision,
                "dataset_fingerprint": fingerprint,
                "rows": {"total": total, "labeled": sum(counts.values()),
                         "train": counts.get("train", 0), "val": counts.get("val", 0),
                         "test": counts.get("test", 0)},
                "metrics": metric_doc}
        spark.createDataFrame([json.dumps(card)], "string").coalesce(1).write.text(
            f"{out}/{variant}_model_card.json")
        imp = fit.imputer
        bundle = (variant, card["model_id"], list(imp.base_features), list(imp.feature_order),
                  [(f, v) for f, v in imp.medians], list(imp.indicator_features), thr,
                  P.MIN_RECALL, method, P.LOW_LT, P.MEDIUM_LT, 0.0,
                  [tuple(r) for r in fit.nodes], datetime.now(timezone.utc), fingerprint)
        result = (variant, counts.get("train", 0), counts.get("val", 0), counts.get("test", 0),
                  thr, method, *[m[k] for k in METRIC_COLUMNS])
        return bundle, result

    done = per_variant(one)
    bundles = [b for b, _ in done]
    results = [r for _, r in done]
    publish_bundles(spark.createDataFrame(bundles, BUNDLE_SCHEMA), f"{out}/bundles")
    return spark.createDataFrame(results, (
        "variant string, n_train long, n_val long, n_test long, threshold double, "
        "selection_method string, auroc double, pr_auc double, precision double, recall double, "
        "f1 double, brier_score double, tn long, fp long, fn long, tp long"))


def _boosted_row(spark, rows, variant, feats, work, inputs=None):
    fit = fit_boosted(spark, rows, variant, feats, work, inputs=inputs)
    scored = materialize(score_boosted(rows, fit), f"scored_{variant}_{len(fit.inputs)}")
    thr, _, _ = _tuned(scored)
    m = _test_metrics(scored, thr).collect()[0].asDict()
    return fit, thr, m


def retrain_top_features(spark: SparkSession, root: str, n: int = P.TOP_FEATURES) -> DataFrame:
    """Refit boosted trees on the n most important inputs, retune and evaluate on test."""
    rows = modelling_rows(spark, root)
    work = run_dir(spark, "retrain")

    def one(variant: str, feats: Sequence[str]):
        fit = fit_boosted(spark, rows, variant, feats, work)
        top = [r["feature"] for r in explain.select_top_features(_importance(rows, fit), n)
               .orderBy("rank").collect()]
        refit, thr, m = _boosted_row(spark, rows, variant, feats, work, inputs=top)
        return (variant, list(refit.inputs), len(refit.inputs), thr,
                *[m[k] for k in METRIC_COLUMNS])

    out = per_variant(one)
    return spark.createDataFrame(out, (
        "variant string, inputs array<string>, n_inputs int, threshold double, auroc double, "
        "pr_auc double, precision double, recall double, f1 double, brier_score double, "
        "tn long, fp long, fn long, tp long"))


def base_inputs(ranked: Sequence[str], n: int = P.TOP_FEATURES, least: int = P.LEAST_BASE_INPUTS) -> list[str]:
    """The base features among the first ``n`` ranked inputs, without missing-value flags."""
    kept = [f for f in ranked[:n] if not f.endswith("_missing")]
    if len(kept) < least:
        raise ValueError(f"only {len(kept)} base features among the {n} most important inputs; at least {least} are needed")
    return kept


def refit_base_inputs(spark: SparkSession, root: str, params: Mapping = P.REFIT_PARAMS) -> DataFrame:
    """The core boosted model beside one fitted on its most important base features only, on test.

    Importance is taken over the training rows. Both thresholds are tuned on val.
    """
    rows = modelling_rows(spark, root)
    work = run_dir(spark, "refit")

    def evaluated(model: str, features: Sequence[str]) -> tuple[FittedBoosted, tuple]:
        fit = fit_boosted(spark, rows, "core", features, f"{work}/{model}", params=params)
        scored = materialize(score_boosted(rows, fit), f"scored_{model}")
        threshold, _, _ = _tuned(scored, policy="notebook")
        m = _test_metrics(scored, threshold).first()
        return fit, (model, list(features), len(features), threshold, *[m[k] for k in METRIC_COLUMNS])

    full, first = evaluated("full", P.FEATURE_SETS["core"])
    ranked = [r["feature"] for r in _importance(rows, full, ["train"]).orderBy("rank").collect()]
    _, second = evaluated("top", base_inputs(ranked))
    return spark.createDataFrame([first, second], (
        "model string, features array<string>, n_features int, threshold double, auroc double, pr_auc double, "
        "precision double, recall double, f1 double, brier_score double, tn long, fp long, fn long, tp long"))


def compare_models(spark: SparkSession, root: str, out_dir: str | None = None,
                   n_top: int = P.TOP_FEATURES) -> DataFrame:
    """Logistic, forest, boosted and reduced boosted models per feature set, on test.

    The comparison report is written as CSV under ``out_dir``.
    """
    rows = modelling_rows(spark, root)
    work = out_dir or run_dir(spark, "compare")

    def baselines(variant: str, feats: Sequence[str]) -> list:
        res = []
        for name, fn in (("logistic", fit_predict_logistic), ("forest", fit_predict_forest)):
            pred = materialize(fn(rows, variant, feats), f"{name}_{variant}")
            m = metrics.metrics_summary(pred, ["variant"], F.lit(P.BASELINE_THRESHOLD)).collect()[0]
            res.append((variant, name, P.BASELINE_THRESHOLD, *[m[k] for k in METRIC_COLUMNS]))
        return res

    def boosted(variant: str, feats: Sequence[str]) -> list:
        fit, thr, m = _boosted_row(spark, rows, variant, feats, work)
        top = [r["feature"] for r in explain.select_top_features(_importance(rows, fit), n_top)
               .orderBy("rank").collect()]
        _, thr2, m2 = _boosted_row(spark, rows, variant, feats, work, inputs=top)
        return [(variant, "boosted", thr, *[m[k] for k in METRIC_COLUMNS]),
                (variant, "boosted_top", thr2, *[m2[k] for k in METRIC_COLUMNS])]

    def one(variant: str, feats: Sequence[str]):
        # the baselines do not wait for the boosted chain
        with ThreadPoolExecutor(max_workers=2) as pool:
            base = pool.submit(baselines, variant, feats)
            chain = pool.submit(boosted, variant, feats)
            return base.result() + chain.result()

    out = [r for rs in per_variant(one) for r in rs]
    table = spark.createDataFrame(out, (
        "feature_set string, model string, threshold double, auroc double, pr_auc double, "
        "precision double, recall double, f1 double, brier_score double, tn long, fp long, "
        "fn long, tp long"))
    table.coalesce(1).write.option("header", True).csv(f"{work}/comparison.csv")
    return table
