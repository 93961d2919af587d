"""Profiles on rows with known answers, and reports of jobs that build on each other."""

import csv
import glob
import json
import math
import statistics

import pytest
from pyspark.sql import functions as F

from riskframe import presets as P
from riskframe.operators import preprocess, profile, scoring
from riskframe.plans import guidelines, models, requests
from riskframe.sources.tables import load_table


def test_profiles_of_known_rows(spark):
    df = spark.createDataFrame([(1, 2.0, None), (1, None, None), (3, 8.0, None), (None, -1.0, 5.0)], "k long, a double, b double")
    assert [tuple(r) for r in profile.missingness_profile(df).orderBy("rank").collect()] == [("b", 75.0, 1), ("a", 25.0, 2), ("k", 25.0, 3)]
    assert {tuple(r) for r in profile.feature_ranges(df, {"one": ["a"], "two": ["a", "b"]}).collect()} == {
        ("one", "a", -1.0, 8.0), ("two", "a", -1.0, 8.0), ("two", "b", 5.0, 5.0)}
    assert [tuple(r) for r in profile.duplicate_keys({"t": (df, "k"), "u": (df.limit(0), "k")}).collect()] == [("t", 1, 2)]


def test_imputing_and_scaling_known_rows(spark):
    train = spark.createDataFrame([(1, 2.0, 1.0), (2, 4.0, None), (3, 9.0, 1.0)], f"{P.KEY} long, a double, b double")
    imputer = preprocess.fit_imputer(train, "v", ["a", "b"])
    rows = preprocess.impute_apply(spark.createDataFrame([(7, None, None), (8, 1.0, 0.0)], train.schema), [imputer])
    assert {r[P.KEY]: r.features for r in rows.collect()} == {7: [4.0, 1.0, 1.0], 8: [1.0, 0.0, 0.0]}
    scaler = preprocess.fit_scaler(train.select(*imputer.input_columns()), "v", imputer.feature_order)
    assert scaler.stats == (("a", 5.0, pytest.approx(statistics.pstdev([2, 4, 9]))), ("b", 1.0, 1.0),
                            ("b_missing", pytest.approx(1 / 3), pytest.approx(math.sqrt(2) / 3)))


def test_unreadable_parquet_falls_back_to_csv(spark, scratch):
    for name in ("t.parquet", "alone.parquet"):
        with open(f"{scratch}/{name}", "w") as f:
            f.write("not parquet")
    with open(f"{scratch}/t.csv", "w") as f:
        f.write("a,b\n1,x\n")
    assert [tuple(r) for r in load_table(spark, f"{scratch}/t.parquet").collect()] == [(1, "x")]
    with pytest.raises(Exception):
        load_table(spark, f"{scratch}/alone.parquet")


def test_type_and_range_errors_apart(spark, sf001):
    prepared = requests.prepared_requests(spark, sf001, reuse=True)
    types = {r.log_id: r.errors for r in scoring.validate_types(prepared).collect()}
    ranges = {r.log_id: r.errors for r in scoring.validate_ranges(prepared).collect()}
    assert any(types.values()) and any(ranges.values())
    for row in prepared.select("log_id", "validation_errors").collect():
        merged = {(e.field, e.issue) for e in row.validation_errors}
        assert {(e.field, e.issue) for e in types[row.log_id]} == {x for x in merged if x[1] != "out_of_range"}
        assert {x for x in merged if x[1] == "out_of_range"} <= {(e.field, e.issue) for e in ranges[row.log_id]}


def test_reports_hold_what_the_jobs_return(spark, sf001, scratch):
    table = {r.variant: r for r in models.metrics_summary(spark, sf001, out_dir=f"{scratch}/metrics").collect()}
    for variant, row in table.items():
        (path,) = glob.glob(f"{scratch}/metrics/{variant}_metrics.json/part-*.json")
        assert json.loads(open(path).read())["auroc"] == row.auroc
    ranked = models.shap_importance(spark, sf001, out_dir=f"{scratch}/shap").where("variant = 'core'").orderBy("rank").collect()
    (path,) = glob.glob(f"{scratch}/shap/core_shap_importance.csv/part-*.csv")
    assert [r["feature"] for r in csv.DictReader(open(path))] == [r.feature for r in ranked]
    top = models.select_top_features(spark, sf001).where("variant = 'core'").orderBy("rank").collect()
    assert [r.feature for r in top] == [r.feature for r in ranked[:P.TOP_FEATURES]]
    parts = models.model_comparison(spark, sf001).where("variant = 'core'").collect()
    assert {r.split for r in parts} == {"train", "val", "test"}
    assert sum(r.tp for r in parts) == table["core"].tp and sum(r.fp for r in parts) == table["core"].fp


def test_briefs_join_risk_and_citations(spark, sf001):
    briefs = {r.log_id: r for r in guidelines.clinical_brief(spark, sf001).collect()}
    scored = {r.log_id: r for r in requests.score_requests(spark, sf001).collect()}
    assert set(briefs) == set(scored)
    for log_id, row in scored.items():
        brief = briefs[log_id]
        assert (brief.status, brief.risk_probability, brief.top_factors) == (row.status, row.risk_probability, row.top_factors)
        if row.status == "scored":
            assert brief.warnings[:len(row.warnings)] == row.warnings and len(brief.citations) <= P.RETRIEVE_K
            assert brief.citations or len(brief.warnings) == len(row.warnings) + 1
    queries = guidelines.risk_query(spark, sf001).collect()
    assert {r.log_id for r in queries} == {i for i, r in scored.items() if r.status == "scored"}
    for row in queries[:50]:
        risk = scored[row.log_id]
        assert row.query.startswith("bmi:") and row.query.endswith(" ".join([risk.risk_label, *(f.feature for f in risk.top_factors)]))
