"""Cohort and profile jobs against DuckDB statements of the same results."""

import duckdb
import pytest
from pyspark.sql import functions as F

from riskframe.plans import cohort, guidelines, models, profiles, requests, training
from riskframe.plans.reference_sql import ORACLE

JOBS = {
    "build_features": cohort.build_features,
    "usfli_labels": cohort.usfli_labels,
    "build_labels": cohort.build_labels,
    "label_summary": cohort.label_summary,
    "missingness_profile": profiles.missingness_profile,
    "feature_ranges": profiles.feature_ranges,
    "duplicate_keys": profiles.duplicate_keys,
    "parse_requests": requests.parse_requests,
    "row_completeness": requests.row_completeness,
    "convert_units": requests.convert_units,
    "validate_requests": requests.validate_requests,
    "route_variant": requests.route_variant,
    "map_features": requests.map_features,
    "build_query": guidelines.build_query,
    "class_weights": training.class_weights,
    "split_stats": training.split_stats,
    "data_overview": profiles.data_overview,
}
TABLES = ["p_demo", "p_bmx", "p_biopro", "p_cbc", "p_hdl", "p_trigly", "p_glu", "p_alq", "p_paq",
          "request_log"]


def test_every_reference_statement_has_a_job():
    assert set(JOBS) == set(ORACLE)


def _plain(x):
    if isinstance(x, float):
        return round(x, 9)
    if isinstance(x, dict):
        return tuple(_plain(v) for v in x.values())
    if isinstance(x, (list, tuple)):
        return tuple(_plain(v) for v in x)
    return x


def _norm(rows):
    out = [tuple(_plain(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    expected = con.execute(ORACLE[name]).fetchall()
    got = [tuple(r) for r in JOBS[name](spark, root).collect()]
    assert _norm(got) == _norm(expected)


def test_feature_job_writes_parquet_and_csv(spark, sf001, scratch):
    out = cohort.build_features(spark, sf001, out_dir=scratch)
    csv = spark.read.option("header", True).csv(f"{scratch}/features.csv")
    assert csv.count() == out.count()
    assert csv.columns == out.columns


def test_missing_module_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError, match="p_demo"):
        cohort.feature_table(spark, scratch)


def test_fingerprint_is_short_hex_of_labelled_rows(spark, sf001):
    row = models.dataset_fingerprint(spark, sf001).collect()[0]
    assert len(row.fingerprint) == 12 and int(row.fingerprint, 16) >= 0
    labelled = cohort.labelled_adults(spark, sf001).count()
    assert row.rows_hashed == min(labelled, 5000)


def test_data_overview_sections(spark, sf001):
    rows = profiles.data_overview(spark, sf001).collect()
    sections = {r.section for r in rows}
    assert sections == {"counts", "missing_pct", "min_core", "max_core", "min_enhanced",
                        "max_enhanced"}
    counts = {r.name: r.value for r in rows if r.section == "counts"}
    summary = cohort.label_summary(spark, sf001).collect()[0]
    assert counts["total_rows"] == summary.total_rows
    assert counts["labeled_rows"] == summary.labeled_rows


SMALL_MODULES = {
    "p_demo": ["ridageyr", "riagendr", "ridreth3"], "p_bmx": ["bmxbmi", "bmxwaist"], "p_biopro": ["lbxsatsi", "lbxsassi", "lbxsgtsi"],
    "p_cbc": ["lbxpltsi"], "p_hdl": ["lbdhdd"], "p_trigly": ["lbxtr"], "p_glu": ["lbxglu", "lbxin", "wtsaf2yr"],
    "p_alq": ["alq121", "alq130"], "p_paq": ["pad680"]}


@pytest.mark.parametrize("job", [cohort.labelled_table])
def test_modules_are_merged_however_small_their_files(spark, scratch, job):
    for name, columns in SMALL_MODULES.items():
        spark.range(3).select(F.col("id").alias("seqn"), *[F.lit(30.0).alias(c) for c in columns]) \
            .write.parquet(f"{scratch}/{name}.parquet")
    plan = job(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
