"""Request jobs: parse, convert, validate, route, score and report on the request log.

The request log is deduplicated on its delivery id once (one exchange keyed
by log_id); everything after that is narrow, so scoring a request never
waits on another request. Bundles are loaded once per job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import presets as P
from riskframe.operators import scoring
from riskframe.plans.models import Packaged, load_packaged
from riskframe.sources import requests as rq
from riskframe.sources.tables import read_table, write_table
from riskframe.session import materialize, run_dir

RISK_ROUTE = "/v1/risk"
RECOMMEND_ROUTE = "/v1/recommendations"


def request_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "request_log")


def prepare(log: DataFrame) -> DataFrame:
    """Distinct requests, parsed, converted to canonical units and validated."""
    parsed = rq.parse_bodies(rq.distinct_requests(log))
    return scoring.with_validation(scoring.convert_units(parsed))


def prepared_requests(spark: SparkSession, root: str, reuse: bool = False) -> DataFrame:
    """Prepared requests; with ``reuse`` they are written once for a job that reads them often.

    Parsing JSON is the costliest step per request, so a job whose plan
    branches (responses and rejects, citations and answers) parses once.
    """
    out = prepare(request_log(spark, root))
    return materialize(out, "prepared_requests") if reuse else out


def prepare_answers(requests: DataFrame) -> DataFrame:
    """Distinct requests, parsed, converted and validated, with all that answering them takes."""
    return scoring.with_validation(scoring.convert_units(rq.parse_bodies(requests)), tags=False)


def routed_requests(spark: SparkSession, root: str, route: str) -> DataFrame:
    """The requests of one route, prepared and written once; bodies of other routes are not parsed."""
    log = request_log(spark, root).filter(F.col("route") == route)
    return materialize(prepare_answers(rq.distinct_requests(log)), "prepared_requests")


def parse_requests(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of every distinct request; malformed bodies stay visible."""
    return rq.parse_requests(request_log(spark, root))


def convert_units(spark: SparkSession, root: str) -> DataFrame:
    """Canonical-unit values and one warning per conversion, for JSON-object bodies."""
    return prepared_requests(spark, root).filter("parse_ok").select(
        "log_id", "units_version", "waist_cm", "hdl_mg_dl", "fasting_glucose_mg_dl",
        "triglycerides_mg_dl", "unit_warnings")


def validate_types(spark: SparkSession, root: str) -> DataFrame:
    """Missing sections, missing required fields and wrong types, by dotted path."""
    return scoring.validate_types(prepared_requests(spark, root))


def validate_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Converted numeric values outside their inclusive ranges."""
    return scoring.validate_ranges(prepared_requests(spark, root))


def validate_requests(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Valid flag and full error list per request.

    Rejected requests with their errors are written apart under ``out_dir``
    (a new shared folder by default); the full table is returned.
    """
    target = out_dir or run_dir(spark, "validate_requests")
    write_table(scoring.validate_requests(prepared_requests(spark, root)), target, "validated",
                csv=False)
    out = spark.read.parquet(f"{target}/validated.parquet")
    out.filter(~F.col("valid")).write.parquet(f"{target}/rejected_requests.parquet")
    return out


def validate_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Errors of each request as a web form finds them, which reads numbers written as text."""
    coerced = rq.coerce_bodies(rq.distinct_requests(request_log(spark, root)))
    return scoring.validate_lenient(scoring.convert_units(coerced))


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return prepared_requests(spark, root).filter("valid")


def route_variant(spark: SparkSession, root: str) -> DataFrame:
    """Core or enhanced model for each valid request, with routing warnings."""
    return _valid(spark, root).select("log_id", *[c.alias(n) for n, c in scoring.route_columns().items()])


def map_features(spark: SparkSession, root: str) -> DataFrame:
    """Base model features of each valid request in canonical units."""
    v = _valid(spark, root).withColumns(scoring.feature_columns())
    return v.select("log_id", *scoring.MAPPED_COLUMNS)


def score_accepted(prepared: DataFrame, pk: Packaged, keep: Sequence[str] = ()) -> DataFrame:
    """Probability, band, factors and warnings of prepared risk requests that are valid, with the columns to ``keep``."""
    spark = prepared.sparkSession
    valid = prepared.filter((F.col("route") == RISK_ROUTE) & F.col("valid")).withColumns(scoring.route_columns()) \
        .withColumns(scoring.feature_columns())
    return scoring.score_valid(valid, pk.imputers, pk.scorer(spark),
                               pk.meta(spark).select("variant", "model_id", "low_lt", "medium_lt"),
                               pk.feature_orders, keep)


def score_prepared(prepared: DataFrame, pk: Packaged) -> DataFrame:
    """Responses for prepared risk requests: scored rows and rejects in one table."""
    risk = prepared.filter(F.col("route") == RISK_ROUTE)
    responses = scoring.risk_responses(score_accepted(prepared, pk))
    rejects = scoring.risk_rejects(risk.filter(~F.col("valid")))
    return responses.unionByName(rejects)


def score_requests(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate, convert, route, predict, band and explain every risk request.

    Scored responses and rejects are written to separate tables under
    ``out_dir`` (a new shared folder by default); the union is returned.
    """
    pk = load_packaged(spark, root)
    out = score_prepared(routed_requests(spark, root, RISK_ROUTE), pk)
    target = out_dir or run_dir(spark, "score_requests")
    write_table(out.filter(F.col("status") == "scored"), target, "responses", csv=False)
    write_table(out.filter(F.col("status") == "rejected"), target, "rejects", csv=False)
    return spark.read.parquet(f"{target}/responses.parquet", f"{target}/rejects.parquet") \
        .select(*scoring.RESPONSE_COLUMNS)


def rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    """How often each field fails, with which issue, per submitting clinic."""
    return scoring.rejection_summary(prepared_requests(spark, root, reuse=True))


def row_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Share of inputs filled per request, missing required inputs, missing enhanced inputs."""
    return scoring.row_completeness(rq.parse_requests(request_log(spark, root)))
