"""Request preparation and scoring as column expressions over a request table.

Everything here is a narrow projection of one request row: units, validation,
routing, feature mapping and the response envelope. The same plan serves a
batch table and a stream.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe import presets as P
from riskframe.functions.columns import barrier
from riskframe.operators.explain import factor_array, names_column, risk_label
from riskframe.operators.preprocess import Imputer
from riskframe.operators.trees import score_vectors
from riskframe.sources.requests import FIELDS

ERROR_TYPE = T.StructType([
    T.StructField("field", T.StringType()), T.StructField("issue", T.StringType()),
    T.StructField("allowed", T.StringType()), T.StructField("received", T.DoubleType()),
])
ERRORS_TYPE = T.ArrayType(ERROR_TYPE)
FACTORS_TYPE = "array<struct<feature:string,direction:string,impact:double,value:double>>"


def _err(field: str | Column, issue: str, allowed: Column | None = None,
         received: Column | None = None) -> Column:
    return F.struct(
        (field if isinstance(field, Column) else F.lit(field)).alias("field"),
        F.lit(issue).alias("issue"),
        (allowed if allowed is not None else F.lit(None).cast("string")).alias("allowed"),
        (received if received is not None else F.lit(None).cast("double")).alias("received"),
    )


def _compact(items: Sequence[Column]) -> Column:
    return F.array_compact(F.array(*items)).cast(ERRORS_TYPE) if items \
        else F.array().cast(ERRORS_TYPE)


def _leaf(path: str) -> str:
    return path.split(".", 1)[1]


# ---------------------------------------------------------------- units
def convert_units(parsed: DataFrame) -> DataFrame:
    """Values in canonical units plus ``unit_warnings`` (one per conversion made).

    Replaces waist_cm, hdl_mg_dl, fasting_glucose_mg_dl and triglycerides_mg_dl.
    """
    uv = F.col("units_version")
    imperial, si = uv == "imperial", uv == "si"
    known = uv.isNull() | uv.isin("v1", "imperial", "si")

    def conv(c: str, flag: Column, factor: float) -> Column:
        return F.when(flag & F.col(c).isNotNull(), F.col(c) * F.lit(factor)).otherwise(F.col(c))

    def warn(c: str, flag: Column, text: str) -> Column:
        return F.when(flag & F.col(c).isNotNull(), F.lit(text))

    warnings = F.array_compact(F.array(
        warn("waist_cm", imperial, P.WARN_IMPERIAL_WAIST),
        warn("hdl_mg_dl", si, P.WARN_SI_TEMPLATE.format(field="hdl_mg_dl")),
        warn("fasting_glucose_mg_dl", si, P.WARN_SI_TEMPLATE.format(field="fasting_glucose_mg_dl")),
        warn("triglycerides_mg_dl", si, P.WARN_SI_TEMPLATE.format(field="triglycerides_mg_dl")),
        F.when(~F.coalesce(known, F.lit(False)), F.lit(P.WARN_UNKNOWN_UNITS)),
    )).cast("array<string>")
    return parsed.withColumns({
        "waist_cm": conv("waist_cm", imperial, P.INCH_TO_CM),
        "hdl_mg_dl": conv("hdl_mg_dl", si, P.HDL_MMOL_TO_MG),
        "fasting_glucose_mg_dl": conv("fasting_glucose_mg_dl", si, P.GLUCOSE_MMOL_TO_MG),
        "triglycerides_mg_dl": conv("triglycerides_mg_dl", si, P.TRIGLYCERIDES_MMOL_TO_MG),
        "unit_warnings": warnings,
    })


# ----------------------------------------------------------- validation
def _type_error(path: str) -> Column:
    """The type error of one required field, or NULL."""
    name = _leaf(path)
    t = F.col(f"t_{name}")
    missing = t.isin("absent", "null")
    if name == "sex":
        bad = F.when(t != "string", _err(path, "invalid_type")) \
            .when(~F.col("sex").isin(*P.SEX_VALUES), _err(path, "invalid"))
    else:
        bad = F.when(t != "number", _err(path, "invalid_type"))
    return F.when(missing, _err(path, "required")).otherwise(bad)


def _optional_type_error(path: str) -> Column:
    t = F.col(f"t_{_leaf(path)}")
    return F.when(~t.isin("absent", "null", "number"), _err(path, "invalid_type"))


def _range_error(path: str) -> Column | None:
    for p, lo, hi, allowed in P.REQUEST_RANGES:
        if p == path:
            v = F.col(_leaf(path))
            return F.when(v.isNotNull() & ((v < F.lit(lo)) | (v > F.lit(hi))),
                          _err(path, "out_of_range", F.lit(allowed), v))
    return None


def _section_error() -> Column:
    """('<section>', 'required') for the first section that is not an object."""
    out = F.lit(None).cast(ERROR_TYPE)
    for section in reversed(P.REQUEST_SECTIONS):
        out = F.when(F.col(f"t_{section}") != "object", _err(section, "required")).otherwise(out)
    return out


def validate_types(converted: DataFrame) -> DataFrame:
    """Type errors per request: body, first missing section, required fields, optional labs."""
    body = F.array(_err("body", "invalid_json")).cast(ERRORS_TYPE)
    section = _section_error()
    required = _compact([_type_error(p) for p in P.REQUIRED_FIELDS])
    optional = _compact([_optional_type_error(p) for p in P.OPTIONAL_FIELDS])
    errors = F.when(~F.col("parse_ok"), body) \
        .when(section.isNotNull(), F.concat(F.array(section), optional)) \
        .otherwise(F.concat(required, optional))
    return converted.select("log_id", errors.alias("errors"))


def validate_ranges(converted: DataFrame) -> DataFrame:
    """Every converted numeric value outside its inclusive range, in check order."""
    errors = _compact([_range_error(p) for p, *_ in P.REQUEST_RANGES])
    return converted.select("log_id", errors.alias("errors"))


def validation_errors(converted: DataFrame) -> Column:
    """Merged errors in field order; a field has at most one error.

    A broken body gives only its error; a missing section keeps only itself
    and the optional lab fields.
    """
    def one(path: str, optional: bool) -> Column:
        te = _optional_type_error(path) if optional else _type_error(path)
        re = _range_error(path)
        return te if re is None else F.coalesce(te, re)

    optional = [one(p, True) for p in P.OPTIONAL_FIELDS]
    full = _compact([one(p, False) for p in P.REQUIRED_FIELDS] + optional)
    section = _section_error()
    return F.when(~F.col("parse_ok"), F.array(_err("body", "invalid_json")).cast(ERRORS_TYPE)) \
        .when(section.isNotNull(), _compact([section] + optional)) \
        .otherwise(full)


def validate_lenient(converted: DataFrame) -> DataFrame:
    """(log_id, valid, validation_errors) of coerced requests, with schema errors before ranges.

    Values are checked against their ranges only in a request whose schema has
    no error. ``allowed`` and ``received`` are given for range errors alone.
    """
    optional = {_leaf(p) for p in P.OPTIONAL_FIELDS}

    def field_error(name: str, section: str) -> Column:
        path, tag = f"{section}.{name}", F.col(f"t_{name}")
        if section == "meta":
            return F.when(~tag.isin("absent", "null", "string"), _err(path, "invalid_type"))
        if name == "sex":
            wrong = F.when(~F.coalesce(F.col(name).isin(*P.SEX_VALUES), F.lit(False)), _err(path, "invalid"))
        else:
            wrong = F.when(~tag.isin("number", *(["absent", "null"] if name in optional else [])),
                           _err(path, "invalid_type"))
        return wrong if name in optional else F.when(tag == "absent", _err(path, "required")).otherwise(wrong)

    schema = [_compact([F.when(~F.col("t_request_id").isin("absent", "null", "string"),
                               _err("request_id", "invalid_type"))])]
    for section in (*P.REQUEST_SECTIONS, "meta"):
        tag = F.col(f"t_{section}")
        fields = _compact([field_error(name, s) for name, s, _ in FIELDS if s == section])
        absent = F.array().cast(ERRORS_TYPE) if section == "meta" else F.array(_err(section, "required")).cast(ERRORS_TYPE)
        schema.append(F.when(tag == "object", fields)
                      .when((tag == "absent") | ((tag == "null") & F.lit(section == "meta")), absent)
                      .otherwise(F.array(_err(section, "invalid_type")).cast(ERRORS_TYPE)))
    checked = barrier(converted.withColumn("_schema", F.when(
        ~F.col("parse_ok"), F.array(_err("body", "invalid_json")).cast(ERRORS_TYPE)).otherwise(F.concat(*schema))))
    ranges = _compact([_range_error(p) for p, *_ in P.REQUEST_RANGES])
    errors = F.when(F.size("_schema") > 0, F.col("_schema")).otherwise(ranges)
    return checked.select("log_id", errors.alias("validation_errors")) \
        .select("log_id", (F.size("validation_errors") == 0).alias("valid"), "validation_errors")


def with_validation(converted: DataFrame, tags: bool = True) -> DataFrame:
    """Add ``validation_errors`` and ``valid`` (each computed once per row).

    Without ``tags``, the JSON types that validation looks at are dropped on the way.
    """
    checked = converted.withColumn("validation_errors", validation_errors(converted))
    checked = barrier(checked if tags else checked.drop(*[c for c in checked.columns if c.startswith("t_")]))
    return checked.withColumn("valid", F.size("validation_errors") == 0)


def validate_requests(validated: DataFrame) -> DataFrame:
    """(log_id, valid, error, message, validation_errors) for every request."""
    invalid = ~F.col("valid")
    return validated.select(
        "log_id", "valid",
        F.when(invalid, F.lit(P.REJECT_ERROR)).alias("error"),
        F.when(invalid, F.lit(P.REJECT_MESSAGE)).alias("message"),
        "validation_errors",
    )


# -------------------------------------------------------------- routing
def route_columns() -> dict[str, Column]:
    """``variant`` and ``route_warnings`` from the preference and the labs present."""
    pref = F.col("pref_text")
    trig = F.col("triglycerides_mg_dl").isNotNull()
    glu = F.col("fasting_glucose_mg_dl").isNotNull()
    both = trig & glu
    variant = F.when(pref == "core", "core").when(pref == "enhanced", "enhanced") \
        .when(both, "enhanced").otherwise("core")
    enhanced_warn = F.array_compact(F.array(
        F.when(~trig, F.lit(P.WARN_ENHANCED_NO_TRIGLYCERIDES)),
        F.when(~glu, F.lit(P.WARN_ENHANCED_NO_GLUCOSE))))
    auto_warn = F.array_compact(F.array(
        F.when(pref.isNotNull() & (pref != "auto"), F.lit(P.WARN_UNKNOWN_PREFERENCE)),
        F.when(~both, F.lit(P.WARN_CORE_FALLBACK))))
    warnings = F.when(pref == "core", F.array().cast("array<string>")) \
        .when(pref == "enhanced", enhanced_warn).otherwise(auto_warn)
    return {"variant": variant, "route_warnings": warnings.cast("array<string>")}


# ------------------------------------------------------------- features
def feature_columns() -> dict[str, Column]:
    """Base model features of a request in canonical units, and the sex warning."""
    sex = F.col("sex")
    return {
        "age_years": F.col("age_years"),
        "sex_code": F.when(sex == "male", F.lit(1.0)).when(sex == "female", F.lit(2.0))
        .otherwise(F.lit(None).cast("double")),
        "bmi": F.col("bmi_kg_m2"),
        "platelets_1000cells_ul": F.col("platelets_10e3_per_uL"),
        "sex_warning": F.when(sex.isin("other", "unknown"), F.lit(P.WARN_SEX_IMPUTED)),
    }


MAPPED_COLUMNS = [
    "age_years", "sex_code", "bmi", "waist_cm", "alt_u_l", "ast_u_l", "platelets_1000cells_ul",
    "hdl_mg_dl", "alcohol_drinks_per_day", "sedentary_min_per_day", "fasting_glucose_mg_dl",
    "triglycerides_mg_dl", "sex_warning",
]


def score_valid(valid: DataFrame, imputers: Sequence[Imputer], ensembles: Mapping,
                meta: DataFrame, feature_orders: Mapping[str, Sequence[str]], keep: Sequence[str] = ()) -> DataFrame:
    """Score routed, mapped requests: probability, band, top factors, warnings.

    Only inputs, ids, warnings and the columns to ``keep`` go through the scoring stage.
    ``meta`` (one row per bundle) is broadcast; rows are scored in one narrow
    Arrow stage by the variant they were routed to.
    """
    vec = F.lit(None).cast("array<double>")
    for imp in imputers:
        vec = F.when(F.col("variant") == imp.variant, imp.vector()).otherwise(vec)
    warnings = F.concat("route_warnings", F.array_compact(F.array("sex_warning")), "unit_warnings")
    rows = valid.select("log_id", "request_id", "variant", *keep, warnings.cast("array<string>").alias("warnings"), vec.alias("features"))
    scored = score_vectors(rows, ensembles, explain=True)
    scored = scored.join(F.broadcast(meta), "variant", "left")
    factors = factor_array(names_column(feature_orders), F.col("features"), F.col("contributions"))
    return scored.select(
        "log_id", "request_id", *keep, "warnings", "low_lt", "medium_lt",
        F.col("model_id").alias("model_used"),
        F.col("probability").alias("risk_probability"),
        risk_label(F.col("probability"), F.col("low_lt"), F.col("medium_lt")).alias("risk_label"),
        factors.cast(FACTORS_TYPE).alias("top_factors"),
    )


RESPONSE_COLUMNS = [
    "log_id", "request_id", "status", "model_used", "risk_probability", "risk_label", "low_lt",
    "medium_lt", "top_factors", "warnings", "validation_errors",
]


def risk_responses(scored: DataFrame) -> DataFrame:
    """Response rows of scored requests."""
    return scored.select(
        "log_id", "request_id", F.lit("scored").alias("status"), "model_used",
        "risk_probability", "risk_label", "low_lt", "medium_lt", "top_factors", "warnings",
        F.array().cast(ERRORS_TYPE).alias("validation_errors"))


def risk_rejects(rejected: DataFrame) -> DataFrame:
    """Response rows of rejected requests: errors only."""
    return rejected.select(
        "log_id", "request_id", F.lit("rejected").alias("status"),
        F.lit(None).cast("string").alias("model_used"),
        F.lit(None).cast("double").alias("risk_probability"),
        F.lit(None).cast("string").alias("risk_label"),
        F.lit(None).cast("double").alias("low_lt"), F.lit(None).cast("double").alias("medium_lt"),
        F.lit(None).cast(FACTORS_TYPE).alias("top_factors"),
        F.lit(None).cast("array<string>").alias("warnings"),
        F.col("validation_errors").cast(ERRORS_TYPE).alias("validation_errors"))


def row_completeness(parsed: DataFrame) -> DataFrame:
    """Share of the twelve inputs filled, missing required inputs, and missing enhanced inputs."""
    required = ["age_years", "sex", "bmi_kg_m2", "waist_cm", "alt_u_l", "ast_u_l",
                "platelets_10e3_per_uL", "hdl_mg_dl", "alcohol_drinks_per_day",
                "sedentary_min_per_day"]
    enhanced = ["triglycerides_mg_dl", "fasting_glucose_mg_dl"]
    filled = sum((F.col(c).isNotNull().cast("int") for c in required + enhanced), F.lit(0))
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    return parsed.filter("parse_ok").select(
        "log_id",
        F.round(F.lit(100.0) * filled / F.lit(12.0)).cast("int").alias("completeness_pct"),
        missing.cast("array<string>").alias("missing_required"),
        (F.col(enhanced[0]).isNull() | F.col(enhanced[1]).isNull()).alias("enhanced_missing"),
    )


def rejection_summary(validated: DataFrame) -> DataFrame:
    """Per (client, field, issue): requests failing that way, and the client's total requests.

    Requests are already one row per delivery id and a field has at most one
    error, so plain counts are distinct counts: each is one partial
    aggregation, and the busiest clinic is pre-aggregated on every task.
    """
    errs = validated.select("client_id", F.explode("validation_errors").alias("e")) \
        .groupBy("client_id", F.col("e.field").alias("field"), F.col("e.issue").alias("issue")) \
        .agg(F.count(F.lit(1)).cast("long").alias("n_requests"))
    totals = validated.groupBy(F.col("client_id").alias("_c")) \
        .agg(F.count(F.lit(1)).cast("long").alias("n_clients_requests"))
    return errs.join(totals, errs["client_id"].eqNullSafe(totals["_c"]), "left") \
        .select("client_id", "field", "issue", "n_requests", "n_clients_requests")
