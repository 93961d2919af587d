"""DuckDB statements of what the cohort and profile jobs return.

Tests run them over the same tables (registered as views under their names)
and compare with the Spark jobs. The two base statements live in ``sql/``;
the rest are composed from them here.
"""

from __future__ import annotations

from pathlib import Path

_SQL = Path(__file__).resolve().parent / "sql"

# Adult feature table.
BUILD_FEATURES = (_SQL / "build_features.sql").read_text()
# Fatty liver index table.
USFLI_LABELS = (_SQL / "usfli_labels.sql").read_text()

_LABELLED_CTE = f"""WITH f AS ({BUILD_FEATURES}), l AS ({USFLI_LABELS}),
labelled AS (
  SELECT f.*, l.usfli_score, l.masld_usfli_label FROM f LEFT JOIN l ON l.seqn = f.seqn)
"""

# Labelled modelling table.
BUILD_LABELS = _LABELLED_CTE + "SELECT * FROM labelled"

# Totals, labelled rows, coverage, positive rate.
LABEL_SUMMARY = _LABELLED_CTE + """
SELECT count(*)::BIGINT AS total_rows, count(masld_usfli_label)::BIGINT AS labeled_rows,
       coalesce(count(masld_usfli_label) / nullif(count(*), 0), 0.0)::DOUBLE AS coverage,
       coalesce(avg(masld_usfli_label), 0.0)::DOUBLE AS positive_rate
FROM labelled"""

_COLUMNS = ["seqn", "age_years", "sex_code", "bmi", "waist_cm", "alt_u_l", "ast_u_l",
            "platelets_1000cells_ul", "triglycerides_mg_dl", "hdl_mg_dl", "fasting_glucose_mg_dl",
            "alcohol_drinks_per_day", "sedentary_min_per_day", "usfli_score", "masld_usfli_label"]
_CORE = ["age_years", "sex_code", "bmi", "waist_cm", "alt_u_l", "ast_u_l",
         "platelets_1000cells_ul", "hdl_mg_dl", "alcohol_drinks_per_day", "sedentary_min_per_day"]
_ENHANCED = _CORE + ["fasting_glucose_mg_dl", "triglycerides_mg_dl"]

# Percentage missing per column, ranked.
MISSINGNESS_PROFILE = _LABELLED_CTE + ", m AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (100.0 * avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END))::DOUBLE "
    f"AS missing_pct FROM labelled" for c in _COLUMNS) + """)
SELECT column_name, missing_pct,
       row_number() OVER (ORDER BY missing_pct DESC NULLS LAST, column_name)::INTEGER AS rank
FROM m"""

# Minimum and maximum per feature set and feature.
FEATURE_RANGES = _LABELLED_CTE + " " + " UNION ALL ".join(
    f"SELECT '{s}' AS feature_set, '{c}' AS feature, min({c})::DOUBLE AS min_value, "
    f"max({c})::DOUBLE AS max_value FROM labelled"
    for s, cols in (("core", _CORE), ("enhanced", _ENHANCED)) for c in cols)

_MODULES = ["p_demo", "p_bmx", "p_biopro", "p_cbc", "p_hdl", "p_trigly", "p_glu", "p_alq", "p_paq"]

# Repeated keys per table.
DUPLICATE_KEYS = " UNION ALL ".join(
    [f"SELECT '{m}' AS table_name, seqn::BIGINT AS key_value, count(*)::BIGINT AS n_rows "
     f"FROM {m} WHERE seqn IS NOT NULL GROUP BY seqn HAVING count(*) > 1" for m in _MODULES]
    + ["SELECT 'request_log' AS table_name, log_id::BIGINT AS key_value, count(*)::BIGINT AS n_rows "
       "FROM request_log WHERE log_id IS NOT NULL GROUP BY log_id HAVING count(*) > 1"])

ORACLE = {
    "build_features": BUILD_FEATURES,
    "usfli_labels": USFLI_LABELS,
    "build_labels": BUILD_LABELS,
    "label_summary": LABEL_SUMMARY,
    "missingness_profile": MISSINGNESS_PROFILE,
    "feature_ranges": FEATURE_RANGES,
    "duplicate_keys": DUPLICATE_KEYS,
}

# Request fields: (output column, JSON path, kind).
_REQUEST_FIELDS = (
    [(f, f"$.patient.{f}", "s" if f == "sex" else "n")
     for f in ("age_years", "sex", "bmi_kg_m2", "waist_cm")]
    + [(f, f"$.labs.{f}", "n") for f in ("alt_u_l", "ast_u_l", "platelets_10e3_per_uL",
                                        "hdl_mg_dl", "triglycerides_mg_dl",
                                        "fasting_glucose_mg_dl")]
    + [(f, f"$.lifestyle.{f}", "n") for f in ("alcohol_drinks_per_day", "sedentary_min_per_day")]
    + [(f, f"$.meta.{f}", "s") for f in ("fasting_state", "units_version", "model_preference")]
)


def _json_field(name: str, path: str, kind: str) -> str:
    if kind == "s":
        return (f"CASE WHEN parse_ok AND json_type(body, '{path}') = 'VARCHAR' "
                f"THEN json_extract_string(body, '{path}') END AS {name}")
    x = f"json_extract(body, '{path}')::DOUBLE"
    return (f"CASE WHEN parse_ok AND json_type(body, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"AND NOT isnan({x}) AND NOT isinf({x}) THEN {x} END AS {name}")


# Typed fields of each distinct request (DuckDB's JSON reader accepts bare NaN, as senders write it).
PARSE_REQUESTS = """
WITH d AS (
  SELECT * FROM request_log QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY received_at) = 1),
j AS (
  SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS parse_ok
  FROM d)
SELECT log_id, received_at::TIMESTAMP AS received_at, client_id, route, parse_ok,
       CASE WHEN parse_ok AND json_type(body, '$.request_id') = 'VARCHAR'
            THEN json_extract_string(body, '$.request_id') END AS request_id,
       """ + ",\n       ".join(_json_field(*f) for f in _REQUEST_FIELDS) + "\nFROM j"

_REQUIRED = ["age_years", "sex", "bmi_kg_m2", "waist_cm", "alt_u_l", "ast_u_l",
             "platelets_10e3_per_uL", "hdl_mg_dl", "alcohol_drinks_per_day", "sedentary_min_per_day"]

# Share of the twelve inputs filled, missing required inputs, missing enhanced inputs.
ROW_COMPLETENESS = "WITH p AS (" + PARSE_REQUESTS + """)
SELECT log_id,
       round(100.0 * (""" + " + ".join(
    f"(CASE WHEN {c} IS NULL THEN 0 ELSE 1 END)"
    for c in _REQUIRED + ["triglycerides_mg_dl", "fasting_glucose_mg_dl"]) + """) / 12.0)::INTEGER
         AS completeness_pct,
       list_filter([""" + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in _REQUIRED) + """],
                   lambda x: x IS NOT NULL) AS missing_required,
       (triglycerides_mg_dl IS NULL OR fasting_glucose_mg_dl IS NULL) AS enhanced_missing
FROM p WHERE parse_ok"""

ORACLE["parse_requests"] = PARSE_REQUESTS
ORACLE["row_completeness"] = ROW_COMPLETENESS

# JSON type of a request field as the validators see it (NaN and infinities count as null).
def _tag(path: str) -> str:
    x = f"json_extract(body, '{path}')::DOUBLE"
    t = f"json_type(body, '{path}')"
    return (f"CASE WHEN NOT parse_ok THEN NULL WHEN {t} IS NULL THEN 'absent' "
            f"WHEN {t} = 'NULL' THEN 'null' "
            f"WHEN {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN "
            f"CASE WHEN isnan({x}) OR isinf({x}) THEN 'null' ELSE 'number' END "
            f"WHEN {t} = 'VARCHAR' THEN 'string' WHEN {t} = 'BOOLEAN' THEN 'boolean' "
            f"WHEN {t} = 'OBJECT' THEN 'object' ELSE 'array' END")


_SECTIONS = ("patient", "labs", "lifestyle")
_PATHS = {name: path for name, path, _ in _REQUEST_FIELDS}
_REQUIRED_PATHS = [_PATHS[c] for c in _REQUIRED]
_RANGES = [("age_years", 18, 90), ("bmi_kg_m2", 10, 80), ("waist_cm", 40, 200),
           ("alt_u_l", 1, 1000), ("ast_u_l", 1, 1000), ("platelets_10e3_per_uL", 50, 1000),
           ("hdl_mg_dl", 5, 200), ("alcohol_drinks_per_day", 0, 20),
           ("sedentary_min_per_day", 0, 1440), ("triglycerides_mg_dl", 10, 3000),
           ("fasting_glucose_mg_dl", 40, 600)]

_CONVERTED = "WITH p AS (" + PARSE_REQUESTS.replace(
    "SELECT log_id, received_at::TIMESTAMP", "SELECT body, log_id, received_at::TIMESTAMP") + """),
c AS (
  SELECT p.* REPLACE (
      CASE WHEN units_version = 'imperial' AND waist_cm IS NOT NULL THEN waist_cm * 2.54
           ELSE waist_cm END AS waist_cm,
      CASE WHEN units_version = 'si' AND hdl_mg_dl IS NOT NULL THEN hdl_mg_dl * 38.67
           ELSE hdl_mg_dl END AS hdl_mg_dl,
      CASE WHEN units_version = 'si' AND fasting_glucose_mg_dl IS NOT NULL
           THEN fasting_glucose_mg_dl * 18.0182 ELSE fasting_glucose_mg_dl END AS fasting_glucose_mg_dl,
      CASE WHEN units_version = 'si' AND triglycerides_mg_dl IS NOT NULL
           THEN triglycerides_mg_dl * 88.57 ELSE triglycerides_mg_dl END AS triglycerides_mg_dl),
    list_filter([
      CASE WHEN units_version = 'imperial' AND waist_cm IS NOT NULL
           THEN 'Converted waist_cm from inches to cm (units_version=imperial).' END,
      CASE WHEN units_version = 'si' AND hdl_mg_dl IS NOT NULL
           THEN 'Converted hdl_mg_dl from mmol/L to mg/dL (units_version=si).' END,
      CASE WHEN units_version = 'si' AND fasting_glucose_mg_dl IS NOT NULL
           THEN 'Converted fasting_glucose_mg_dl from mmol/L to mg/dL (units_version=si).' END,
      CASE WHEN units_version = 'si' AND triglycerides_mg_dl IS NOT NULL
           THEN 'Converted triglycerides_mg_dl from mmol/L to mg/dL (units_version=si).' END,
      CASE WHEN units_version IS NOT NULL AND units_version NOT IN ('v1', 'imperial', 'si')
           THEN 'Unknown units_version; assuming canonical v1.' END], lambda x: x IS NOT NULL)
      AS unit_warnings,
    """ + ",\n    ".join(
    [f"{_tag('$.' + s)} AS t_{s}" for s in _SECTIONS]
    + [f"{_tag(path)} AS t_{name}" for name, path, _ in _REQUEST_FIELDS]) + """
  FROM p)
"""

# Values in canonical units and one warning per conversion, for JSON-object bodies.
CONVERT_UNITS = _CONVERTED + """
SELECT log_id, units_version, waist_cm, hdl_mg_dl, fasting_glucose_mg_dl, triglycerides_mg_dl,
       unit_warnings
FROM c WHERE parse_ok"""


def _err(field: str, issue: str, allowed: str = "NULL", received: str = "NULL") -> str:
    return (f"struct_pack(field := '{field}', issue := '{issue}', "
            f"allowed := {allowed}::VARCHAR, received := {received}::DOUBLE)")


def _field_error(name: str, optional: bool) -> str:
    path = _PATHS[name][2:]
    t = f"t_{name}"
    if optional:
        type_err = f"CASE WHEN {t} NOT IN ('absent', 'null', 'number') THEN {_err(path, 'invalid_type')} END"
    elif name == "sex":
        type_err = (f"CASE WHEN {t} IN ('absent', 'null') THEN {_err(path, 'required')} "
                    f"WHEN {t} <> 'string' THEN {_err(path, 'invalid_type')} "
                    f"WHEN sex NOT IN ('male', 'female', 'other', 'unknown') "
                    f"THEN {_err(path, 'invalid')} END")
    else:
        type_err = (f"CASE WHEN {t} IN ('absent', 'null') THEN {_err(path, 'required')} "
                    f"WHEN {t} <> 'number' THEN {_err(path, 'invalid_type')} END")
    rng = [r for r in _RANGES if r[0] == name]
    if not rng:
        return type_err
    _, lo, hi = rng[0]
    range_err = (f"CASE WHEN {name} IS NOT NULL AND ({name} < {lo} OR {name} > {hi}) "
                 f"THEN {_err(path, 'out_of_range', repr(f'{lo}-{hi}'), name)} END")
    return f"coalesce({type_err}, {range_err})"


_OPTIONAL_ERRORS = [_field_error(n, True) for n in ("triglycerides_mg_dl", "fasting_glucose_mg_dl")]
_SECTION_ERROR = "CASE " + " ".join(
    f"WHEN t_{s} <> 'object' THEN {_err(s, 'required')}" for s in _SECTIONS) + " END"
_VALIDATED = _CONVERTED + """, v AS (
SELECT c.*, CASE
  WHEN NOT parse_ok THEN [""" + _err("body", "invalid_json") + """]
  WHEN (""" + _SECTION_ERROR + """) IS NOT NULL
    THEN list_filter([""" + ", ".join([_SECTION_ERROR] + _OPTIONAL_ERRORS) + """], lambda x: x IS NOT NULL)
  ELSE list_filter([""" + ", ".join([_field_error(n, False) for n in _REQUIRED] + _OPTIONAL_ERRORS) + """],
                   lambda x: x IS NOT NULL) END AS validation_errors
FROM c)
"""

# Valid flag and the merged error list of every request.
VALIDATE_REQUESTS = _VALIDATED + """
SELECT log_id, len(validation_errors) = 0 AS valid,
       CASE WHEN len(validation_errors) > 0 THEN 'validation_error' END AS error,
       CASE WHEN len(validation_errors) > 0
            THEN 'One or more fields are missing or out of allowed range.' END AS message,
       validation_errors
FROM v"""

# Model variant and routing warnings of valid requests.
ROUTE_VARIANT = _VALIDATED + """, r AS (
SELECT log_id, triglycerides_mg_dl AS tg, fasting_glucose_mg_dl AS glu,
       CASE WHEN t_model_preference IN ('absent', 'null') THEN NULL
            ELSE json_extract_string(body, '$.meta.model_preference') END AS pref
FROM v WHERE len(validation_errors) = 0)
SELECT log_id,
  CASE WHEN pref = 'core' THEN 'core' WHEN pref = 'enhanced' THEN 'enhanced'
       WHEN tg IS NOT NULL AND glu IS NOT NULL THEN 'enhanced' ELSE 'core' END AS variant,
  CASE WHEN pref = 'core' THEN []::VARCHAR[]
       WHEN pref = 'enhanced' THEN list_filter([
         CASE WHEN tg IS NULL THEN 'Enhanced requested but triglycerides missing; imputing triglycerides.' END,
         CASE WHEN glu IS NULL THEN 'Enhanced requested but fasting_glucose missing; imputing fasting_glucose.' END],
         lambda x: x IS NOT NULL)
       ELSE list_filter([
         CASE WHEN pref IS NOT NULL AND pref <> 'auto' THEN 'Unknown model_preference; defaulting to auto.' END,
         CASE WHEN tg IS NULL OR glu IS NULL THEN 'Enhanced fields missing; falling back to core model.' END],
         lambda x: x IS NOT NULL) END AS route_warnings
FROM r"""

ORACLE["convert_units"] = CONVERT_UNITS
ORACLE["validate_requests"] = VALIDATE_REQUESTS
ORACLE["route_variant"] = ROUTE_VARIANT

_VALID = _VALIDATED + ", ok AS (SELECT * FROM v WHERE len(validation_errors) = 0)\n"

# Base model features of each valid request in canonical units.
MAP_FEATURES = _VALID + """
SELECT log_id, age_years,
       CASE WHEN sex = 'male' THEN 1.0 WHEN sex = 'female' THEN 2.0 END AS sex_code,
       bmi_kg_m2 AS bmi, waist_cm, alt_u_l, ast_u_l, platelets_10e3_per_uL AS platelets_1000cells_ul,
       hdl_mg_dl, alcohol_drinks_per_day, sedentary_min_per_day, fasting_glucose_mg_dl,
       triglycerides_mg_dl,
       CASE WHEN sex IN ('other', 'unknown') THEN 'Sex is other/unknown; imputing sex_code.' END
         AS sex_warning
FROM ok"""

# Retrieval query text of each valid recommendation request (plain shortest decimals).
BUILD_QUERY = _VALID + """
SELECT log_id,
       concat_ws(' ', 'bmi:' || bmi_kg_m2::VARCHAR, 'waist:' || waist_cm::VARCHAR,
                 'alt:' || alt_u_l::VARCHAR, 'ast:' || ast_u_l::VARCHAR,
                 CASE WHEN triglycerides_mg_dl IS NOT NULL THEN 'triglycerides' END,
                 CASE WHEN fasting_glucose_mg_dl IS NOT NULL THEN 'fasting_glucose' END,
                 CASE WHEN alcohol_drinks_per_day IS NOT NULL THEN 'alcohol' END) AS query
FROM ok WHERE route = '/v1/recommendations'"""

ORACLE["map_features"] = MAP_FEATURES
ORACLE["build_query"] = BUILD_QUERY

# Exact split quotas from the class counts of labelled rows (largest remainder, ties to label 1).
_QUOTAS = _LABELLED_CTE + """, k AS (
  SELECT count(*) FILTER (WHERE masld_usfli_label = 1)::BIGINT AS p,
         count(*) FILTER (WHERE masld_usfli_label = 0)::BIGINT AS q
  FROM labelled WHERE masld_usfli_label IS NOT NULL),
a AS (SELECT p, q, p + q AS n, (3 * (p + q) + 9) // 10 AS held FROM k),
b AS (SELECT *, n - held AS kept, (p * (n - held)) // nullif(n, 0) AS p0, (q * (n - held)) // nullif(n, 0) AS q0,
             (p * (n - held)) % nullif(n, 0) AS pr, (q * (n - held)) % nullif(n, 0) AS qr FROM a),
t AS (SELECT *, coalesce(p0, 0) + CASE WHEN kept - coalesce(p0, 0) - coalesce(q0, 0) > 0 AND pr >= qr THEN 1 ELSE 0 END AS p_train,
             coalesce(q0, 0) + CASE WHEN kept - coalesce(p0, 0) - coalesce(q0, 0) > 0 AND pr < qr THEN 1 ELSE 0 END AS q_train
      FROM b),
h AS (SELECT *, p - p_train AS ph, q - q_train AS qh, held - (held + 1) // 2 AS val_size FROM t),
v AS (SELECT *, (ph * val_size) // nullif(held, 0) AS pv0, (qh * val_size) // nullif(held, 0) AS qv0,
             (ph * val_size) % nullif(held, 0) AS pvr, (qh * val_size) % nullif(held, 0) AS qvr FROM h),
s AS (SELECT *, coalesce(pv0, 0) + CASE WHEN val_size - coalesce(pv0, 0) - coalesce(qv0, 0) > 0 AND pvr >= qvr THEN 1 ELSE 0 END AS p_val,
             coalesce(qv0, 0) + CASE WHEN val_size - coalesce(pv0, 0) - coalesce(qv0, 0) > 0 AND pvr < qvr THEN 1 ELSE 0 END AS q_val
      FROM v)
"""

# Training-split class counts and weights.
CLASS_WEIGHTS = _QUOTAS + """
SELECT q_train AS negatives, p_train AS positives,
       CASE WHEN p_train > 0 THEN q_train / p_train ELSE 1.0 END::DOUBLE AS pos_weight,
       ((q_train + p_train) / (2.0 * nullif(q_train, 0)))::DOUBLE AS weight_0,
       ((q_train + p_train) / (2.0 * nullif(p_train, 0)))::DOUBLE AS weight_1
FROM s"""

# Rows, positives and positive rate per split and overall.
SPLIT_STATS = _QUOTAS + """, r AS (
  SELECT 'train' AS split, p_train + q_train AS n_rows, p_train AS n_positive FROM s
  UNION ALL SELECT 'val', p_val + q_val, p_val FROM s
  UNION ALL SELECT 'test', (ph - p_val) + (qh - q_val), ph - p_val FROM s
  UNION ALL SELECT 'all', n, p FROM s)
SELECT split, n_rows::BIGINT AS n_rows, n_positive::BIGINT AS n_positive,
       coalesce(n_positive / nullif(n_rows, 0), 0.0)::DOUBLE AS positive_rate
FROM r"""

# Counts, positive rate, missingness and feature ranges as one long report.
DATA_OVERVIEW = (
    "WITH s AS (" + LABEL_SUMMARY + "), m AS (" + MISSINGNESS_PROFILE + "), f AS ("
    + FEATURE_RANGES + """)
SELECT 'counts' AS section, 'total_rows' AS name, total_rows::DOUBLE AS value FROM s
UNION ALL SELECT 'counts', 'labeled_rows', labeled_rows::DOUBLE FROM s
UNION ALL SELECT 'counts', 'positive_rate', positive_rate FROM s
UNION ALL SELECT 'missing_pct', column_name, missing_pct FROM m
UNION ALL SELECT 'min_' || feature_set, feature, min_value FROM f
UNION ALL SELECT 'max_' || feature_set, feature, max_value FROM f""")

ORACLE["class_weights"] = CLASS_WEIGHTS
ORACLE["split_stats"] = SPLIT_STATS
ORACLE["data_overview"] = DATA_OVERVIEW
