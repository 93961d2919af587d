"""Raw request log to typed request fields.

A malformed body stays a visible row (``parse_ok = false``) instead of failing
the job. Each field keeps both its value and the JSON type it arrived with;
validation needs the type, because a string ``"57"`` must be reported, not read as 57.

Senders may write bare ``NaN`` / ``Infinity`` tokens, which strict JSON
rejects; outside string literals those become ``null`` before parsing, so a
NaN reads as a missing value everywhere.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import presets as P
from riskframe.functions.columns import barrier

# A JSON string literal, or a bare non-finite number token.
_STRING_OR_NONFINITE = r'("(?:[^"\\]|\\.)*+")|-?(?:NaN|Infinity)'
_MARK = "\u0001"
# A text that holds one number and, around it, blanks only.
_NUMBER_TEXT = r"(?i)^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|nan|inf(?:inity)?)\s*$"

# (output column, section or None, key)
FIELDS = (
    [(f, "patient", f) for f in P.PATIENT_FIELDS]
    + [(f, "labs", f) for f in P.LAB_FIELDS]
    + [(f, "lifestyle", f) for f in P.LIFESTYLE_FIELDS]
    + [(f, "meta", f) for f in P.META_FIELDS]
)
STRING_FIELDS = {"sex", "fasting_state", "units_version", "model_preference"}


def nonfinite_to_null(body: Column) -> Column:
    """Rewrite bare NaN/Infinity tokens outside string literals as null.

    Strings are matched first and kept (with a marker after them), so a token
    inside a string is never touched; then the markers after strings go and
    the remaining markers become ``null``.
    """
    marked = F.regexp_replace(body, _STRING_OR_NONFINITE, "$1" + _MARK)
    cleaned = F.regexp_replace(F.regexp_replace(marked, '"' + _MARK, '"'), _MARK, "null")
    return F.when(body.rlike("NaN|Infinity"), cleaned).otherwise(body)


def nonfinite_to_text(body: Column) -> Column:
    """Rewrite bare NaN/Infinity tokens as strings that start with a control character.

    The tokens stay apart from null and from what senders write as text.
    """
    marked = F.regexp_replace(body, r'("(?:[^"\\]|\\.)*+")|(-?(?:NaN|Infinity))', "$1" + _MARK + "$2" + _MARK)
    texts = F.regexp_replace(F.regexp_replace(marked, '"' + _MARK + _MARK, '"'),
                             f"{_MARK}([^{_MARK}]+){_MARK}", r'"\\u0001$1"')
    return F.when(body.rlike("NaN|Infinity"), texts).otherwise(body)


def json_type(v: Column) -> Column:
    """'absent', 'null', 'number', 'string', 'boolean', 'object' or 'array' of a variant value."""
    s = F.substring(F.schema_of_variant(v), 1, 2)
    codes = F.create_map(*[F.lit(x) for kv in _TYPE_CODES.items() for x in kv])
    return F.coalesce(F.element_at(codes, s), F.when(v.isNull(), F.lit("absent")))


# Leading letters of schema_of_variant's type names, by JSON type.
_TYPE_CODES = {
    "VO": "null", "BI": "number", "IN": "number", "SM": "number", "TI": "number",
    "DO": "number", "FL": "number", "DE": "number", "ST": "string", "BO": "boolean",
    "OB": "object", "AR": "array"}


def _path(section: str | None, key: str) -> str:
    return f"$.{key}" if section is None else f"$.{section}.{key}"


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per delivery id: repeated deliveries are exact copies, so any one stands."""
    return log.dropDuplicates(["log_id"])


def tag_bodies(log: DataFrame, clean: Callable[[Column], Column] = nonfinite_to_null) -> DataFrame:
    """Each body as VARIANT ``_v``, with the JSON type of every section and field.

    ``clean`` rewrites the number tokens that strict JSON refuses.
    """
    # the parser ignores what follows a value; inside brackets, such text is an error
    log.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = F.try_parse_json(F.concat(F.lit("["), clean(F.col("body")), F.lit("]")))
    alone = F.variant_get(F.col("_l"), "$[1]", "variant").isNull() \
        & F.endswith(F.regexp_replace(F.col("body"), r"[ \t\n\r]+\z", ""), F.lit("}"))
    base = log.select("log_id", "received_at", "client_id", "route", "body", listed.alias("_l")).select(
        "log_id", "received_at", "client_id", "route", "body",
        F.when(alone, F.variant_get(F.col("_l"), "$[0]", "variant")).alias("_v"))
    # a parsed body is an object exactly when its text opens with a brace; this avoids
    # building the schema text of the whole body
    opens = F.startswith(F.regexp_replace(F.col("body"), r"^[ \t\n\r]+", ""), F.lit("{"))
    tags = {"t_root": F.when(F.col("_v").isNull(), F.lit("absent"))
            .when(opens, F.lit("object")).otherwise(F.lit("other"))}
    for section in ("patient", "labs", "lifestyle", "meta"):
        tags[f"t_{section}"] = json_type(F.variant_get(F.col("_v"), f"$.{section}", "variant"))
    tags["t_request_id"] = json_type(F.variant_get(F.col("_v"), "$.request_id", "variant"))
    for out, section, key in FIELDS:
        tags[f"t_{out}"] = json_type(F.variant_get(F.col("_v"), _path(section, key), "variant"))
    return barrier(base.select("*", *[c.alias(n) for n, c in tags.items()]).drop("body"))


def _refuse(token: str) -> None:
    raise ValueError(f"{token} is no JSON")


# Numbers are read as DOUBLE, whatever their form.
_DECODER = json.JSONDecoder(parse_int=float, parse_constant=_refuse)
_ABSENT = object()
_KINDS = {object: "absent", type(None): "null", float: "number", str: "string", bool: "boolean",
          dict: "object", list: "array"}


def _decoded(body: str | None) -> object:
    """The JSON value of a body; absent when it is malformed."""
    try:
        return _ABSENT if body is None else _DECODER.decode(body)
    except (ValueError, RecursionError):
        return _ABSENT


def _members(values: Sequence, key: str) -> list:
    """The value at ``key`` of each object; absent for what is no object."""
    return [v.get(key, _ABSENT) if type(v) is dict else _ABSENT for v in values]


def _kinds(values: Sequence) -> pa.Array:
    return pa.array([_KINDS[type(v)] for v in values], pa.string())


def _numbers(values: Sequence) -> pa.Array:
    return pa.array([v + 0.0 if type(v) is float else None for v in values], pa.float64())  # no negative zero


def _texts(values: Sequence) -> pa.Array:
    texts = [v if type(v) is str else None for v in values]
    try:
        return pa.array(texts, pa.string())
    except UnicodeEncodeError:  # half of a surrogate pair, which no text can hold
        return pa.array([t if t is None else t.encode("utf-8", "replace").decode() for t in texts], pa.string())


def _typed_fields(bodies: Sequence[str | None]) -> dict[str, pa.Array]:
    """The columns that ``parse_bodies`` adds, for a batch of bodies."""
    roots = [_decoded(b) for b in bodies]
    sections = {None: roots} | {s: _members(roots, s) for s in ("patient", "labs", "lifestyle", "meta")}
    found = {out: _members(sections[section], key) for out, section, key in FIELDS}
    request_ids, preferences = _members(roots, "request_id"), found["model_preference"]
    columns = {"parse_ok": pa.array([type(v) is dict for v in roots], pa.bool_()), "request_id": _texts(request_ids)}
    columns |= {out: (_texts if out in STRING_FIELDS else _numbers)(values) for out, values in found.items()}
    columns["pref_text"] = _texts([v if v is _ABSENT or v is None or type(v) is str else json.dumps(v) for v in preferences])
    kinds = {k: v for k, v in sections.items() if k} | {"request_id": request_ids} | found
    return columns | {f"t_{name}": _kinds(values) for name, values in kinds.items()}


def parse_bodies(log: DataFrame) -> DataFrame:
    """Typed fields plus JSON type tags (``t_<field>``, ``t_<section>``) per request row.

    Keeps log_id, received_at, client_id and route; adds parse_ok, request_id,
    every request field as DOUBLE or STRING (NULL unless the JSON type fits)
    and ``pref_text`` (the model preference as text, whatever its JSON type).
    Each body is read once, and all its fields are taken from that.
    """
    kept = log.select("log_id", "received_at", "client_id", "route", nonfinite_to_null(F.col("body")).alias("body"))
    kind = {pa.bool_(): "boolean", pa.float64(): "double", pa.string(): "string"}
    added = ", ".join(f"`{name}` {kind[values.type]}" for name, values in _typed_fields([]).items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = _typed_fields(batch.column("body").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *fields.values()], [*batch.schema.names[:-1], *fields])

    return kept.mapInArrow(run, f"{kept.drop('body').schema.toDDL()}, {added}".replace(" NOT NULL", ""))


def coerce_bodies(log: DataFrame) -> DataFrame:
    """Request fields as a forgiving web form reads them.

    Booleans and strings that hold a number count as numbers, and their tag
    ``t_<field>`` says ``number``. A NaN is a number too, with NULL as its value.
    """
    typed = tag_bodies(log, nonfinite_to_text)
    fields = [("request_id", None, "request_id"), *FIELDS]
    texts = barrier(typed.select("*", *[
        F.when(F.col(f"t_{out}").isin("string", "boolean"),
               F.try_variant_get(F.col("_v"), _path(section, key), "string")).alias(f"x_{out}")
        for out, section, key in fields]))
    columns = {"parse_ok": F.col("t_root") == "object"}
    for out, section, key in fields:
        tag, text = F.col(f"t_{out}"), F.col(f"x_{out}")
        if out in STRING_FIELDS or out == "request_id":
            number = F.startswith(text, F.lit(_MARK))
            columns[out] = F.when((tag == "string") & ~number, text)
        else:
            number = (tag == "boolean") | F.regexp_replace(text, _MARK, "").rlike(_NUMBER_TEXT)
            value = F.when(tag == "boolean", (text == "true").cast("double")) \
                .when(tag == "string", F.regexp_replace(text, _MARK, "").try_cast("double")) \
                .when(tag == "number", F.try_variant_get(F.col("_v"), _path(section, key), "double"))
            columns[out] = F.when(number | (tag == "number"), F.nanvl(value, F.lit(None).cast("double")))
        columns[f"t_{out}"] = F.when(number, F.lit("number")).otherwise(tag)
    return barrier(texts.withColumns(columns).drop("_v", *[f"x_{out}" for out, _, _ in fields]))


PARSED_COLUMNS = (
    ["log_id", "received_at", "client_id", "route", "parse_ok", "request_id"]
    + [f for f, _, _ in FIELDS]
)


def parse_requests(log: DataFrame) -> DataFrame:
    """Public typed view of each distinct request (no unit conversion)."""
    return parse_bodies(distinct_requests(log)).select(*PARSED_COLUMNS)
