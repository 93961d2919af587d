"""Data profiles of the labelled table: missingness, ranges, duplicates, fingerprint.

Each profile is a single aggregation pass (partial aggregates on every task,
one small exchange) followed by work on a handful of result rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe import presets as P
from riskframe.functions.columns import plain_double


def _stack(pairs: Sequence[tuple[str, str]], names: tuple[str, str]) -> str:
    body = ", ".join(f"'{label}', `{col}`" for label, col in pairs)
    return f"stack({len(pairs)}, {body}) as ({names[0]}, {names[1]})"


def missingness_profile(df: DataFrame) -> DataFrame:
    """Percentage of NULLs per column, ranked highest first (ties by name)."""
    cols = df.columns
    agg = df.agg(*[
        (F.avg(F.col(c).isNull().cast("double")) * F.lit(100.0)).alias(c) for c in cols
    ])
    long = agg.selectExpr(_stack([(c, c) for c in cols], ("column_name", "missing_pct")))
    w = Window.orderBy(F.col("missing_pct").desc_nulls_last(), F.col("column_name"))
    return long.select(
        "column_name", F.col("missing_pct").cast("double"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def feature_ranges(df: DataFrame,
                   feature_sets: Mapping[str, Sequence[str]] = P.FEATURE_SETS) -> DataFrame:
    """Minimum and maximum of every feature of every feature set, in one pass."""
    feats = sorted({f for fs in feature_sets.values() for f in fs})
    agg = df.agg(*[F.struct(F.min(f).alias("lo"), F.max(f).alias("hi")).alias(f) for f in feats])
    rows = [F.struct(F.lit(s).alias("feature_set"), F.lit(f).alias("feature"),
                     F.col(f"`{f}`.lo").cast("double").alias("min_value"),
                     F.col(f"`{f}`.hi").cast("double").alias("max_value"))
            for s, fs in feature_sets.items() for f in fs]
    return agg.select(F.inline(F.array(*rows)))


def duplicate_keys(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values that occur in more than one row, per table: (table_name, key_value, n_rows)."""
    parts = []
    for name, (df, key) in tables.items():
        parts.append(
            df.filter(F.col(key).isNotNull()).groupBy(F.col(key).cast("long").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("n_rows")).filter("n_rows > 1")
            .select(F.lit(name).alias("table_name"), "key_value", F.col("n_rows").cast("long"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _csv_line(df: DataFrame, columns: Sequence[str]) -> Column:
    """The named columns of a row as one line of CSV text, NULL as nothing.

    Neighbouring DOUBLE columns share one expression: written out for each, the
    plan fills the driver.
    """
    parts = []
    for double, names in groupby(columns, lambda c: isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))):
        if double:
            values = F.array(*[F.col(c).cast("double") for c in names])
            parts.append(F.transform(values, lambda x: F.coalesce(plain_double(x), F.lit(""))))
        else:
            parts += [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in names]
    return F.concat(F.concat_ws(",", *parts), F.lit("\n"))


def dataset_fingerprint(labelled: DataFrame,
                        columns: Sequence[str] = P.FINGERPRINT_COLUMNS,
                        key: str = P.KEY, label: str = P.LABEL,
                        n_rows: int = P.FINGERPRINT_ROWS,
                        n_hex: int = P.FINGERPRINT_HEX) -> DataFrame:
    """Short SHA-256 of the first ``n_rows`` labelled rows in key order, as CSV text.

    The row cap is part of the definition of the fingerprint; the top-n is a
    distributed TakeOrderedAndProject, and only those rows meet in one group.
    """
    rows = labelled.filter(F.col(label).isNotNull()).select(*columns) \
        .orderBy(key).limit(n_rows)
    line = _csv_line(rows, columns)
    text = rows.select(F.col(key).alias("_k"), line.alias("_line")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_k", "_line"))),
                                 lambda s: s["_line"]), "").alias("_body"),
        F.count(F.lit(1)).alias("rows_hashed"),
    )
    header = ",".join(columns) + "\n"
    return text.select(
        F.substring(F.sha2(F.concat(F.lit(header), F.coalesce(F.col("_body"), F.lit(""))), 256),
                    1, n_hex).alias("fingerprint"),
        F.col("rows_hashed").cast("long"),
    )


def training_data_hash(labelled: DataFrame, columns: Sequence[str] = P.FINGERPRINT_COLUMNS,
                       label: str = P.LABEL) -> DataFrame:
    """Content hash of all labelled rows, whatever their order: row hashes added modulo 2**48."""
    rows = labelled.filter(F.col(label).isNotNull())
    line = _csv_line(rows, columns)
    value = F.conv(F.substring(F.sha2(line, 256), 1, 12), 16, 10).cast("decimal(38,0)")
    total = F.coalesce(F.sum("value"), F.lit(0).cast("decimal(38,0)")) % F.lit(1 << 48)
    return rows.select(value.alias("value")).agg(
        F.lpad(F.lower(F.hex(total.cast("long"))), 12, "0").alias("fingerprint"),
        F.count(F.lit(1)).alias("rows_hashed"))


def data_overview(labelled: DataFrame,
                  feature_sets: Mapping[str, Sequence[str]] = P.FEATURE_SETS,
                  label: str = P.LABEL) -> DataFrame:
    """Counts, positive rate, missingness and ranges as one long (section, name, value) table."""
    from riskframe.operators.cohort import label_summary

    s = label_summary(labelled)
    counts = s.select(F.inline(F.array(
        F.struct(F.lit("total_rows").alias("name"), F.col("total_rows").cast("double").alias("value")),
        F.struct(F.lit("labeled_rows").alias("name"), F.col("labeled_rows").cast("double").alias("value")),
        F.struct(F.lit("positive_rate").alias("name"), F.col("positive_rate").alias("value")),
    ))).select(F.lit("counts").alias("section"), "name", "value")
    miss = missingness_profile(labelled).select(
        F.lit("missing_pct").alias("section"), F.col("column_name").alias("name"),
        F.col("missing_pct").alias("value"))
    ranges = feature_ranges(labelled, feature_sets)
    mins = ranges.select(F.concat(F.lit("min_"), "feature_set").alias("section"),
                         F.col("feature").alias("name"), F.col("min_value").alias("value"))
    maxs = ranges.select(F.concat(F.lit("max_"), "feature_set").alias("section"),
                         F.col("feature").alias("name"), F.col("max_value").alias("value"))
    return counts.unionByName(miss).unionByName(mins).unionByName(maxs)
