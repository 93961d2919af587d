"""Exact running totals, and so ranks and medians, without a single-task window.

A window ordered over a whole group puts the group on one task. Here all rows
are dealt to ranges of their sort order, as many as their number asks for;
each range is a window partition of its own, and the totals of earlier ranges
are added back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import materialize

ROWS_PER_RANGE = 1_000_000
#: Shares of the values between which approximate quantiles place a median for certain, and their accuracy.
BRACKET, ACCURACY = (0.49, 0.51), 10_000


def prefix_sums(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                value_cols: Sequence[str], prefix: str = "before_",
                rows_per_range: int | None = None, at_most: int | None = None) -> DataFrame:
    """For every row, the sums of ``value_cols`` over rows of its group that sort strictly before it.

    ``order_cols`` must order the rows of a group strictly. Ranges follow groups and order
    together, so a group of any size is spread. ``at_most`` is a known limit of
    the row count, which saves counting.
    """
    rows_per_range = rows_per_range or ROWS_PER_RANGE
    rows = df.count() if at_most is None else at_most
    groups = list(group_cols)
    before = Window.unboundedPreceding, -1
    if rows <= rows_per_range:
        own = Window.partitionBy(*groups).orderBy(*order_cols).rowsBetween(*before)
        return df.select("*", *[F.coalesce(F.sum(v).over(own), F.lit(0)).alias(prefix + v) for v in value_cols])

    # written, since the bounds of ranges may differ when a lost range is dealt again
    ranged = materialize(df.repartitionByRange(-(-rows // rows_per_range), *groups, *order_cols)
                         .withColumn("_range", F.spark_partition_id()), "ranges")
    totals = ranged.groupBy(*groups, "_range").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(*before)  # one row for each range
    offsets = totals.select(*[F.col(c).alias(f"_g_{c}") for c in groups], F.col("_range").alias("_r"), *[
        F.coalesce(F.sum(f"_t_{v}").over(earlier), F.lit(0)).alias(f"_o_{v}") for v in value_cols])
    same = F.col("_range") == F.col("_r")
    for c in groups:
        same &= F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    own = Window.partitionBy("_range", *groups).orderBy(*order_cols).rowsBetween(*before)
    return ranged.join(offsets, same).select(*df.columns, *[
        (F.coalesce(F.sum(v).over(own), F.lit(0)) + F.col(f"_o_{v}")).alias(prefix + v) for v in value_cols])


def medians(df: DataFrame, columns: Sequence[str], rows_per_range: int | None = None) -> dict[str, float | None]:
    """The exact median of each column, NULLs left out; the mean of the two middle values for an even count.

    Approximate quantiles bracket each median. Only values inside the bracket are
    counted and ranked, in ranges, so no task holds a column.
    """
    names = [f"c{i}" for i in range(len(columns))]
    values = df.select(*[F.col(c).cast("double").alias(n) for c, n in zip(columns, names)])
    seen = values.agg(*[F.struct(F.count(n).alias("rows"), F.percentile_approx(n, list(BRACKET), ACCURACY).alias("between")).alias(n)
                        for n in names]).first()
    known = [n for n in names if seen[n]["rows"]]
    if not known:
        return dict.fromkeys(columns)
    low, high = ({n: seen[n]["between"][i] for n in known} for i in (0, 1))
    below = values.agg(*[F.count_if(F.col(n) < low[n]).alias(n) for n in known]).first()
    inside = F.array(*[F.struct(F.lit(n).alias("name"), F.when(F.col(n).between(low[n], high[n]), F.col(n)).alias("value")) for n in known])
    counted = values.select(F.inline(inside)).where("value IS NOT NULL").groupBy("name", "value").agg(F.count("*").alias("n"))
    total = sum(seen[n]["rows"] for n in known)
    ranked = prefix_sums(counted, ["name"], ["value"], ["n"], rows_per_range=rows_per_range,
                         at_most=total if total <= (rows_per_range or ROWS_PER_RANGE) else None)

    def holds(places: dict[str, int]) -> F.Column:
        """Whether a value stands at its column's place, counted from 0 within the bracket."""
        place = F.get(F.array(*[F.lit(places[n]) for n in known]), F.array_position(F.array(*map(F.lit, known)), F.col("name")).cast("int") - 1)
        return (F.col("before_n") <= place) & (place < F.col("before_n") + F.col("n"))

    lower = holds({n: (seen[n]["rows"] - 1) // 2 - below[n] for n in known})
    upper = holds({n: seen[n]["rows"] // 2 - below[n] for n in known})
    middle = ranked.groupBy("name").agg(((F.max(F.when(lower, F.col("value"))) + F.max(F.when(upper, F.col("value")))) / 2).alias("median"))
    found = {r["name"]: r["median"] for r in middle.collect()}
    return {c: found.get(n) for c, n in zip(columns, names)}
