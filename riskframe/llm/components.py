"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import materialize


def _stars(links: DataFrame) -> DataFrame:
    """Tie every node's neighbours to the smallest node around it.

    First larger neighbours move to the minimum, then smaller ones; the graph's
    components stay the same while its trees grow flat. Tables of links are merged by
    node, since they take far more memory than their compressed files suggest.
    """
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.where("v > u").join(lowest.hint("merge"), "u") \
        .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    lowest = large.groupBy("u").agg(F.min("v").alias("m"))
    return large.join(lowest.hint("merge"), "u").select(F.inline(F.array(
        F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v"))))) \
        .where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node but the roots; the root is the smallest node reachable.

    ``links`` has two long columns, ``u`` and ``v``. Every pass is written to the
    shared folder, so that a lost executor costs one pass at most.
    """
    marks = [F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))]
    now = materialize(links.where("u <> v"), "links")
    seen = None
    while (mark := tuple(now.agg(*marks).first())) != seen:
        seen = mark
        now = materialize(_stars(now), "links")
    return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
