"""Tables of near-duplicate search are merged by key, not held whole in memory."""

from pyspark.sql import functions as F

from riskframe.llm.components import _stars
from riskframe.llm.near_duplicates import group_near_duplicates


def joins(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {name for name in ("SortMergeJoin", "BroadcastHashJoin") if name in plan}


def test_links_are_merged_however_small_their_files(spark, scratch):
    spark.range(1, 9).select(F.col("id").alias("u"), (F.col("id") - 1).alias("v")).write.parquet(f"{scratch}/links")
    assert joins(_stars(spark.read.parquet(f"{scratch}/links"))) == {"SortMergeJoin"}


def test_groups_are_merged_with_documents_however_small_their_files(spark, scratch):
    spark.range(6).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("one two three four five six"), F.col("id") % 2).alias("text")) \
        .write.parquet(f"{scratch}/documents")
    groups = group_near_duplicates(spark.read.parquet(f"{scratch}/documents"))
    assert joins(groups) == {"SortMergeJoin"}
    assert {r["doc_id"]: r["component_id"] for r in groups.collect()} == {i: i % 2 for i in range(6)}
