"""A store of model bundles in which a new version replaces the old at once, or not at all.

Every version has a folder of its own. It counts from the moment an empty
marker file named after it exists, which is written last; so readers see either the
old bundles or the new ones, on any file system. A publisher that stops halfway
leaves a folder that no marker names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

BUNDLE_SCHEMA = (
    "variant string, model_id string, base_features array<string>, feature_order array<string>, "
    "medians array<struct<feature:string,value:double>>, indicator_features array<string>, "
    "threshold double, min_recall double, selection_method string, low_lt double, "
    "medium_lt double, bias double, trees array<struct<tree:int,node:int,feature:string,"
    "split:double,left_node:int,right_node:int,leaf:double,cover:double>>, "
    "created_at timestamp, dataset_fingerprint string")


def _files(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, store: str) -> list[str]:
    """Published versions, oldest first."""
    place, files = _files(spark, f"{store}/published")
    return sorted(f.getPath().getName() for f in files.listStatus(place)) if files.exists(place) else []


def publish_bundles(bundles: DataFrame, store: str) -> str:
    """Write bundles as a new version and make it the current one; returns its folder.

    Of two publishers at the same time one wins, the same for every reader.
    """
    spark = bundles.sparkSession
    known = versions(spark, store)
    name = f"{int(known[-1].split('-')[0]) + 1 if known else 1:09d}-{uuid.uuid4().hex[:12]}"
    folder = f"{store}/versions/{name}"
    bundles.write.parquet(f"{folder}/model_bundles.parquet")
    marker, files = _files(spark, f"{store}/published/{name}")
    files.create(marker, False).close()
    return folder


def current_bundles(spark: SparkSession, store: str) -> str:
    """The folder of the current version, which holds a ``model_bundles`` table."""
    known = versions(spark, store)
    if not known:
        raise FileNotFoundError(f"no bundles are published under {store}")
    return f"{store}/versions/{known[-1]}"
