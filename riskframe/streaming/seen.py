"""Ids that a stream has stored, kept so that a batch reads only those it may meet again.

Each batch adds its ids, dealt to buckets by hash, with a Bloom filter for each
bucket. A later batch tests its own ids on the filters first. Only buckets
that may hold one of them are read, and the rest of the history stays where it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources.tables import path_exists

BUCKETS = 16
#: Bits for each id and places that it sets: about one id in a hundred passes a filter by chance.
BITS, PLACES = 10, 7


def bit_places(hashes: np.ndarray, size: int) -> np.ndarray:
    """The places [n, PLACES] that 64-bit hashes set in a filter of ``size`` bits."""
    h = hashes.astype(np.int64).view(np.uint64)
    first, step = h & np.uint64(0xFFFFFFFF), (h >> np.uint64(32)) | np.uint64(1)
    return ((first[:, None] + np.arange(PLACES, dtype=np.uint64) * step[:, None]) % np.uint64(size)).astype(np.int64)


def make_filter(hashes: np.ndarray) -> bytes:
    bits = np.zeros(-(-len(hashes) * BITS // 8) * 8, bool)
    bits[bit_places(hashes, len(bits)).ravel()] = True
    return np.packbits(bits).tobytes()


def may_hold(bits: bytes, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the filter; never false for one that is."""
    known = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
    return known[bit_places(hashes, len(known))].all(axis=1)


class SeenIds:
    """The ids under one folder; ``key`` is a column of whole numbers."""

    def __init__(self, spark: SparkSession, folder: str, key: str = "log_id", buckets: int = BUCKETS):
        self.spark, self.folder, self.key, self.buckets = spark, folder, key, buckets

    def _dealt(self, ids: DataFrame) -> DataFrame:
        found = F.xxhash64(self.key)
        return ids.select(self.key, found.alias("_hash"), F.pmod(found, F.lit(self.buckets)).cast("int").alias("bucket"))

    def add(self, ids: DataFrame, batch_id: int) -> None:
        """Store a batch's ids; storing the same batch again replaces it."""
        dealt = self._dealt(ids).withColumn("batch_id", F.lit(batch_id)).repartition("bucket")

        def build(rows: pa.Table) -> pa.Table:
            return pa.table({"bucket": rows["bucket"][:1], "bits": pa.array([make_filter(rows["_hash"].to_numpy())], pa.binary())})

        filters = dealt.groupBy("bucket").applyInArrow(build, "bucket int, bits binary").withColumn("batch_id", F.lit(batch_id))
        for table, parts, name in ((dealt.drop("_hash"), ["batch_id", "bucket"], "ids"), (filters, ["batch_id"], "filters")):
            table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(f"{self.folder}/{name}")

    def buckets_to_read(self, ids: DataFrame, batch_id: int) -> list[tuple[int, int]]:
        """(batch, bucket) of earlier batches that may hold one of the ids."""
        if not path_exists(self.spark, f"{self.folder}/filters"):
            return []
        earlier = self.spark.read.schema("bucket int, bits binary, batch_id long").parquet(f"{self.folder}/filters") \
            .where(F.col("batch_id") < batch_id)

        def test(mine: pa.Table, filters: pa.Table) -> pa.Table:
            hashes = mine["_hash"].to_numpy()
            hit = [len(hashes) > 0 and bool(may_hold(b.as_py(), hashes).any()) for b in filters["bits"]]
            return filters.select(["batch_id", "bucket"]).filter(pa.array(hit, pa.bool_()))

        hits = self._dealt(ids).groupBy("bucket").cogroup(earlier.groupBy("bucket")).applyInArrow(test, "batch_id long, bucket int")
        return sorted((r["batch_id"], r["bucket"]) for r in hits.collect())

    def unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The rows whose id no earlier batch stored."""
        found = self.buckets_to_read(rows, batch_id)
        if not found:
            return rows
        kind = rows.schema[self.key].dataType.simpleString()
        stored = self.spark.read.schema(f"{self.key} {kind}").parquet(
            *[f"{self.folder}/ids/batch_id={b}/bucket={n}" for b, n in found])
        return rows.join(stored, self.key, "left_anti")
