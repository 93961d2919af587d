"""Near-duplicate documents by a multi-index join of MinHash signatures.

A signature is ``CHUNKS`` chunks of ``PER_CHUNK`` short hashes. If two signatures
differ in fewer than ``2 * CHUNKS`` hashes, some chunk differs in one at most;
leaving out each hash of each chunk in turn therefore gives the pair a key in
common. Documents with common keys form families, within which full shingle
sets are compared. All these tables are merged by key: they compress so well that
Spark would take them for small ones and hold each whole in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components
from riskframe.llm.words import LOWER_BYTES, hash_windows, hash_words, read_table
from riskframe.session import materialize

SHINGLE = 5
CHUNKS, PER_CHUNK = 8, 6
#: Odd multipliers that reorder the shingles for each hash of a signature.
ORDERS = np.random.default_rng(5).integers(0, 1 << 63, CHUNKS * PER_CHUNK, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Shingles that one comparing task holds, about; larger families are compared block by block.
BLOCK = 4_000_000


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of the runs of five lower-cased words; a shorter text is one run."""
    words, _, _ = hash_words(b" ".join((text or b"").translate(LOWER_BYTES).split()))
    return np.unique(hash_windows(words, min(SHINGLE, len(words)))) if len(words) else words


def signature(found: np.ndarray) -> np.ndarray:
    """Sixteen bits of the smallest hash in each order."""
    return np.array([(found * order).min() >> np.uint64(7) & np.uint64(0xFFFF) for order in ORDERS], np.int32)


def sign(docs: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, shingle_set, signature) of each row; a text without words has no set."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, signatures = [], [], []
            for value in batch.column(1).cast(pa.binary()):
                found = shingles(value.as_py())
                sizes.append(len(found))
                sets.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                signatures.append(signature(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                 pa.array(signatures, pa.list_(pa.int32()))], ["doc_id", "n_shingles", "shingle_set", "signature"])

    return docs.select("doc_id", text).mapInArrow(
        run, f"doc_id {kind}, n_shingles long, shingle_set binary, signature array<int>")


def chunk_keys() -> list:
    """A key for each chunk and each hash of it that is left out."""
    hashes = [F.col("signature")[i] for i in range(CHUNKS * PER_CHUNK)]
    return [F.xxhash64(F.lit(at), *[h for i, h in enumerate(hashes) if i // PER_CHUNK == at // PER_CHUNK and i != at])
            for at in range(CHUNKS * PER_CHUNK)]


def candidate_families(sets: DataFrame) -> DataFrame:
    """(node, root) of sets that common keys connect. Each key ties its sets to one of them only."""
    keys = sets.select("node", F.explode(F.array(*chunk_keys())).alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    ties = keys.join(shared.hint("merge"), "key").where("node > hub").select(F.col("node").alias("u"), F.col("hub").alias("v"))
    return connected_components(ties.distinct())


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose likeness reaches ``percent``, none within a connected group."""
    sizes = np.array([len(s) for s in sets])
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    held = np.zeros(tokens.max() + 1, np.int32)
    group, links = np.arange(len(sets)), []
    for at in range(len(sets) - 1):
        if (group[at + 1:] == group[at]).all():
            continue
        own, later = tokens[starts[at]:starts[at] + sizes[at]], starts[at + 1]
        held[own] = 1
        common = np.add.reduceat(held[tokens[later:]], starts[at + 1:] - later)
        held[own] = 0
        alike = 100 * common >= percent * (sizes[at] + sizes[at + 1:] - common)
        for other in np.flatnonzero(alike) + at + 1:
            if group[other] != group[at]:
                group[group == group[other]] = group[at]
                links.append((at, int(other)))
    return links


def confirm(members: DataFrame, docs: DataFrame, percent: int, text: str, block: int) -> DataFrame:
    """Links between the sets of one family, each checked on the full sets.

    ``members`` has node, root, doc_id, shingle_set and n_shingles. A family too large for one
    task is cut into blocks, and each pair of blocks is compared by itself.
    """
    blocks = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / block).cast("int").alias("blocks"))
    spread = members.join(blocks.hint("merge"), "root").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("node", "root", F.col("doc_id").alias("_doc"), "shingle_set",
                F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    texts = docs.select("doc_id", F.col(text).alias("body")).join(spread.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_doc")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        nodes, sets = [], []
        for node, wanted, body in zip(rows["node"], rows["shingle_set"], rows["body"]):
            found = shingles((body or "").encode())
            if hashlib.blake2b(found.tobytes(), digest_size=16).digest() == bytes(wanted):
                nodes.append(node)
                sets.append(found)
        links = linked(sets, percent) if sets else []
        return pd.DataFrame([(nodes[a], nodes[b]) for a, b in links], columns=["u", "v"]).astype("int64")

    return texts.select("root", "low", "high", "node", "shingle_set", "body") \
        .groupBy("root", "low", "high").applyInPandas(compare, "u long, v long")


def group_near_duplicates(docs: DataFrame, percent: int = 80, text: str = "text", block: int = BLOCK) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each row of ``docs``.

    Two documents are linked if their shingle sets share ``percent`` of their union.
    ``component_id`` is the smallest id that links lead to, the own one included.
    Null, empty and blank texts are linked with nothing. Equal sets meet once,
    whatever the number of copies.
    """
    signed = materialize(sign(docs, text), "signatures")
    sets = materialize(
        signed.where("n_shingles > 0").groupBy("shingle_set").agg(
            F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id()), "shingle-sets")
    families = candidate_families(sets)
    rooted = families.union(families.select("root", "root").distinct())
    members = sets.drop("signature").join(rooted.hint("merge"), "node")
    groups = connected_components(confirm(members, docs, percent, text, block))
    named = sets.select("node", "shingle_set", "doc_id").join(groups.hint("merge"), "node", "left") \
        .withColumn("root", F.coalesce("root", "node"))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest.hint("merge"), "root").select("shingle_set", "component_id")
    return signed.join(named.hint("merge"), "shingle_set", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to, and which one stays."""
    groups = group_near_duplicates(read_table(spark, root, "documents"), percent=85)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies; repeated rows stay once."""
    kept = group_near_duplicates(docs).where("doc_id <=> component_id").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi").dropDuplicates(["doc_id", "text"])
