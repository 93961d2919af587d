"""Exact nearest neighbours by cosine, with clusters of items that are skipped whole.

Angles between directions obey the triangle inequality. So an item at most
``r`` away from its cluster's centre is at least ``angle(query, centre) - r``
away from a query. Each query first searches the clusters around it, until
they hold enough items. Its worst find then rules out every cluster whose
nearest possible item is further away, and only the others are searched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import materialize

#: Items and queries that meet in one task, about, and queries compared at once.
BLOCK, SLICE = 32_768, 256
#: Items for each cluster on average, most clusters, and the sample that centres are fitted on.
CLUSTER_ITEMS, MAX_CLUSTERS, SAMPLE = 512, 4096, 40_000
#: Radians by which bounds are widened, far above rounding errors.
SLACK = 1e-6


def with_direction(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` has a direction: not NULL and not all zeros."""
    return vectors.filter(F.exists("embedding", lambda x: x != 0))


def unit_rows(embedding: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = embedding.combine_chunks() if isinstance(embedding, pa.ChunkedArray) else embedding
    values = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1, 1))


def fit_centres(sample: np.ndarray, clusters: int, rounds: int = 8) -> np.ndarray:
    """Directions in the middle of the sample's clusters, by spherical k-means."""
    start = np.random.default_rng(0).permutation(len(sample))[:clusters]
    centres = sample[start]
    for _ in range(rounds):
        own = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-300), centres)
    return centres


@dataclass
class Clusters:
    """Centre, number of items and greatest angle from centre to item of each cluster."""

    centres: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    shelves: np.ndarray | None = None

    def shelve(self, block: int) -> None:
        """Put consecutive clusters on shelves of about ``block`` items, so that a query is sent once to a shelf."""
        self.shelves = np.unique((np.cumsum(self.sizes) - self.sizes) // block, return_inverse=True)[1]

    def around(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Which clusters each query searches first: the nearest that together hold ``k`` items."""
        order = np.argsort(angles(queries, self.centres), axis=1, kind="stable")
        before = np.cumsum(self.sizes[order], axis=1) - self.sizes[order]
        out = np.zeros(order.shape, bool)
        np.put_along_axis(out, order, before < k, axis=1)
        return out & (self.sizes > 0)

    def within(self, queries: np.ndarray, reach: np.ndarray) -> np.ndarray:
        """Which clusters may hold an item within ``reach`` (an angle for each query)."""
        return (angles(queries, self.centres) - self.radii <= reach[:, None] + SLACK) & (self.sizes > 0)


def assign(items: DataFrame, item: str, centres: np.ndarray) -> DataFrame:
    """Add each item's nearest centre and the angle to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = angles(unit_rows(batch.column("embedding")), centres) if batch.num_rows else np.zeros((0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found.argmin(1), pa.int32()), pa.array(found.min(1))],
                                             [*batch.schema.names, "_cluster", "_angle"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema)
    return items.mapInArrow(run, f"{kinds}, _cluster int, _angle double")


def nearest(queries: DataFrame, items: DataFrame, k: int, key: str = "log_id", item: str = "chunk_id",
            block: int = BLOCK, clusters: int | None = None) -> DataFrame:
    """(key, rank, item, similarity): the k items of highest cosine similarity, ties by item.

    Both tables have an ``embedding``. Vectors without a direction have no neighbours
    and are nobody's neighbour. The result is that of comparing all pairs. Centres
    are fitted on a sample, which decides only how many clusters can be skipped.
    Clusters stand on shelves, each searched in a task of its own, or in blocks if it
    is large. A query is sent to a shelf once, whatever the number of clusters it searches there.
    """
    queries, items = (with_direction(x).select(c, "embedding") for x, c in ((queries, key), (items, item)))
    count = items.count()
    clusters = clusters or min(MAX_CLUSTERS, count // CLUSTER_ITEMS + 1)
    sample = items.orderBy(F.xxhash64(item)).limit(SAMPLE).select("embedding").toArrow()["embedding"] if clusters > 1 else None
    centres = fit_centres(unit_rows(sample), clusters) if sample else None
    if centres is None:
        held = items.withColumns({"_cluster": F.lit(0), "_angle": F.lit(np.pi)})
        known = Clusters(np.zeros((1, 1)), np.array([count]), np.array([np.pi]))
    else:
        held = materialize(assign(items, item, centres), "clustered-items")
        known = Clusters(centres, np.zeros(len(centres), np.int64), np.zeros(len(centres)))
        for row in held.groupBy("_cluster").agg(F.count("*").alias("n"), F.max("_angle").alias("r")).collect():
            known.sizes[row["_cluster"]], known.radii[row["_cluster"]] = row["n"], row["r"]

    known.shelve(block)
    search = _searcher(held, known, k, key, item, block)
    if centres is None:
        return _best(search(_choose(queries, known, lambda q, _: np.ones((len(q), 1), bool))), k, key, item)
    first = materialize(_best(search(_choose(queries, known, lambda q, _: known.around(q, k))), k, key, item), "near-items")
    worst = first.filter(F.col("rank") == k).select(key, F.col("similarity").alias("_worst"))

    def others(q: np.ndarray, similarity: np.ndarray) -> np.ndarray:
        return known.within(q, np.arccos(np.clip(similarity, -1, 1))) & ~known.around(q, k)

    # a query without k finds yet has searched every cluster already
    rest = search(_choose(queries.join(worst.hint("merge"), key), known, others))
    return _best(first.select(key, item, "similarity").unionByName(rest), k, key, item)


def _choose(queries: DataFrame, known: Clusters, choose: Callable[[np.ndarray, np.ndarray | None], np.ndarray]) -> DataFrame:
    """One row for each query and shelf to search, with a bit for each cluster of the shelf.

    ``_worst`` is the similarity that a find must reach.
    """
    own = queries.columns[:2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                worst = part.column(2).to_numpy() if part.num_columns > 2 else None
                chosen = choose(unit_rows(part.column(1)), worst)
                least = np.full(len(chosen), -2.0) if worst is None else worst
                for shelf in range(known.shelves[-1] + 1):
                    bits = chosen[:, known.shelves == shelf]
                    row = np.flatnonzero(bits.any(axis=1))
                    if len(row):
                        yield pa.RecordBatch.from_arrays(
                            [*part.take(pa.array(row)).columns[:2], pa.array(np.full(len(row), shelf, np.int32)), pa.array(least[row]),
                             pa.array([b.tobytes() for b in np.packbits(bits[row], axis=1)], pa.binary())],
                            [*own, "_shelf", "_worst", "_bits"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in queries.schema[:2])
    return queries.mapInArrow(run, f"{kinds}, _shelf int, _worst double, _bits binary")


def _best(pairs: DataFrame, k: int, key: str, item: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(F.col("similarity").desc(), F.col(item))
    return pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k) \
        .select(key, F.col("rank").cast("int").alias("rank"), item, "similarity")


def _searcher(held: DataFrame, known: Clusters, k: int, key: str, item: str, block: int) -> Callable[[DataFrame], DataFrame]:
    """Compares queries with the chosen clusters of the shelf that each row names; keeps k finds for each row and block."""
    shelves = known.shelves
    parts = F.array(*[F.lit(int(n)) for n in np.bincount(shelves, known.sizes) // block + 1])
    shelf = F.get(F.split(F.lit(",".join(map(str, shelves))), ",").cast("array<int>"), F.col("_cluster"))
    held = held.select(item, "embedding", "_cluster", shelf.alias("_shelf"))

    def deal(column: str, blocks: Column) -> Column:
        return F.pmod(F.xxhash64(column), blocks).cast("int")

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by(item)  # places then settle ties
        rows, places, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(left) and len(right):
            a, b, clusters = unit_rows(left["embedding"]), unit_rows(right["embedding"]), right["_cluster"].to_numpy()
            worst = left["_worst"].to_numpy()
            bits = np.unpackbits(np.frombuffer(b"".join(left["_bits"].to_pylist()), np.uint8).reshape(len(left), -1), axis=1)
            members = [(bit, np.flatnonzero(clusters == c)) for bit, c in enumerate(np.flatnonzero(shelves == right["_shelf"][0].as_py()))]
            for start in range(0, len(a), SLICE):
                row, place, value = [], [], []
                for bit, own in members:
                    asked = start + np.flatnonzero(bits[start:start + SLICE, bit])
                    if len(asked) and len(own):
                        # rounded, since equal vectors may differ in their last bits
                        found = np.round(a[asked] @ b[own].T, 12)
                        least = worst[asked, None]
                        if len(own) > k and (least < -1).any():
                            least = np.maximum(least, np.partition(found, -k, axis=1)[:, [-k]])
                        i, j = np.nonzero(found >= least)
                        row.append(asked[i])
                        place.append(own[j])
                        value.append(found[i, j])
                if row:
                    row, place, value = map(np.concatenate, (row, place, value))
                    order = np.lexsort((place, -value, row))
                    ranked = row[order]
                    top = order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]
                    rows.append(row[top])
                    places.append(place[top])
                    values.append(value[top])
        rows, places, values = map(np.concatenate, (rows, places, values))
        return pa.table({key: left[key].take(pa.array(rows)), item: right[item].take(pa.array(places)),
                         "similarity": pa.array(values, pa.float64())})

    def search(asked: DataFrame) -> DataFrame:
        kind, name = (x.schema[c].dataType.simpleString() for x, c in ((asked, key), (held, item)))
        loads = asked.groupBy("_shelf").agg((F.floor(F.count("*") / block) + 1).cast("int").alias("_loads"))
        items = held.join(F.broadcast(loads), "_shelf").select(
            item, "embedding", "_cluster", "_shelf", deal(item, F.get(parts, F.col("_shelf"))).alias("_i"),
            F.explode(F.sequence(F.lit(0), F.col("_loads") - 1)).alias("_q"))
        wanted = asked.join(F.broadcast(loads), "_shelf").select(
            key, "embedding", "_worst", "_bits", "_shelf", deal(key, F.col("_loads")).alias("_q"),
            F.explode(F.sequence(F.lit(0), F.get(parts, F.col("_shelf")) - 1)).alias("_i"))
        groups = ["_shelf", "_q", "_i"]
        return wanted.groupBy(*groups).cogroup(items.groupBy(*groups)).applyInArrow(best, f"`{key}` {kind}, `{item}` {name}, similarity double")

    return search
