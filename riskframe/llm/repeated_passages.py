"""Passages that repeat across documents, found by super-k-mer partitioning.

Every window of ``WINDOW`` words has a minimiser, its smallest run of ``CORE``
words. Neighbouring windows mostly share it and travel as one packed string to
the minimiser's bucket. Equal windows meet there, and sorting them finds which
ones also start in an earlier document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.words import hash_windows, hash_words, read_table

WINDOW = 13
CORE = 3
#: Cores of fewer bytes are minimisers only where a window has no other.
SHORT = 12
#: Bytes of text for each bucket, on average.
BUCKET = 1 << 20
#: Packed bytes that a task holds before it sends them on, and strings that it compares with.
HELD, COMPARED = 48 << 20, 100_000
PACKED = pa.schema([("doc", pa.int64()), ("mark", pa.int32()), ("start", pa.int32()),
                    ("windows", pa.int32()), ("known", pa.bool_())])
NO_ID = (1 << 63) - 1


def runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, window: int,
         core: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window of each run that shares a minimiser, and the minimiser.

    Short cores rank last: common phrases are made of short words, so they
    rarely become minimisers and swamp no bucket.
    """
    cores = hash_windows(hashes, core)
    short = ends[core - 1:] - starts[:len(cores)] < SHORT
    order = short.astype(np.uint64) << np.uint64(63) | cores >> np.uint64(1)
    places = sliding_window_view(order, window - core + 1).argmin(axis=1)
    places = places + np.arange(len(places))
    cuts = np.flatnonzero(places[1:] != places[:-1])
    return np.concatenate(([0], cuts + 1)), np.concatenate((cuts, [len(places) - 1])), cores[places[np.concatenate(([0], cuts + 1))]]


def pack_runs(docs: DataFrame, buckets: int, window: int, core: int) -> DataFrame:
    """(bucket, packed, words) with the runs of all documents; ``docs`` has doc, mark and text.

    ``words`` joins the strings of all runs; the number of windows tells where each ends.

    A string that the same task has already seen in an earlier document needs no
    comparison. It is sent without its words to a bucket that its document
    picks, so a passage that many documents share does not gather in one bucket.
    """
    def pack(held: dict[int, list[tuple]]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))
        for bucket, rows in held.items():
            *columns, strings = zip(*rows)
            columns.append([x is None for x in strings])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, PACKED, options=options) as out:
                out.write_batch(pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, PACKED.types)], schema=PACKED))
            words = zstandard.compress(b" ".join(x for x in strings if x is not None), 6)
            yield pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int64()),
                                              "packed": [sink.getvalue().to_pybytes()], "words": [words]})

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, seen = defaultdict(list), 0, {}
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            for doc, mark, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
                joined = b" ".join((text.as_py() or b"").split())
                hashes, starts, ends = hash_words(joined)
                if len(hashes) < window:
                    continue
                first, last, cores = runs(hashes, starts, ends, window, core)
                places = (cores % np.uint64(buckets)).tolist()
                for a, b, start, end, bucket in zip(first.tolist(), last.tolist(), starts[first].tolist(),
                                                    ends[last + window - 1].tolist(), places):
                    words = joined[start:end]
                    if (earliest := seen.get(words, NO_ID)) < doc:
                        words, bucket = None, (doc + mark) % buckets
                    else:
                        seen[words] = min(doc, earliest)
                        size += end - start
                    held[bucket].append((doc, mark, a, b - a + 1, words))
                if len(seen) > COMPARED:
                    seen = {}
                if size > HELD:
                    yield from pack(held)
                    held, size = defaultdict(list), 0
        yield from pack(held)

    return docs.select("doc", "mark", "text").mapInArrow(split, "bucket long, packed binary, words binary")


def join_places(doc: np.ndarray, mark: np.ndarray, place: np.ndarray, window: int) -> pa.Table:
    """Stretches of words that neighbouring or overlapping windows cover."""
    order = np.lexsort((place, mark, doc))
    doc, mark, place = doc[order], mark[order], place[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (mark[1:] != mark[:-1]) | (place[1:] > place[:-1] + window)
    last = np.flatnonzero(np.append(new[1:], True)) if len(doc) else np.zeros(0, np.int64)
    return pa.table({"doc": doc[new], "mark": mark[new], "start": place[new].astype(np.int32),
                     "stop": (place[last] + window).astype(np.int32)})


def repeated_windows(rows: pa.Table, window: int) -> pa.Table:
    """Stretches of one bucket's windows that also start in a document with a smaller id."""
    table = pa.concat_tables([pa.ipc.open_stream(x.as_py()).read_all() for x in rows.column("packed")]).combine_chunks()
    known = table.filter(table["known"])
    count = known["windows"].to_numpy()
    steps = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    found = [(np.repeat(known["doc"].to_numpy(), count), np.repeat(known["mark"].to_numpy(), count),
              np.repeat(known["start"].to_numpy(), count) + steps)]
    table = table.filter(pc.invert(table["known"]))
    if len(table):
        count = table["windows"].to_numpy()
        words = np.concatenate([hash_words(zstandard.decompress(x.as_py()))[0] for x in rows["words"]])
        first = np.cumsum(count + window - 1) - (count + window - 1)
        steps = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = np.repeat(first, count) + steps
        keys, checks = hash_windows(words, window)[at], hash_windows(~words, window)[at]
        doc = np.repeat(table["doc"].to_numpy(), count)
        order = np.lexsort((doc, keys))
        new = np.append(True, keys[order][1:] != keys[order][:-1])
        earliest = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        late = order[(doc[order] > doc[earliest]) & (checks[order] == checks[earliest])]
        found.append((doc[late], np.repeat(table["mark"].to_numpy(), count)[late],
                      (np.repeat(table["start"].to_numpy(), count) + steps)[late]))
    return join_places(*(np.concatenate(x) for x in zip(*found)), window)


def remove_repeats(docs: DataFrame, window: int = WINDOW, core: int = CORE, text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of each row; ``kept`` is the text that is left.

    A word goes if a window that covers it also starts in a document with a
    smaller id. Kept words are joined by one blank. Null and blank texts are
    empty. Rows that repeat an id don't take words from each other; a document
    without an id counts as the last.
    """
    keyed = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
                        F.hash(text).alias("mark"), F.col(text).alias("text"))
    size = docs.agg(F.sum(F.octet_length(text)).alias("n")).first()["n"] or 0
    packed = pack_runs(keyed, size // BUCKET + 1, window, core)
    places = packed.groupBy("bucket").applyInArrow(
        lambda rows: repeated_windows(rows, window), "doc long, mark int, start int, stop int")
    stretches = places.groupBy("doc", "mark").agg(F.collect_list(F.struct("start", "stop")).alias("stretches"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, gone in zip(batch.column(1).cast(pa.binary()), batch.column(2).to_pylist()):
                words = (text.as_py() or b"").split()
                totals.append(len(words))
                if gone:
                    stays = np.ones(len(words), bool)
                    for x in gone:
                        stays[x["start"]:x["stop"]] = False
                    words = [words[i] for i in np.flatnonzero(stays)]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(stretches, ["doc", "mark"], "left").select("doc_id", "text", "stretches") \
        .mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document an earlier one already says, and a digest of the rest."""
    return remove_repeats(read_table(spark, root, "documents")) \
        .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
