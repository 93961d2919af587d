"""Best-fit packing of tokenised documents into sequences of one length.

Pieces and the gaps of open sequences are dealt evenly to shards. Each shard
sorts both by size; every gap looks up the largest piece that fits, claims on
the same piece are settled by rank, the gaps shrink, and the sweep repeats.
What finds no gap moves on with all gaps to a second, smaller set of shards.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.words import read_table
from riskframe.session import materialize

LENGTH = 4096
TOKENIZER = "word_bpe_49k.json"
#: Id that ends every document.
END = 1
#: Pieces and gaps that one shard holds on average.
SHARD = 200_000
#: Words whose ids a worker remembers, about; beyond that it keeps the most used half of them at most.
REMEMBERED = 300_000
#: Parts of words whose ids it remembers besides, without the marks and capitals that make words differ.
PARTS = 600_000
#: ASCII marks that often follow a word.
MARKS = b".,;:!?*#$%&|"


class WordIds(dict):
    """Numbers words as they come and keeps each word's token ids.

    A word that ends in a letter, with or without marks behind it, is cut as the
    tokenizer's rules cut it, and each part goes to its model once. Other words,
    and any that may hold a special token, go through the whole tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.parts: dict[str, bytes] = {}  # ids as bytes, which take a third of the memory of lists
        self.wholes: dict[str, bytes] = {}
        self.pending: list[bytes] = []
        self.ids, self.ends = array("I"), array("q", [0])
        self.uses = np.zeros(0, np.int64)

    def forget(self) -> None:
        """Drop words used once, and the less used ones if too many are left."""
        kept = np.flatnonzero(self.uses > 1)
        if len(kept) > REMEMBERED // 2:
            kept = np.sort(kept[np.argsort(-self.uses[kept], kind="stable")[:REMEMBERED // 2]])
        words, ids, ends = list(self), self.ids, self.ends
        self.clear()
        self.ids, self.ends = array("I"), array("q", [0])
        for number, old in enumerate(kept.tolist()):
            self[words[old]] = number
            self.ids.extend(ids[ends[old]:ends[old + 1]])
            self.ends.append(len(self.ids))
        self.uses = self.uses[kept] // 2
        for known in (self.parts, self.wholes):
            if len(known) > PARTS:
                known.clear()

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.pending.append(word)
        return number

    def part(self, text: str) -> bytes:
        if (ids := self.parts.get(text)) is None:
            ids = self.parts[text] = array("I", [t.id for t in self.tokenizer.model.tokenize(text)]).tobytes()
        return ids

    def whole(self, text: str) -> bytes:
        if text.isascii() and text.isalpha():
            return self.part(text.lower())
        if (ids := self.wholes.get(text)) is None:
            clean = self.tokenizer.normalizer.normalize_str(text)
            split = self.tokenizer.pre_tokenizer.pre_tokenize_str(clean)
            ids = self.wholes[text] = b"".join(self.part(part) for part, _ in split)
        return ids

    def learn(self) -> None:
        """Find the ids of words seen since the last call."""
        for word in self.pending:
            body = word.rstrip(MARKS)
            text = body.decode("utf-8", "replace")
            if text and text[-1].isalpha() and b"<|" not in word:
                self.ids.frombytes(self.whole(text))  # letters and the marks behind them never share a token
                if len(body) < len(word):
                    self.ids.frombytes(self.part(word[len(body):].decode()))
            else:
                self.ids.extend(self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids)
            self.ends.append(len(self.ids))
        self.pending = []

    def encode(self, texts: list[bytes | None]) -> Iterator[np.ndarray]:
        """The token ids of each text, without the end."""
        if len(self) > REMEMBERED:
            self.forget()
        numbers = []
        for text in texts:
            words = (text or b"").split()
            numbers.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
        self.learn()
        uses = np.bincount(np.concatenate([*numbers, np.zeros(0, np.int64)]), minlength=len(self))
        uses[:len(self.uses)] += self.uses
        self.uses = uses
        ids, ends = np.array(self.ids, dtype="<u4"), np.array(self.ends)
        for n in numbers:
            sizes = ends[n + 1] - ends[n]
            stops = np.cumsum(sizes)
            total = int(stops[-1]) if len(n) else 0
            yield ids[np.arange(total) + np.repeat(ends[n] - stops + sizes, sizes)]


@lru_cache(maxsize=1)
def known_words(path: str) -> WordIds:
    """The words a worker process has met, kept from task to task."""
    return WordIds(path)


def cut_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, text: str = "text") -> DataFrame:
    """Tokenise each document, end it, and cut it into pieces of at most ``length`` ids.

    A null or empty text is one piece that holds only the end. Repeated rows are
    documents of their own.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = known_words(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = []
                for row, ids in enumerate(words.encode(part.column(1).cast(pa.binary()).to_pylist())):
                    ids = np.append(ids, np.uint32(END)).astype("<u4")
                    rows += [(row, n, start, len(piece := ids[start:start + length]), zlib.crc32(piece.tobytes()))
                             for n, start in enumerate(range(0, len(ids), length))]
                row, *rest = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(rest[0], pa.int32()),
                     *(pa.array(x, pa.int64()) for x in rest[1:])], names)

    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", text).mapInArrow(cut, schema)


def fit(sizes: np.ndarray, free: np.ndarray, length: int, final: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place pieces into gaps; returns sequence number, offset and the opener of each new sequence.

    ``free`` are the gaps of sequences already open; new ones are numbered after
    them. Pieces that find no gap get number -1, unless ``final`` opens more.
    """
    where, offset = np.full(len(sizes), -1), np.zeros(len(sizes), np.int64)
    left, openers = np.argsort(sizes, kind="stable"), []

    def open_more() -> None:
        nonlocal left, free
        count = -(-int(sizes[left].sum()) // length)
        left, first = left[:-count], left[-count:]
        where[first] = len(free) + np.arange(count)
        free = np.concatenate([free, length - sizes[first]])
        openers.extend(first)

    if not len(free):
        open_more()
    while len(left):
        gaps = np.flatnonzero(free >= sizes[left[0]])
        gaps = gaps[np.argsort(-free[gaps], kind="stable")]
        rank = np.arange(len(gaps))
        largest = np.searchsorted(sizes[left], free[gaps], side="right") - 1
        claim = np.minimum.accumulate(largest + rank) - rank
        gaps, claim = gaps[claim >= 0], claim[claim >= 0]
        if len(gaps):
            taken = left[claim]
            where[taken], offset[taken] = gaps, length - free[gaps]
            free[gaps] -= sizes[taken]
            left = np.delete(left, claim)
        elif final:
            open_more()
        else:
            break
    return where, offset, np.array(openers, np.int64)


def pack(pieces: DataFrame, length: int = LENGTH, shard: int = SHARD) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; ``length`` of a piece is at most ``length``.

    Sequences are filled from 0 without gaps. Each shard starts with the fewest
    sequences that could hold its pieces.
    """
    own = pieces.columns
    stored = materialize(pieces.withColumn("_item", F.monotonically_increasing_id()), "pieces")
    schema = "_item long, _size long, sequence_id long, offset long"

    def place(rows: pd.DataFrame, final: bool) -> pd.DataFrame:
        gaps, rows = rows[rows["_free"] > 0], rows[rows["_size"] > 0].reset_index(drop=True)
        if not len(rows):
            return rows.assign(sequence_id=0, offset=0)[["_item", "_size", "sequence_id", "offset"]]
        where, offset, openers = fit(rows["_size"].to_numpy(), gaps["_free"].to_numpy(), length, final)
        names = np.concatenate([gaps["_item"].to_numpy(), rows["_item"].to_numpy()[openers]])
        found = pd.Series(names[where], dtype="Int64").where(where >= 0)
        return rows[["_item", "_size"]].assign(sequence_id=found, offset=offset)

    def step(rows: DataFrame, name: str, final: bool) -> DataFrame:
        shards = max(1, -(-rows.count() // shard))
        dealt = rows.withColumn("_shard", F.pmod(F.xxhash64("_item"), F.lit(shards)))
        return materialize(dealt.groupBy("_shard").applyInPandas(lambda x: place(x, final), schema), name)

    none = F.lit(0).cast("long")
    first = step(stored.select("_item", F.col("length").alias("_size"), none.alias("_free")), "packed", False)
    placed = first.where("sequence_id IS NOT NULL")
    gaps = placed.groupBy("sequence_id").agg((length - F.sum("_size")).alias("_free")).where("_free > 0") \
        .select(F.col("sequence_id").alias("_item"), none.alias("_size"), "_free")
    rest = first.where("sequence_id IS NULL").select("_item", "_size", none.alias("_free"))
    second = step(rest.unionByName(gaps), "packed-rest", True)
    return stored.join(placed.unionByName(second).drop("_size"), "_item").select(*own, "sequence_id", "offset")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack(cut_pieces(read_table(spark, root, "documents"), tokenizer_path()))


def pack_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training sequences that the given documents make."""
    return pack(cut_pieces(docs, tokenizer_path()))
