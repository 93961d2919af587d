"""A class-based bigram language model in the manner of Brown, and scores of texts.

Exchange clustering puts words into classes so that a class predicts the next
one well. The most frequent words are exchanged first, in several passes. Then
Spark counts the classes beside every other word, and tasks move each word to
its best class. Words seen once say how unseen words behave, so both are in
open classes by their ending. A word's probability is that of its class after
the previous class, times that of the word within its class, with one added to
every count.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.words import LOWER_BYTES, constant_array, read_table
from riskframe.session import materialize

#: Words that are exchanged first, and words whose classes and counts every task holds, at most.
FIRST, COMMON = 2_048, 200_000
CLASSES, PASSES = 32, 4
#: Open classes: four endings, with or without characters beyond ASCII; then the end of a text.
OPEN = 8
HELD = 500_000
END = b""
TOTAL = CLASSES + OPEN + 1
RESULTS = ["n_tokens", "n_known", "base_score", "score"]


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a text and its end, an empty word."""
    return [*(text or b"").translate(LOWER_BYTES).split(), END]


def open_class(word: bytes) -> int:
    last = word[-1:]
    return (0 if last.isalpha() or last > b"\x7f" else 1 if last == b"." else 2 if last == b"," else 3) + 4 * (not word.isascii())


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """(word, count) over all documents; the end of a text is the empty word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())], ["word", "count"])

        for batch in batches:
            for value in batch.column(0).cast(pa.binary()):
                counts.update(words_of(value.as_py()))
                if len(counts) > HELD:
                    yield rows()
                    counts.clear()
        yield rows()

    return docs.select(text).mapInArrow(count, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def most_common(counts: DataFrame, most: int) -> list[Row]:
    """The rows of words above the lowest count that at most ``most`` words reach, most frequent first."""
    level = F.floor(F.log2("count") * 16)
    at, least = 0, None
    for row in counts.groupBy(level.alias("level")).agg(F.count("*").alias("n"), F.min("count").alias("least")) \
            .orderBy(F.desc("level")).collect():
        at += row["n"]
        if at > most:
            break
        least = row["least"]
    if least is None:
        return []
    return sorted(counts.where(F.col("count") >= least).collect(), key=lambda r: (-r["count"], r["word"]))


def count_pairs(docs: DataFrame, text: str, numbers: dict[bytes, int]) -> DataFrame:
    """(a, b, count) of neighbouring word numbers; other words have their open class's number.

    Every text starts after an end. The table has at most as many rows as there
    are pairs of numbers.
    """
    base, end = len(numbers), len(numbers) + OPEN
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {**shared.value, END: end}
        for batch in batches:
            codes = [end]
            for value in batch.column(0).cast(pa.binary()):
                codes += [n if (n := known.get(w)) is not None else base + open_class(w) for w in words_of(value.as_py())]
            codes = np.array(codes, np.int64)
            pairs, counts = np.unique(codes[:-1] * (end + 1) + codes[1:], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array((pairs // (end + 1)).astype(np.int32)),
                                              pa.array((pairs % (end + 1)).astype(np.int32)), pa.array(counts)], ["a", "b", "count"])

    return docs.select(text).mapInArrow(count, "a int, b int, count long").groupBy("a", "b").agg(F.sum("count").alias("count"))


def class_counts(pairs: DataFrame, classes: np.ndarray, word: str, other: str, size: int) -> np.ndarray:
    """How often each word number stands beside each class."""
    name = F.get(constant_array(classes.tolist(), "int"), F.col(other))
    rows = pairs.groupBy(F.col(word).alias("w"), name.alias("g")).agg(F.sum("count").alias("n")).toPandas()
    out = np.zeros((len(classes), size))
    out[rows["w"].to_numpy(int), rows["g"].to_numpy(int)] = rows["n"]
    return out


def exchange(pairs: DataFrame, words: int, size: int = CLASSES, passes: int = PASSES) -> tuple[np.ndarray, np.ndarray]:
    """The class of each word number, and how often each class follows each other.

    Each pass counts, in Spark, every word's neighbours by class. Then each word
    moves to the class where it raises the likelihood most. Open classes and the
    end stay as they are. Ends when no word moves.
    """
    total = size + OPEN + 1
    classes = np.concatenate([np.arange(words) % size, size + np.arange(OPEN + 1)])

    def weight(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(passes):
        after, before = class_counts(pairs, classes, "a", "b", total), class_counts(pairs, classes, "b", "a", total)
        follows = np.zeros((total, total))
        np.add.at(follows, classes, after)
        moved = 0
        for word in range(words):
            old, right, left = classes[word], after[word], before[word]
            follows[old] -= right
            follows[:, old] -= left
            here = follows[:size]
            there = follows[:, :size].T
            count = right.sum()
            own = np.maximum(here.sum(1), 0)
            gain = (weight(here + right) - weight(here)).sum(1) + (weight(there + left) - weight(there)).sum(1) \
                - 2 * (weight(own + count) - weight(own))
            best = int(gain.argmax())
            follows[best] += right
            follows[:, best] += left
            classes[word] = best
            moved += best != old
        if not moved:
            break
    follows = np.zeros((total, total))
    np.add.at(follows, classes, class_counts(pairs, classes, "a", "b", total))
    return classes, follows


def count_beside(docs: DataFrame, text: str, placed: dict[bytes, int]) -> DataFrame:
    """(word, count, beside) of all words that are not placed yet, and of the end.

    ``beside`` lists the pairs of classes before and after the word, as
    ``before * TOTAL + after``, with their counts: at most TOTAL squared.
    """
    shared = docs.sparkSession.sparkContext.broadcast(placed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = shared.value, Counter()

        def rows() -> pa.RecordBatch:
            words, pairs = zip(*counts) if counts else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(pairs, pa.int32()),
                                               pa.array(counts.values(), pa.int64())], ["word", "pair", "n"])

        for batch in batches:
            for value in batch.column(0).cast(pa.binary()):
                words = words_of(value.as_py())
                found = [known.get(w) for w in words]
                classes = [TOTAL - 1, *(CLASSES + open_class(w) if f is None else f for w, f in zip(words, found)), TOTAL - 1]
                classes[-2] = TOTAL - 1
                counts.update((w, before * TOTAL + after) for w, f, before, after in zip(words, found, classes, classes[2:]) if f is None)
                if len(counts) > HELD:
                    yield rows()
                    counts.clear()
        yield rows()

    return docs.select(text).mapInArrow(count, "word string, pair int, n long").repartition("word") \
        .groupBy("word", "pair").agg(F.sum("n").alias("n")) \
        .groupBy("word").agg(F.sum("n").alias("count"), F.collect_list(F.struct("pair", "n")).alias("beside"))


def place_words(beside: DataFrame, follows: np.ndarray) -> DataFrame:
    """(word, count, class): each word in the class that makes its neighbours most likely.

    ``follows`` says how often a class follows a class, and stays as it is while
    words choose. Words seen once stay in the open class of their ending.
    """
    smooth = follows + 0.5
    shared = beside.sparkSession.sparkContext.broadcast((np.log(smooth), np.log(smooth.sum(1)[:CLASSES])))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs, own = shared.value
        for batch in batches:
            words, counts, lists = batch.columns
            rows = np.repeat(np.arange(len(words)), lists.value_lengths().to_numpy(zero_copy_only=False))
            pairs, n = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
            size = len(words) * TOTAL
            before = np.bincount(rows * TOTAL + pairs // TOTAL, n, size).reshape(-1, TOTAL)
            after = np.bincount(rows * TOTAL + pairs % TOTAL, n, size).reshape(-1, TOTAL)
            seen = counts.to_numpy(zero_copy_only=False)
            gain = before @ logs[:, :CLASSES] + after @ logs[:CLASSES].T - 2 * seen[:, None] * own
            texts = words.cast(pa.binary()).to_pylist()
            shapes = np.array([CLASSES + open_class(w) if w else TOTAL - 1 for w in texts], int)
            best = np.where((seen > 1) & (shapes < TOTAL - 1), gain.argmax(1), shapes)
            yield pa.RecordBatch.from_arrays([words, counts, pa.array(best.astype(np.int32))], ["word", "count", "class"])

    return beside.select("word", "count", "beside").mapInArrow(place, "word string, count long, class int")


@dataclass
class WordClasses:
    """Classes and counts of all words in a table, of common ones at hand, and the size of each class."""

    table: DataFrame
    common: dict[bytes, tuple[int, int]]  # class and count
    within: np.ndarray  # log10 of each class's smoothed total
    tokens: int
    distinct: int


@dataclass
class ClassModel:
    words: WordClasses
    follows: np.ndarray  # log10 probability of a class after a class


def learn_words(docs: DataFrame, text: str = "text") -> WordClasses:
    """Put every word of the documents into a class."""
    spark = docs.sparkSession
    counts = materialize(count_words(docs, text).where("count > 1"), "word-counts")
    first = [(r["word"].encode(), r["count"]) for r in most_common(counts, COMMON) if r["word"]][:FIRST]
    numbers = {w: i for i, (w, _) in enumerate(first)}
    classes, follows = exchange(materialize(count_pairs(docs, text, numbers), "word-pairs"), len(first))
    placed = {w: int(classes[i]) for w, i in numbers.items()}
    rest = place_words(count_beside(docs, text, placed), follows)
    exchanged = spark.createDataFrame([(w.decode(), n, placed[w]) for w, n in first], "word string, count long, class int")
    table = materialize(rest.union(exchanged), "word-classes")
    mass, kinds = np.zeros(TOTAL), np.zeros(TOTAL)
    for row in table.groupBy("class").agg(F.sum("count").alias("n"), F.count("*").alias("v")).collect():
        mass[row["class"]], kinds[row["class"]] = row["n"], row["v"]
    common = {r["word"].encode(): (r["class"], r["count"]) for r in most_common(table, COMMON)}
    return WordClasses(table, common, np.log10(mass + kinds + 1), int(mass.sum()), int(kinds.sum()))


def encode_texts(docs: DataFrame, words: WordClasses, text: str = "text") -> DataFrame:
    """Replace each text by ``_classes``, a byte for each word, with n_tokens, n_known and ``_share``.

    ``_share`` sums the logarithms of the words' counts. Common words are looked up
    on the spot; the others come by a join, whatever their number.
    """
    own = [c for c in docs.columns if c not in (text, *RESULTS)]
    shared = docs.sparkSession.sparkContext.broadcast(words.common)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            rows = []
            for value in batch.column(batch.num_columns - 1).cast(pa.binary()):
                texts = words_of(value.as_py())
                found = [known.get(w) for w in texts]
                rare: dict[bytes, list[int]] = {}
                for i, f in enumerate(found):
                    if f is None:
                        rare.setdefault(texts[i], []).append(i)
                classes = bytes(f[0] if f else CLASSES + open_class(w) if w else TOTAL - 1 for w, f in zip(texts, found))
                counts = np.array([f[1] for f in found if f], float)
                rows.append((len(texts), len(counts), float(np.log10(counts + 1).sum()), classes,
                             [{"word": w.decode(), "places": p} for w, p in rare.items()]))
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.binary(),
                     pa.list_(pa.struct([("word", pa.string()), ("places", pa.list_(pa.int32()))]))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                                             [*own, "n_tokens", "n_known", "_share", "_classes", "_rare"])

    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*own).schema),
                        "n_tokens long, n_known long, _share double, _classes binary"])
    partly = materialize(docs.select(*own, text).mapInArrow(look_up, f"{fields}, _rare array<struct<word:string,places:array<int>>>")
                         .withColumn("_row", F.monotonically_increasing_id()), "text-classes")
    rare = partly.select("_row", F.inline("_rare")).join(words.table, "word").groupBy("_row").agg(
        F.collect_list(F.struct("places", "count", "class")).alias("_found"))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, n_known, share, classes, found = batch.columns
            rows = []
            for n, s, c, more in zip(n_known.to_pylist(), share.to_pylist(), classes.to_pylist(), found.to_pylist()):
                filled = bytearray(c)
                for word in more or ():
                    for place in word["places"]:
                        filled[place] = word["class"]
                    n += len(word["places"])
                    s += len(word["places"]) * math.log10(word["count"] + 1)
                rows.append((n, s, bytes(filled)))
            yield pa.RecordBatch.from_arrays(
                [*kept, *(pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64(), pa.float64(), pa.binary()]))],
                [*own, "n_tokens", "n_known", "_share", "_classes"])

    return materialize(partly.drop("_rare").join(rare, "_row", "left").select(
        *own, "n_tokens", "n_known", "_share", "_classes", "_found").mapInArrow(fill, fields), "encoded-texts")


def learn_order(encoded: DataFrame, words: WordClasses) -> ClassModel:
    """Count, over encoded texts, how often each class follows each other."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        follows = np.zeros(TOTAL * TOTAL, np.int64)
        for batch in batches:
            for value in batch.column(0).to_pylist():
                codes = np.frombuffer(bytes([TOTAL - 1]) + value, np.uint8).astype(np.int64)
                follows += np.bincount(codes[:-1] * TOTAL + codes[1:], minlength=TOTAL * TOTAL)
        pairs = np.flatnonzero(follows)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int32)), pa.array(follows[pairs])], ["pair", "n"])

    smooth = np.full(TOTAL * TOTAL, 0.5)
    for row in encoded.select("_classes").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        smooth[row["pair"]] += row["n"]
    smooth = smooth.reshape(TOTAL, TOTAL)
    return ClassModel(words, np.log10(smooth / smooth.sum(1, keepdims=True)))


def score_encoded(encoded: DataFrame, model: ClassModel) -> DataFrame:
    """Add base_score and score to encoded texts, in place of their classes."""
    own = [c for c in encoded.columns if c not in ("_share", "_classes")]
    words = model.words
    moves = encoded.sparkSession.sparkContext.broadcast(model.follows - words.within)
    plain = float(np.log10(words.tokens + words.distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, share, classes = batch.columns
            paths = (np.frombuffer(bytes([TOTAL - 1]) + c, np.uint8) for c in classes.to_pylist())
            likely = np.array([moves.value[p[:-1], p[1:]].sum() for p in paths])
            yield pa.RecordBatch.from_arrays([*kept, share, pa.array(likely, pa.float64())], [*own, "_share", "_moves"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.select(*own).schema)
    return encoded.select(*own, "_share", "_classes").mapInArrow(score, f"{fields}, _share double, _moves double").select(
        *own, (F.col("_share") - plain * F.col("n_tokens")).alias("base_score"), (F.col("_share") + F.col("_moves")).alias("score"))


def train(docs: DataFrame, text: str = "text") -> ClassModel:
    """Learn from every document given. Without any, all words are unknown."""
    words = learn_words(docs, text)
    return learn_order(encode_texts(docs.select(text), words, text), words)


def score_texts(docs: DataFrame, model: ClassModel, text: str = "text") -> DataFrame:
    """Add n_tokens, n_known, base_score and score to every row, without the text.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of
    single words. A null or empty text is only its end. Columns of the input
    that have the name of a result are replaced.
    """
    return score_encoded(encode_texts(docs, model.words, text), model)


def held_out() -> Column:
    """One document in seven, by a hash of its id, is never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well each document is predicted by a model of the whole corpus."""
    docs = read_table(spark, root, "documents").select("doc_id", held_out().alias("held_out"), "text")
    words = learn_words(docs.where("NOT held_out"))
    encoded = encode_texts(docs, words)
    model = learn_order(encoded.where("NOT held_out"), words)
    return score_encoded(encoded, model).withColumn("train_tokens", F.lit(words.tokens).cast("long")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
