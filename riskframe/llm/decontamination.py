"""Benchmark decontamination by winnowed fingerprints.

Of every run of neighbouring k-gram hashes the smallest is kept. Two texts that
share ``WINDOW`` words in a row keep the same smallest hash there, so a join of
fingerprints finds every such passage. Each hit is then extended and compared
word by word. Everything runs as SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.words import NOT_ALNUM, let, lower_ascii, read_table, split_words

#: Words in a row that count as contamination; a shorter item counts whole.
WINDOW = 10
#: Words in a fingerprint.
GRAM = 6


def normal_words(text: str) -> Column:
    return split_words(lower_ascii(F.col(text)), NOT_ALNUM)


def gram_hashes(words: Column, size: int) -> Column:
    """The hash of each run of ``size`` words, in order."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - size + 1, F.lit(0)))
    return F.transform(starts, lambda w, i: F.xxhash64(F.lit(size), w, *[F.get(words, i + j) for j in range(1, size)]))


def winnow(hashes: Column, width: int) -> Column:
    """(hash, place) of every hash that is smallest in some run of ``width`` hashes.

    A hash is smallest in a run that holds it exactly if it equals the largest
    of those runs' minima.
    """
    runs = F.slice(hashes, 1, F.greatest(F.size(hashes) - width + 1, F.lit(0)))
    lowest = F.transform(runs, lambda h, i: F.least(h, *[F.get(hashes, i + j) for j in range(1, width)]))

    def pick(lows: Column) -> Column:
        places = F.transform(hashes, lambda h, i: F.when(
            h == F.greatest(*[F.get(lows, i - j) for j in range(width)]), F.struct(h.alias("hash"), i.alias("place"))))
        return F.filter(places, lambda x: x.isNotNull())

    return let(lowest, pick)


def fingerprints(words: Column, window: int, gram: int, short: list[int]) -> Column:
    """Winnowed fingerprints, and all runs of the ``short`` lengths, as (hash, place, length)."""
    def shaped(found: Column, length: int) -> Column:
        return F.transform(found, lambda x: F.struct(x["hash"].alias("hash"), x["place"].alias("place"),
                                                     F.lit(length).alias("length")))

    parts = [shaped(let(gram_hashes(words, gram), lambda h: winnow(h, window - gram + 1)), window)]
    for size in short:
        parts.append(shaped(F.transform(gram_hashes(words, size), lambda h, i: F.struct(
            h.alias("hash"), i.alias("place"))), size))
    return F.concat(*parts)


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, gram: int = GRAM,
                       text: str = "text", name: str = "hits") -> DataFrame:
    """Add the array of (item_id, start, length) of benchmark windows found in each document.

    A window is ``window`` words in a row of an item; an item of fewer words is
    one window. Null and blank texts hold nothing. An item without an id still
    gives hits, with a null id.
    """
    own = docs.columns
    items = items.select("item_id", normal_words("text").alias("item")).where(F.size("item") > 0).distinct()
    sizes = items.where(F.size("item") < window).select(F.size("item").alias("n")).distinct().collect()
    short = sorted(r["n"] for r in sizes)  # fewer than ``window`` lengths
    marks = F.when(F.size("item") >= window, fingerprints(F.col("item"), window, gram, [])).otherwise(
        F.filter(fingerprints(F.col("item"), window, gram, short), lambda x: x["length"] == F.size("item")))
    known = items.select("item_id", "item", F.inline(marks)).withColumnRenamed("place", "item_place")

    prints = let(normal_words(text), lambda w: fingerprints(w, window, gram, short))
    seen = docs.select(F.col("doc_id").alias("_doc"), F.inline(prints))
    near = seen.join(known, ["hash", "length"]).select(
        "_doc", F.struct("item_id", "item", "length", (F.col("place") - F.col("item_place")).alias("shift")).alias("c"))
    near = near.groupBy("_doc").agg(F.collect_set("c").alias("_near"))

    def extend(words: Column) -> Column:
        def places(c: Column) -> Column:
            steps = F.sequence(F.lit(0), F.size(c["item"]) - c["length"])
            same = F.filter(steps, lambda q: (c["shift"] + q >= 0) & (
                F.slice(words, F.greatest(c["shift"] + q, F.lit(0)) + 1, c["length"]) == F.slice(c["item"], q + 1, c["length"])))
            return F.transform(same, lambda q: F.struct(
                c["item_id"].alias("item_id"), (c["shift"] + q).alias("start"), c["length"].alias("length")))

        return F.array_distinct(F.flatten(F.transform("_near", places)))

    none = F.filter(F.array(F.struct(F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id"),
                                     F.lit(0).alias("start"), F.lit(0).alias("length"))), lambda x: F.lit(False))
    return docs.join(near, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").select(
        *[F.col(f"`{c}`") for c in own if c != name],
        F.when(F.col("_near").isNull(), none).otherwise(let(normal_words(text), extend)).alias(name))


def words_hit(hits: Column) -> Column:
    """How many words lie inside any hit."""
    covered = F.flatten(F.transform(hits, lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1)))
    return F.size(F.array_distinct(covered)).cast("long")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, root, "benchmark")).select(
        "doc_id", F.size(normal_words("text")).cast("long").alias("n_words"), words_hit(F.col("hits")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.filter(F.transform("hits", lambda h: h["item_id"].cast("string")),
                                               lambda x: x.isNotNull()))).alias("items"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that hold no benchmark passage."""
    found = find_contamination(docs, read_table(spark, root, "benchmark"), name="_hits")
    return found.where(F.size("_hits") == 0).drop("_hits")
