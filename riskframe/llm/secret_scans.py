"""Secret scans: fixed credential shapes, and strings that look random.

Two character Markov models, one of random strings and one of ordinary
identifiers, are trained from labelled samples. A long token whose
log-likelihood ratio favours the random model is reported as a secret.
Everything runs as SQL expressions inside each row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.words import constant_array, let, read_table

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
#: Kind, pattern, group whose length counts, and its least length, in the order of listing.
SHAPES = [("assign", ASSIGN, 1, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]{24,}", 0, 24)]
#: Tokens judged by the models, and the characters of their alphabet.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SIZE = len(ALPHABET)
SPAN = "struct<start:int,stop:int,rank:int,kind:string,size:int>"


def spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Places of a pattern's leftmost matches that don't overlap, in code points.

    The texts between matches and the matches themselves alternate, so their
    lengths add up to the places.
    """
    def place(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), F.length)
        step = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("out"))

        def add(state: Column, x: Column) -> Column:
            start = state["at"] + x["gap"]
            span = F.struct(start.alias("start"), (start + x["size"]).alias("stop"), F.lit(rank).alias("rank"),
                            F.lit(kind).alias("kind"), x["value"].alias("size"))
            return F.struct((start + x["size"]).alias("at"), F.array_append(state["out"], span).alias("out"))

        sizes = F.transform(found, F.length)
        values = sizes if group == 0 else F.transform(F.regexp_extract_all(text, F.lit(pattern), group), F.length)
        steps = F.slice(F.arrays_zip(gaps.alias("gap"), sizes.alias("size"), values.alias("value")), 1, F.size(found))
        return F.filter(F.aggregate(steps, step, add, lambda s: s["out"]), lambda s: s["size"] >= least)

    return F.when(F.regexp_like(text, F.lit(pattern)), let(F.regexp_extract_all(text, F.lit(pattern), 0), place)) \
        .otherwise(F.array().cast(f"array<{SPAN}>"))


def pair_codes(token: Column) -> Column:
    """A number for each pair of neighbouring characters of the alphabet."""
    codes = F.transform(F.slice(F.split(token, ""), 1, F.greatest(F.length(token), F.lit(1))), lambda x: F.instr(F.lit(ALPHABET), x) - 1)
    return let(codes, lambda c: F.transform(F.slice(c, 2, F.greatest(F.size(c) - 1, F.lit(0))),
                                            lambda x, i: c[i] * SIZE + x))


def train_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each character pair.

    ``samples`` has ``token`` and ``is_random``. The result has one number for
    each pair of the alphabet, whatever the number of samples; unseen pairs count one.
    """
    pairs = samples.select("is_random", F.explode(pair_codes(F.col("token"))).alias("pair"))
    counts = {(r["is_random"], r["pair"]): r["count"] for r in pairs.groupBy("is_random", "pair").count().collect()}
    totals = {(kind, a): SIZE + sum(counts.get((kind, a * SIZE + b), 0) for b in range(SIZE))
              for kind in (True, False) for a in range(SIZE)}

    def log_share(kind: bool, pair: int) -> float:
        return math.log((counts.get((kind, pair), 0) + 1) / totals[kind, pair // SIZE])

    return [log_share(True, p) - log_share(False, p) for p in range(SIZE * SIZE)]


def labelled_samples(docs: DataFrame, text: str = "text") -> DataFrame:
    """Tokens with known labels: words of the texts, and digests in the usual encodings.

    Every different word of 8 letters or more counts once: alone, in capitals, and
    as part of what else is long but ordinary, such as doubled and numbered names,
    dates, dated paths and rules of one character.
    """
    found = F.regexp_extract_all(F.col(text), F.lit(r"(?<!\S)[A-Za-z]{8,}(?!\S)"), F.lit(0))
    words = docs.select(F.explode(found).alias("word")).distinct().withColumn("at", F.xxhash64("word"))

    def pick(values: str, shift: int) -> Column:
        """One of the characters, by other bits of the word's hash for each ``shift``."""
        return F.substring(F.lit(values), F.pmod(F.shiftright("at", shift), F.lit(len(values))).cast("int") + 1, F.lit(1))

    def number(shift: int, least: int, most: int, digits: int) -> Column:
        value = F.pmod(F.shiftright("at", shift), F.lit(most - least + 1)) + least
        return F.lpad(value.cast("string"), digits, "0")

    def date(shift: int, gap: Column) -> Column:
        return F.concat(number(shift, 1970, 2069, 4), gap, number(shift + 7, 1, 12, 2), gap, number(shift + 11, 1, 31, 2))

    digest = F.sha2(F.col("word"), 256)
    gap = F.trim(pick("_-/ ", 0))
    joined = F.concat("word", gap, F.initcap("word"))
    low = F.lower("word")
    numbered = F.concat(low, pick("_-/", 3), number(5, 0, 9999, 4), pick("_-/", 17), low, number(19, 0, 99, 1))
    dates = F.concat(date(2, pick("-/_", 23)), pick("/_-", 29), date(31, pick("-/_", 23)))
    path = F.concat(F.lit("/"), low, F.lit("/"), date(13, F.lit("/")), F.lit("/"), low, pick("-_", 37), low)
    rule = F.repeat(pick("-=_+/", 41), F.lit(20))

    def sample(token: Column, is_random: bool) -> Column:
        return F.struct(token.alias("token"), F.lit(is_random).alias("is_random"))

    tokens = F.array(
        *[sample(t, False) for t in (F.col("word"), joined, F.upper("word"), numbered, dates, path, rule)],
        sample(F.substring(digest, 1, 40), True), sample(F.base64(F.unhex(digest)), True),
        sample(F.upper(F.substring(digest, 1, 32)), True))
    return words.select(F.inline(tokens))


def find_secrets(docs: DataFrame, ratios: list[float], text: str = "text", least: float = 0.0,
                 name: str = "secrets") -> DataFrame:
    """Add an array of secret spans (start, stop, rank, kind, size), in code points.

    Spans of the fixed shapes come with spans of kind ``random``: tokens outside
    them whose mean log-likelihood ratio for each pair exceeds ``least``. A null
    or empty text has none. Spans are ordered by start, then by kind as listed.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    base = F.concat(*[spans(body, k, i, p, g, n) for i, (k, p, g, n) in enumerate(SHAPES)])
    weights = constant_array(ratios, "double")

    def looks_random(token: Column) -> Column:
        total = F.aggregate(pair_codes(token), F.lit(0.0), lambda a, p: a + F.get(weights, p))
        return total > least * (F.length(token) - 1)

    def add_random(known: Column) -> Column:
        # both arrays hold every candidate in order, so no token is looked up by its place in the text
        tokens = F.arrays_zip(spans(body, "random", len(SHAPES), CANDIDATE, 0, 20).alias("span"),
                              F.regexp_extract_all(body, F.lit(CANDIDATE), F.lit(0)).alias("token"))
        free = F.filter(tokens, lambda t: ~F.exists(known, lambda k: (k["start"] < t["span"]["stop"]) & (t["span"]["start"] < k["stop"])))
        return F.array_sort(F.concat(known, F.transform(F.filter(free, lambda t: looks_random(t["token"])), lambda t: t["span"])))

    return docs.withColumn(name, let(base, add_random))


def listing(found: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials and random-looking keys in every document, by place."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_models(labelled_samples(docs))).drop("text")
    fixed = F.filter("secrets", lambda s: s["rank"] < len(SHAPES))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k, *_ in SHAPES], F.sha2(listing(fixed), 256).alias("base_sha256"),
                        listing(F.col("secrets")).alias("spans"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The same documents with every secret replaced by ``[secret]``; no document is lost."""
    found = find_secrets(docs, train_models(labelled_samples(docs)), name="_secrets")
    text = F.col("text")
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def cut(state: Column, s: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        mark = F.when(s["start"] >= state["at"], "[secret]").otherwise("")
        return F.struct(F.concat(state["out"], kept, mark).alias("out"), F.greatest(s["stop"], state["at"]).alias("at"))

    cleaned = F.aggregate("_secrets", start, cut,
                          lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return found.withColumn("text", F.when(F.size("_secrets") == 0, text).otherwise(cleaned)).drop("_secrets")
