"""Quality rules whose cutoffs limit how many good documents are lost.

Each rule rejects documents with too high a share of something. Labelled
documents show how often a set of cutoffs would reject good ones; it may be used
only if an exact binomial test shows that this share stays under the limit.
Cutoffs are set for each language by itself where it has enough labels, and for
all languages together elsewhere. Everything runs as SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.words import SPACE, let, read_table, split_words
from riskframe.session import materialize

#: Words that make a repeated passage within one document.
REPEAT = 5
#: Largest share of good documents that all rules together may reject.
RISK = 0.01
#: Chance that any set of cutoffs breaks that limit.
ERROR = 0.05
STEPS = 100
#: Share that each rule judges, from 0 to 1.
RULES = {
    "symbols": "n_symbols / word_chars", "capitals": "n_capitals / word_chars",
    "shouting": "n_marks / n_words", "lines": "n_dup_lines / n_lines", "repeats": "n_repeat_words / n_words",
}


def repeated_words(words: Column, size: int = REPEAT) -> Column:
    """Words inside runs of ``size`` words that the text holds twice or more.

    Sorting the run hashes brings equal runs together; the places of those then
    tell how many words they cover.
    """
    runs = F.slice(words, 1, F.greatest(F.size(words) - size + 1, F.lit(0)))
    hashes = F.transform(runs, lambda w, i: F.xxhash64(w, *[F.get(words, i + j) for j in range(1, size)]))

    def covered(h: Column) -> Column:
        pairs = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("place"))))
        repeated = let(pairs, lambda s: F.filter(s, lambda x, i: F.coalesce(
            (x["hash"] == F.get(s, i - 1)["hash"]), F.lit(False)) | F.coalesce(
            (x["hash"] == F.get(s, i + 1)["hash"]), F.lit(False))))
        places = F.array_sort(F.transform(repeated, lambda x: x["place"]))
        added = let(places, lambda p: F.transform(p, lambda x, i: F.coalesce(
            F.least(F.get(p, i + 1) - x, F.lit(size)), F.lit(size))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)) \
            .otherwise(F.aggregate(added, F.lit(0), lambda a, x: a + x))

    return let(hashes, covered).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use; a null text counts as empty."""
    body = F.coalesce(F.col(text), F.lit(""))

    def without(chars: str) -> Column:
        return (F.length(body) - F.length(F.translate(body, chars, ""))).cast("long")

    lines = F.filter(F.split(body, "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]")))
    words = let(split_words(body), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeated")))
    return docs.withColumns({
        "_words": words, "_lines": let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated"))),
        "word_chars": F.length(F.regexp_replace(body, SPACE, "")).cast("long"),
        "n_symbols": without("#*$%&|<>"), "n_capitals": without("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "n_marks": without("!?"),
    }).withColumns({
        "n_words": F.col("_words.n"), "n_repeat_words": F.col("_words.repeated"),
        "n_lines": F.col("_lines.n"), "n_dup_lines": F.col("_lines.repeated"),
    }).drop("_words", "_lines").withColumn(
        "base_failed", F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words"))


def steps_of(rule: str) -> Column:
    """A rule's share in whole steps; 0 where it has nothing to judge."""
    return F.least(F.coalesce(F.floor(F.expr(f"try_divide({RULES[rule].replace(' / ', ', ')})") * STEPS), F.lit(0)),
                   F.lit(STEPS)).cast("int")


def log_factorial(n: Column) -> Column:
    x = n.cast("double")
    series = x * F.log(x) - x + F.log(x * 2 * math.pi) / 2 + 1 / (12 * x) - 1 / (360 * x ** 3) + 1 / (1260 * x ** 5)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def chance_at_most(k: Column, n: Column, share: float) -> Column:
    """P(X <= k) for X binomial(n, share), 1 where k is no less than expected.

    Terms shrink from k downwards; those beyond ten standard deviations are
    counted as large as the last, so the result never falls short.
    """
    first = log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * math.log(share) + (n - k) * math.log1p(-share)
    far = F.least(k, F.ceil(F.sqrt(n) * 10) + 50).cast("int")
    odds = (1 - share) / share
    total = F.aggregate(
        F.sequence(F.lit(0), far), F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda s, j: F.struct((s["term"] * (k - j) * odds / (n - k + j + 1)).alias("term"), (s["sum"] + s["term"]).alias("sum")),
        lambda s: s["sum"] + s["term"] * F.greatest(k - far, F.lit(0)))
    return F.when(k >= n * share, F.lit(1.0)).otherwise(F.exp(first) * total)


def tested_alone(labelled: DataFrame, risk: float, error: float) -> list[str]:
    """Strata with enough good labels to prove a cutoff that rejects none of them.

    The error is shared among these and one test of all strata together.
    """
    found = labelled.groupBy("stratum").agg(F.count_if("good").alias("n"), F.count_if(~F.col("good")).alias("bad")) \
        .where("bad > 0").orderBy(F.desc("n"), "stratum").collect()
    enough = [i for i, r in enumerate(found, 1) if (1 - risk) ** r["n"] <= error / (i + 1)]
    return [r["stratum"] for r in found[:max(enough, default=0)]]


def order_cutoffs(counts: DataFrame) -> DataFrame:
    """Each group's cutoffs as ``path``, from those that hit bad documents almost only to the others.

    Good labels have no part in the order, so they can test it: it compares bad
    documents with those that have no label. Without any of these, high shares come first.
    """
    above = Window.partitionBy("group", "rule").orderBy(F.desc("step"))
    tails = counts.withColumns({"caught": F.sum("bad").over(above), "reached": F.sum("unknown").over(above)})
    rank = F.expr("(reached + 1 / (1 + step)) / caught")
    return tails.where("step > 0 AND caught > 0").groupBy("group").agg(
        F.array_sort(F.collect_list(F.struct(rank.alias("rank"), (-F.col("step")).alias("below"), "rule", "step"))).alias("path"))


def select_cutoffs(labelled: DataFrame, risk: float = RISK, error: float = ERROR,
                   strata: DataFrame | None = None) -> DataFrame:
    """The cutoffs of each stratum, in steps; rows only where they are proven safe together.

    ``labelled`` has ``stratum``, ``good`` (null where not known) and the counts of
    ``measure``. Cutoffs join one by one in a fixed order, and each set is tested as
    a whole against the whole risk; as sets only grow, this needs no further
    correction. Of the safe sets, that which best parts good from bad is taken, the
    smallest on ties. Strata of ``strata`` with too few labels for a test of their
    own get the cutoffs that are safe for all strata together.
    """
    own = tested_alone(labelled, risk, error)
    alone = F.col("stratum").isin(own)

    def grouped(rows: DataFrame) -> DataFrame:
        """Rows of strata tested alone under their name, and all rows without one."""
        return rows.where(alone).withColumn("group", F.col("stratum")).unionByName(
            rows.withColumn("group", F.lit(None).cast("string")))

    parts = F.array(*[F.struct(F.lit(r).alias("rule"), steps_of(r).alias("step")) for r in RULES])
    counts = labelled.select("stratum", "good", F.inline(parts)).groupBy("stratum", "rule", "step").agg(
        F.count_if(~F.col("good")).alias("bad"), F.count_if(F.col("good").isNull()).alias("unknown"))
    paths = order_cutoffs(grouped(counts).groupBy("group", "rule", "step").agg(
        F.sum("bad").alias("bad"), F.sum("unknown").alias("unknown"))).withColumnRenamed("group", "_group")
    same = F.col("group").eqNullSafe(F.col("_group"))
    reached = F.transform("path", lambda x: F.try_element_at("steps", x["rule"]) >= x["step"])
    each = Window.partitionBy("group")
    upto = each.orderBy(F.asc_nulls_last("place"))
    judged = labelled.where("good IS NOT NULL").select("stratum", "good", F.map_from_entries(parts).alias("steps"))
    sums = grouped(judged).join(F.broadcast(paths), same) \
        .groupBy("group", F.nullif(F.array_position(reached, True), F.lit(0)).alias("place")) \
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).select(
            "group", "place", F.sum("good").over(upto).alias("k"), F.sum("bad").over(upto).alias("caught"),
            F.sum("good").over(each).alias("n"), F.sum("bad").over(each).alias("n_bad"))
    safe = chance_at_most(F.col("k"), F.col("n"), risk) <= error / (len(own) + 1)
    best = sums.where("place IS NOT NULL AND n > 0").where(safe).withColumn("gain", F.expr("caught / n_bad - k / n")) \
        .where("gain > 0").groupBy("group").agg(F.max_by("place", F.struct("gain", -F.col("place"))).cast("int").alias("last"))
    cutoffs = best.join(F.broadcast(paths), same).select("group", F.inline(F.slice("path", 1, F.col("last")))) \
        .groupBy(F.col("group").alias("stratum"), "rule").agg(F.min("step").alias("cutoff"))
    found = cutoffs.where("stratum IS NOT NULL")
    if strata is None:
        return found
    shared = cutoffs.where("stratum IS NULL").drop("stratum")
    return found.unionByName(strata.where(~alone).crossJoin(F.broadcast(shared)))


def apply_cutoffs(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``kept``: false for documents that fail the fixed rules or reach a cutoff.

    ``cutoffs`` has at most one row for each language and rule, so it is broadcast.
    """
    rules = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_cutoffs"))
    fails = [F.coalesce(steps_of(r) >= F.try_element_at("_cutoffs", F.lit(r)), F.lit(False)) for r in RULES]
    failed = F.exists(F.array(*fails), lambda x: x)
    return measured.join(F.broadcast(rules), "stratum", "left").withColumn("kept", ~F.col("base_failed") & ~failed).drop("_cutoffs")


def stratum() -> Column:
    return F.coalesce(F.col("lang"), F.lit(""))


def learn_cutoffs(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Cutoffs for every language of ``measured``, proven by its labelled documents."""
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id") \
        .agg((F.min("quality") > 0).alias("good"))
    return select_cutoffs(measured.join(known, "doc_id", "left").where("NOT base_failed"),
                          strata=measured.select("stratum").distinct())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", stratum().alias("stratum"))
    measured = materialize(measure(docs).drop("text"), "quality")
    judged = apply_cutoffs(measured, learn_cutoffs(measured, read_table(spark, root, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that pass the quality rules, unchanged."""
    document = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_document")
    # written once: a filter on the counts would otherwise work them out again for each use
    measured = materialize(measure(docs.select(document, "doc_id", "text", stratum().alias("stratum"))).drop("text"), "quality")
    cutoffs = learn_cutoffs(measured.drop("_document"), read_table(spark, root, "labels"))
    return apply_cutoffs(measured, cutoffs).where("kept").select("_document.*")
