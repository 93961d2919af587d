"""Quality rules, URL filters, decontamination and secret scans on small rows."""

import math
import time

import pytest
from pyspark.sql import functions as F

from riskframe.llm import decontamination, quality_rules, secret_scans, url_filters

DOCS = "doc_id long, text string, lang string, hits string"


def test_repeated_words_and_empty_texts(spark):
    docs = spark.createDataFrame([
        (1, "a b c d e f g h a b c d e", "en", "x"), (2, None, None, None), (3, " \n\t", "en", ""),
        (4, "same line\nsame line\n\nother " + "w " * 10, "en", "x"), (4, "a a a a a a a", "en", "x")], DOCS)
    got = {(r.doc_id, r.n_words): r for r in quality_rules.measure(docs).collect()}
    assert got[1, 13].n_repeat_words == 10
    assert got[2, 0].word_chars == 0 and got[2, 0].base_failed
    assert got[3, 0].n_lines == 0
    assert got[4, 15].n_dup_lines == 1
    assert got[4, 7].n_repeat_words == 7


@pytest.mark.parametrize("k,n,p", [(0, 50, 0.01), (3, 400, 0.02), (0, 5000, 0.002), (20, 3000, 0.01), (5, 10, 0.9)])
def test_binomial_tail_is_exact(spark, k, n, p):
    exact = sum(math.comb(n, j) * p ** j * (1 - p) ** (n - j) for j in range(k + 1))
    got = spark.range(1).select(quality_rules.chance_at_most(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
    assert got == pytest.approx(exact, rel=1e-9)


def test_cutoffs_keep_good_documents(spark):
    # good documents have no symbols, bad ones have many; one stratum has too few labels to prove anything
    rows = spark.range(12000).select(
        F.when(F.col("id") < 11900, "en").otherwise("fr").alias("stratum"), (F.col("id") % 6 != 0).alias("good"),
        F.when(F.col("id") % 6 == 0, 40).otherwise(0).alias("n_symbols"), *[F.lit(v).alias(c) for c, v in {
            "word_chars": 100, "n_capitals": 1, "n_marks": 0, "n_words": 20, "n_dup_lines": 0, "n_lines": 3, "n_repeat_words": 0}.items()])
    assert [tuple(r) for r in quality_rules.select_cutoffs(rows).collect()] == [("en", "symbols", 40)]
    assert quality_rules.select_cutoffs(rows.limit(0)).count() == 0


def test_languages_with_few_labels_have_cutoffs(spark):
    # 450 good labels are enough for a language's own test; 60 or none are not
    sizes = [("en", 450, 50, 500), ("fr", 60, 20, 100), ("es", 0, 0, 40)]
    rows = [(lang, good, 0 if good else 12) for lang, n, bad, rest in sizes for good, k in ((True, n), (False, bad), (None, rest)) for _ in range(k)]
    docs = spark.createDataFrame(rows, "stratum string, good boolean, n_symbols long").withColumns({c: F.lit(v) for c, v in {
        "word_chars": 100, "n_capitals": 2, "n_marks": 0, "n_words": 20, "n_dup_lines": 0, "n_lines": 3, "n_repeat_words": 0}.items()})
    found = quality_rules.select_cutoffs(docs, strata=docs.select("stratum").distinct()).collect()
    assert sorted(tuple(r) for r in found) == [(lang, "symbols", 12) for lang in ("en", "es", "fr")]


def test_urls_follow_the_longest_rule(spark):
    cases = {
        "http://a.com/x": ("com/", "allow"), "https://EXAMPLE.com/en/1": ("example.com/en/", "block"),
        "https://www.example.com/en/1": ("www.example.com/en/", "allow"), "https://notexample.com/en/": ("com/", "allow"),
        "ftp://b.net/es/": ("net/es/", "block"), "ftp://b.net/ES/": (None, "allow"), "http://a.com": (None, "allow"),
        "http://x.org/cart/": (None, "block"), "http://x.org/docs/a/login/": (None, "allow"), "com/": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(cases)] * 2, "page_id long, url string, tokens string")
    got = url_filters.judge_urls(pages).collect()
    assert len(got) == 2 * len(cases)
    assert all((r.rule, r.verdict) == cases[r.url] and r.tokens == "kept" for r in got)


def test_short_and_long_benchmark_items(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    items = spark.createDataFrame([(1, item), (2, "Red Fox!"), (3, None), (4, ""), (None, "blue whale song")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, f"start {item.upper()} end", "en", "x"), (2, "a red, fox and a red fox", "en", "x"), (3, item[:40], "en", "x"),
        (4, None, "en", "x"), (None, "the blue whale song", "en", "x"), (6, "one two three " * 9, "en", "x")], DOCS)
    found = decontamination.find_contamination(docs, items)
    got = {r.doc_id: (r.n, sorted({str(h.item_id) for h in r.hits})) for r in found.select("*", decontamination.words_hit(F.col("hits")).alias("n")).collect()}
    assert got == {1: (12, ["1"]), 2: (4, ["2"]), 3: (0, []), 4: (0, []), None: (3, ["None"]), 6: (0, [])}
    assert decontamination.find_contamination(docs, items.limit(0)).where("size(hits) > 0").count() == 0


def test_secrets_are_found_and_cut(spark):
    # made-up credentials for the test
    key = "AKIA" + "Z9" * 10
    text = f'é password = "hunter22" {key} token:abc SECRET=0123456789abcdef01234567 end'
    docs = spark.createDataFrame([(1, text, "en", "x"), (2, None, "en", "x"), (3, "", "en", "x")], DOCS)
    found = {r.doc_id: r.secrets for r in secret_scans.find_secrets(docs, [0.0] * secret_scans.SIZE ** 2).collect()}
    assert [(s.kind, text[s.start:s.stop]) for s in found[1]] == [
        ("assign", 'password = "hunter22'), ("access", key), ("assign", "SECRET=0123456789abcdef01234567"), ("hex", "0123456789abcdef01234567")]
    assert found[2] == found[3] == []
    clean = {r.doc_id: r.text for r in secret_scans.redact_secrets(spark, docs, "").collect()}
    assert clean == {1: 'é [secret]" [secret] token:abc [secret] end', 2: None, 3: ""}


def test_very_long_tokens_are_judged_in_seconds(spark):
    docs = spark.createDataFrame([(1, "see " + "QmFzZTY0" * 125_000, "en", "x")], DOCS)  # made up, like an embedded image
    began = time.time()
    assert [len(r.secrets) for r in secret_scans.find_secrets(docs, [0.1] * secret_scans.SIZE ** 2).collect()] == [1]
    assert time.time() - began < 60


def test_good_documents_keep_columns_named_like_measures(spark, tmp_path):
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(1, "one two three four five six seven eight nine ten eleven", "en", "own", -5, True), (2, "short", "en", "own", -6, False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, stratum string, n_words int, kept boolean")
    assert [tuple(r) for r in quality_rules.keep_good(spark, docs, str(tmp_path)).collect()] == rows[:1]


def test_models_tell_random_strings_from_words(spark):
    parts = ["inform", "ation", "develop", "ment", "organ", "temper", "ature", "under", "stand", "ing", "relat", "ion", "ship"]
    words = [a + b + c for a in parts for b in parts for c in parts]
    docs = spark.createDataFrame([(i, w, "en", "x") for i, w in enumerate(words)], DOCS)
    ratios = secret_scans.train_models(secret_scans.labelled_samples(docs))
    # made-up strings for the test
    cases = spark.createDataFrame([(1, "see q7Zk0Xv9Tq3LmW8sYb2RfH5dPc", "en", ""), (2, "see informationdevelopmentunderstanding", "en", "")], DOCS)
    assert {r.doc_id: len(r.secrets) for r in secret_scans.find_secrets(cases, ratios).collect()} == {1: 1, 2: 0}


def test_ordinary_text_with_digits_and_separators_stays(spark):
    parts = ["inform", "ation", "develop", "ment", "organ", "temper", "ature", "under", "stand", "header", "image", "relat", "ship"]
    words = [a + b + c for a in parts for b in parts for c in parts]
    # all but one of the words come later in their text
    docs = spark.createDataFrame([(1, " ".join(words), "en", "x")], DOCS)
    ratios = secret_scans.train_models(secret_scans.labelled_samples(docs))
    # made-up strings for the test; the last two stand for keys
    ordinary = ["-" * 20, "=" * 33, "_" * 25, "/images/2024/01/15/header-image", "2024-01-15/2024-02-15", "information_0012_table3", "+------+------+------+"]
    keys = ["q7Zk0Xv9Tq3LmW8sYb2RfH5dPc", "9F3A07C1D4E85B62A0F7C93E"]
    cases = spark.createDataFrame([(i, f"see {t} there", "en", "") for i, t in enumerate(ordinary + keys)], DOCS)
    found = {r.doc_id: len(r.secrets) for r in secret_scans.find_secrets(cases, ratios).collect()}
    assert [found[i] for i in range(len(found))] == [0] * len(ordinary) + [1] * len(keys)
