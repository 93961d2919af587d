"""Archives, packing, language model, repeats, licenses and near duplicates on small rows."""

import gzip
import io
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import class_lm, licenses, near_duplicates, packing, repeated_passages, warc
from riskframe.session import run_dir

DOCS = "doc_id long, text string, start string"


def test_archives_give_back_every_page(spark):
    pages = spark.createDataFrame([
        (1, "http://a/é\r\nx", "<p>é</p>\r\n\r\n"), (2, None, None), (3, "u", ""), (4, "u", "big" * 300000), (5, "u", "<p>é</p>\r\n\r\n"),
        (None, "u", "")], "page_id long, url string, html string")
    folder = run_dir(spark, "warc-test")
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, folder), folder).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("revisit", 5), 2: ("revisit", 3), 3: ("response", None), 4: ("response", None), 5: ("response", None), None: ("response", None)}
    assert got[4].payload == "big" * 300000 and got[5].payload == "<p>é</p>\r\n\r\n" and got[1].url == "http://a/é\r\nx"
    assert got[1].payload_bytes == 13


def test_damaged_archives_are_refused():
    record = warc.write_record(1, "u", b"payload", None, False)
    assert len(list(warc.read_records(io.BytesIO(record * 3)))) == 3
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(record + record[:-20])))


def test_archives_of_other_writers_are_read(spark, tmp_path):
    # records made up for the test, as other programs write them
    def record(kind, block, *fields):
        head = "".join(f"{x}\r\n" for x in (f"WARC-Type: {kind}", *fields, f"Content-Length: {len(block)}"))
        return gzip.compress(b"WARC/1.0\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n")

    http = "Content-Type: application/http; msgtype=response"
    (tmp_path / "other.warc.gz").write_bytes(
        record("warcinfo", b"software: x\r\n", "WARC-Record-ID: <urn:uuid:1>", "Content-Type: application/warc-fields")
        + record("request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", "WARC-Record-ID: <urn:uuid:2>", "Content-Type: application/http; msgtype=request")
        + record("response", b"HTTP/1.1 200 OK\r\n\r\nb\xffdy", "WARC-Record-ID: <urn:uuid:3>", http, "WARC-Target-URI: http://a/?q=%20", "WARC-Block-Digest: md5:x")
        + record("revisit", b"HTTP/1.1 200 OK\r\n\r\n", "WARC-Record-ID: <urn:uuid:4>", http, "WARC-Refers-To: <urn:uuid:3>"))
    files = spark.createDataFrame([(str(tmp_path / "other.warc.gz"),)], "path string")
    got = {r.record_id[-2]: r for r in warc.read_archives(files, f"file://{tmp_path}").collect()}
    assert [got[k].record_type for k in "1234"] == ["warcinfo", "request", "response", "revisit"]
    assert (got["3"].payload, got["3"].payload_bytes, got["3"].url, got["3"].page_id) == ("b\ufffddy", 4, "http://a/?q=%20", None)
    assert got["3"].payload_digest == warc.digest(b"b\xffdy") and got["1"].payload == "software: x\r\n"
    assert (got["4"].refers_to_id, got["4"].refers_to, got["4"].payload_bytes) == ("<urn:uuid:3>", None, None)
    assert b"\r\nWARC-Target-URI: http://a/b?c=d%20e\r\n" in gzip.decompress(warc.write_record(1, "http://a/b?c=d%20e", b"", None, False))


def test_token_ids_equal_the_tokenizer():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(packing.tokenizer_path())
    texts = ["it's DON'T we'Ll x1y22 a_b <|endoftext|>b end.", "Été é ́x \x1c\x1d a\x1cb  nb sp \u0085q Ã© é", "ΣΑΣ İI straße… 中文!? 😀😀!", "", " \n\t "]
    got = packing.WordIds(packing.tokenizer_path()).encode([t.encode() for t in texts] * 2)
    assert [x.tolist() for x in got] == [whole.encode(t, add_special_tokens=False).ids for t in texts] * 2


def test_token_ids_stay_right_after_forgetting(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "REMEMBERED", 6)
    whole, words = Tokenizer.from_file(packing.tokenizer_path()), packing.WordIds(packing.tokenizer_path())
    rng = random.Random(8)
    for _ in range(40):
        text = " ".join(rng.choice(["unbelievable", "Été.", "x1y22", "cats", "dogs!", "a_b", "straße", "it's", "of", "the"]) for _ in range(12))
        assert next(words.encode([text.encode()])).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_pieces_equal_those_of_the_whole_tokenizer(spark):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(packing.tokenizer_path())
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["unbelievable", "Été.", "x1y22", "cats", "dogs!", "straße"], k=rng.randrange(60))) for _ in range(40)] + [None, ""]
    got = packing.cut_pieces(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS), packing.tokenizer_path(), 16)
    want = []
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, packing.END], "<u4")
        want += [(i, n, at, len(ids[at:at + 16]), zlib.crc32(ids[at:at + 16].tobytes())) for n, at in enumerate(range(0, len(ids), 16))]
    assert sorted(map(tuple, got.collect())) == want


@pytest.mark.parametrize("shard", [7, 1000])
def test_packing_is_whole_and_tight(spark, shard):
    sizes = random.Random(3).choices(range(1, 101), k=400)
    pieces = spark.createDataFrame([(None if i == 5 else 2 ** 60 + i, n) for i, n in enumerate(sizes)], "doc_id long, length long")
    rows = packing.pack(pieces, length=100, shard=shard).collect()
    assert sorted((r.doc_id or 0, r.length) for r in rows) == sorted((0 if i == 5 else 2 ** 60 + i, n) for i, n in enumerate(sizes))
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 100 and len(ends) <= sum(sizes) / 100 * (1.3 if shard == 7 else 1.05) + 1
    assert packing.pack(pieces.limit(0), length=100).count() == 0


def test_language_model_prefers_known_order(spark):
    rng = random.Random(1)
    nouns, verbs = [f"n{i}" for i in range(20)], [f"v{i}" for i in range(20)]
    text = lambda: " ".join(f"{rng.choice(nouns)} {rng.choice(verbs)}" for _ in range(30))
    docs = spark.createDataFrame([(i, text(), "x") for i in range(60)] + [(60, None, "x"), (61, "", "x")], DOCS)
    model = class_lm.train(docs)
    tests = spark.createDataFrame([(1, text(), "x"), (2, None, "x"), (3, "never seen. words, é1", "x")], DOCS)
    got = {r.doc_id: r for r in class_lm.score_texts(tests, model).collect()}
    assert got[1].score > got[1].base_score + 10 and got[1].n_known == got[1].n_tokens == 61
    assert (got[2].n_tokens, got[3].n_known) == (1, 1)
    assert class_lm.score_texts(tests, class_lm.train(docs.limit(0))).where("score < 0 OR n_known = 0").count() == 3


def test_words_that_are_not_exchanged_first_find_their_class(spark, monkeypatch):
    rng = random.Random(3)
    nouns, verbs = [f"n{i}" for i in range(40)], [f"v{i}" for i in range(40)]
    text = lambda: " ".join(f"{rng.choice(nouns)} {rng.choice(verbs)}" for _ in range(30))
    monkeypatch.setattr(class_lm, "FIRST", 40)
    monkeypatch.setattr(class_lm, "COMMON", 50)
    docs = spark.createDataFrame([(i, text(), "x") for i in range(80)], DOCS)
    words = class_lm.learn_words(docs)
    kinds = {}
    for r in words.table.where("word != ''").collect():
        kinds.setdefault(r["class"], set()).add(r["word"][0])
    assert len(words.common) <= 50 and words.distinct == 81 and all(len(k) == 1 for k in kinds.values())


def test_single_word_scores_equal_a_plain_count(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["A", "a", "b.", "é", "c,", "1"], k=rng.randrange(9))), "x") for i in range(30)] + [(30, None, "x"), (30, "new\u00a0x  A\x0b", "x")]
    counts = Counter(w for _, t, _ in rows[:20] for w in class_lm.words_of(t.encode()))
    total, kinds = sum(counts.values()), len(counts)
    docs = spark.createDataFrame(rows, DOCS).withColumn("score", F.lit("clash"))
    got = class_lm.score_texts(docs, class_lm.train(docs.where("doc_id < 20")))
    want = []
    for i, t, _ in rows:
        words = class_lm.words_of((t or "").encode())
        want.append((i, len(words), sum(w in counts for w in words), round(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words), 6)))
    assert sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got.collect()) == sorted(want)
    assert got.where("score < 0").count() == len(rows)


def test_repeats_go_from_later_documents(spark):
    rng = random.Random(2)
    words = lambda n: [rng.choice("abcdefghijklmnop") * rng.randint(1, 4) for _ in range(n)]
    shared = [words(20) for _ in range(3)]
    rows = [(i, " ".join(words(15) + rng.choice(shared) + words(5))) for i in range(30)]
    rows += [(7, rows[7][1]), (40, None), (41, " "), (42, " ".join(shared[0])), (43, "\n".join(shared[0])), (None, " ".join(shared[1]))]
    got = sorted(((r.doc_id is None, r.doc_id, r.kept) for r in repeated_passages.remove_repeats(
        spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS)).collect()), key=str)
    order = lambda i: 10 ** 9 if i is None else i
    first, want = {}, []
    for i, t in rows:
        w = (t or "").split()
        for k in range(len(w) - 12):
            key = tuple(w[k:k + 13])
            first[key] = min(first.get(key, order(i)), order(i))
    for i, t in rows:
        w = (t or "").split()
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < order(i) for j in range(k, k + 13)}
        want.append((i is None, i, " ".join(x for j, x in enumerate(w) if j not in gone)))
    assert got == sorted(want, key=str)


@pytest.mark.parametrize("text,labels,free", [
    ("MIT OR GPL-2.0-only", {"mit", "gpl"}, True), ("MIT AND GPL-2.0-only", {"mit", "gpl"}, False),
    ("(MIT OR GPL-3.0) AND (Apache-2.0 WITH LLVM-exception) */", {"mit", "gpl", "apache"}, True),
    ("GPL-2.0 OR MIT AND GPL-3.0", {"gpl", "mit"}, False), ("MIT OR", {"mit"}, True), ("(MIT", {"mit"}, True), ("", set(), None), (") x", set(), None),
    ("0BSD", {"bsd"}, True), ("CC0-1.0", {"cc"}, True), ("Foo-1.0", {"foo"}, None), ("Foo-1.0 OR MIT", {"foo", "mit"}, True),
    ("Foo-1.0 AND MIT", {"foo", "mit"}, None), ("Foo-1.0 AND GPL-2.0", {"foo", "gpl"}, False)])
def test_license_expressions(text, labels, free):
    assert licenses.evaluate(text) == (labels, free)


def test_license_notices(spark):
    docs = spark.createDataFrame([
        (1, "Under the MIT-License. MIT license; Apache\nLicense", "x"), (2, None, "x"), (3, "mit licenses", "x"),
        (4, "// SPDX-License-Identifier: BSD-3-Clause OR MIT\ncode", "x")], DOCS)
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (3, 2, 6, "apache,mit")
    assert (got[2].n_words, got[2].first_word, got[2].labels, got[3].n_base) == (0, None, "", 0)
    assert (got[4].labels, got[4].base_labels, got[4].permissive) == ("bsd,mit", "", True)


def test_close_signatures_share_a_key(spark):
    rng = np.random.default_rng(4)
    n = near_duplicates.CHUNKS * near_duplicates.PER_CHUNK
    rows = []
    for pair in range(100):
        one = rng.integers(0, 1 << 16, n)
        two = one.copy()
        two[rng.choice(n, 2 * near_duplicates.CHUNKS - 1, replace=False)] += 1
        rows += [(pair, one.tolist()), (pair, two.tolist())]
    keys = spark.createDataFrame(rows, "pair int, signature array<int>").select("pair", F.explode(F.array(*near_duplicates.chunk_keys())).alias("key"))
    assert keys.groupBy("pair", "key").count().where("count > 1").select("pair").distinct().count() == 100


@pytest.mark.parametrize("block", [300, 10 ** 6])
def test_near_copies_form_groups(spark, block):
    rng = random.Random(5)
    base = [[f"w{rng.randrange(900)}" for _ in range(120)] for _ in range(4)]
    rows = []
    for i in range(60):
        words = list(base[i % 4])
        for _ in range(rng.choice([0, 1, 2, 6])):
            words[rng.randrange(120)] = f"x{rng.randrange(10 ** 6)}"
        rows.append((100 - i, " ".join(words)))
    rows += [(200, None), (201, ""), (202, "two words"), (203, "Two  words"), (204, rows[0][1].upper()), (100, rows[0][1])]
    sets = []
    for _, t in rows:
        w = (t or "").lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = [r[0] for r in rows]
    for _ in rows:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.group_near_duplicates(spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS), 85, block=block)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()) == sorted((r[0], len(s), g) for r, s, g in zip(rows, sets, group))


def test_pipeline_runs_on_an_empty_table(spark, tmp_path):
    pytest.importorskip("corpus_pipeline")
    import corpus_pipeline

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert corpus_pipeline.run(spark, root).count() > 50
