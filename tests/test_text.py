"""Sectioning, packing, chunk ids, postings, retrieval and citations."""

from pyspark.sql import functions as F

from riskframe.functions.columns import strip_ws
from riskframe.operators import text


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id string, title string, year string, source string, "
                                       "markdown string")


def test_heading_stack_is_trimmed_by_depth(spark):
    md = "intro line\n## A\na\n## B\nb\n## C\nc\n### D\n\nd\n# T\n\n##NoSpace\nx\n```\n### in fence\n```\n"
    rows = text.split_sections(_docs(spark, [("d", "t", "2020", "AASLD", md)])).collect()
    assert [r.section_path for r in rows] == [
        "General", "A", "A > B", "A > C", "A > C > D", "T", "T > NoSpace", "T > NoSpace > in fence"]
    assert rows[4].body == "d" and [r.section_no for r in rows] == list(range(8))


def test_sections_keep_blank_bodies_and_crlf(spark):
    md = "# T\r\n\r\n## S\r\n  text \r\n# E"
    rows = text.split_sections(_docs(spark, [("d", "t", "2020", "AASLD", md)])).collect()
    assert [(r.section_path, r.body) for r in rows] == [("T", ""), ("T > S", "text")]


def test_packing_never_splits_lines(spark):
    a, b = "a" * 600, "b" * 599
    md = f"# S\n{a}\n{b}\n\n# R\nshort\n{a}\n{b}\n" + "# L\n" + "z" * 1500 + "\n"
    rows = text.pack_chunks(_docs(spark, [("d", "t", "2020", "AASLD", md)])).collect()
    by = {}
    for r in rows:
        by.setdefault(r.section_path, []).append(r.content)
    assert by["S"] == [a, b]                      # 600 + 599 + 1 + 1 > 1200 at a section start
    assert by["R"] == ["short\n" + a, b]
    assert by["L"] == ["z" * 1500]


def test_chunk_ids_and_store_round_trip(spark, scratch):
    md = "# A\n" + "\n".join(f"line {i} " + "w" * 300 for i in range(10)) + "\n# B\nend\n"
    docs = _docs(spark, [("d1", "T", None, "aasld ", md), ("d2", "T2", "2021", "AASLD", None)])
    chunks = text.build_index(docs)
    ids = [r.chunk_id for r in chunks.orderBy("chunk_id").collect()]
    assert ids[0] == "d1::0000" and ids[-1] == f"d1::{len(ids) - 1:04d}"
    text.write_chunk_store(chunks, f"{scratch}/store")
    back = text.read_chunk_store(spark, f"{scratch}/store")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, chunks.collect()))
    assert [r.doc_id for r in text.missing_documents(docs).collect()] == ["d2"]


def test_retrieval_scores_ties_and_citations(spark):
    chunks = spark.createDataFrame([
        ("c::0002", "d", "T", "2020", "AASLD", "S", "S", "bmi waist alt"),
        ("c::0001", "d", "T", "2020", "AASLD", "S", "S", "bmi waist alt"),
        ("c::0003", "d", "T", None, "AASLD", "S", "S", "bmi"),
        ("c::0004", "d", "T", "2020", "AASLD ", "S", "S", "bmi waist alt ast"),
        ("c::0005", "d", "T", "2020", "other", "S", "S", "bmi waist alt ast"),
        ("c::0006", "d", "T", "2020", "AASLD", "S", "S", "ast alcohol"),
    ], "chunk_id string, doc_id string, doc_title string, year string, source string, "
       "section_path string, locator string, content string")
    queries = spark.createDataFrame([(1, "bmi:31.4 waist:104.0 alt:37.0 ast:33.0 alcohol"),
                                     (2, "nothing:matches")], "log_id long, query string")
    postings = text.chunk_postings(text.candidate_chunks(chunks))
    hits = text.retrieve_topk(queries, postings).orderBy("rank").collect()
    assert [(h.chunk_id, h.score) for h in hits] == [
        ("c::0001", 3), ("c::0002", 3), ("c::0006", 2), ("c::0003", 1)]
    cites = {r.log_id: r for r in text.format_citations(queries, text.search_table(chunks)).collect()}
    assert cites[1].citations[0] == "T (2020) — S — S"
    assert cites[1].citations[3] == "T (None) — S — S"
    assert cites[2].citations == [] and cites[2].retrieval_warning.startswith("No AASLD")
    assert cites[1].retrieval_warning is None


def test_retrieval_makes_no_row_for_each_pair_of_sets(spark, monkeypatch, capsys):
    monkeypatch.setattr(text, "CHUNK_BLOCK", 4)
    monkeypatch.setattr(text, "QUERY_BLOCK", 3)
    words = [f"w{i}" for i in range(12)]
    chunks = {f"c::{i:04d}": {w for j, w in enumerate(words) if i * 37 >> j & 1} for i in range(90)}
    asked = {i: {w for j, w in enumerate(words) if i * 53 >> j & 1} | {"elsewhere"} for i in range(60)}
    postings = spark.createDataFrame([(c, w) for c, held in chunks.items() for w in held], "chunk_id string, token string")
    queries = spark.createDataFrame([(i, " ".join(sorted(q))) for i, q in asked.items()], "log_id long, query string")
    found = text.retrieve_topk(queries, postings)
    expected = {(i, rank, c, -score) for i, q in asked.items() for rank, (score, c) in enumerate(
        sorted((-len(q & held), c) for c, held in chunks.items() if q & held)[:4], 1)}
    assert {tuple(r) for r in found.collect()} == expected
    found.explain()
    assert not [line for line in capsys.readouterr().out.splitlines() if "Aggregate(keys" in line and "_asked" in line and "_held" in line]


def test_fused_rankings_name_documents_by_chunk(spark):
    chunks = spark.createDataFrame([("a::0", "a"), ("a::1", "a"), ("b::0", "b"), ("c::0", "c"), ("c::1", "c")], "chunk_id string, doc_id string")
    passages = spark.createDataFrame([("x1", "c"), ("x2", "b"), ("x3", "c")], "chunk_id string, doc_id string")
    lexical = spark.createDataFrame([(1, 1, "a::1"), (1, 2, "a::0"), (1, 3, "b::0")], "log_id long, rank int, chunk_id string")
    vectors = spark.createDataFrame([(1, 1, "x1"), (1, 2, "x3"), (1, 3, "x2"), (2, 1, "x2")], "log_id long, rank int, chunk_id string")
    fused = text.hybrid_topk(text.document_ranks(lexical, chunks, "chunk_id"), text.document_ranks(vectors, passages, "chunk_id"), chunks)
    # b is second on both sides; a and c are first on one each
    assert [(r.log_id, r.rank, r.chunk_id) for r in fused.orderBy("log_id", "rank").collect()] == [
        (1, 1, "b::0"), (1, 2, "a::1"), (1, 3, "c::0"), (2, 1, "b::0")]
    assert abs(fused.where("log_id = 1 AND rank = 1").first().rrf_score - 2 / 62) < 1e-12


def test_answers_read_the_chunk_store_once(spark, sf001, capsys):
    from riskframe.plans import guidelines

    searched = guidelines._search_table(spark, sf001)
    prepared = guidelines.prepared_requests(spark, sf001, reuse=True)
    guidelines.recommend_prepared(prepared, searched).explain()
    plan = capsys.readouterr().out
    assert "FileScan json" not in plan and "Scan json" not in plan


def test_brief_text_and_display(spark):
    briefs = spark.createDataFrame([
        (1, "scored", "m-1", 0.125, "low", "Next steps:\n- First step.\n  - Second \n\nOther", ["c1", "c2", "c3", "c4"]),
        (2, "scored", "m-1", 0.5, "medium", "plain line\n\n  another ", []),
    ], "log_id long, status string, model_used string, risk_probability double, risk_label string, "
       "guideline_next_steps string, citations array<string>")
    t = {r.log_id: r.text for r in text.brief_text(briefs).collect()}
    assert t[1] == ("Clinical Brief (m-1)\nRisk: 13% (low)\n\nGuideline Steps:\n1. First step.\n"
                    "2. Second\n\nCitations: c1 | c2 | c3")
    assert t[2].split("\n")[4:6] == ["1. plain line", "2. another"]
    scored = spark.createDataFrame([(1, [("bmi_missing", "increases_risk", 2.0, 1.0),
                                         ("alt_u_l", "decreases_risk", 0.1, 20.0)])],
                                   "log_id long, top_factors array<struct<feature:string,"
                                   "direction:string,impact:double,value:double>>")
    rows = text.factor_display(scored).orderBy("rank").collect()
    assert [(r.display_name, r.bar_pct) for r in rows] == [("bmi missing", 100.0), ("ALT", 16.0)]


def test_strip_removes_what_python_strips(spark):
    texts = [f"{c}a{c} b{c}{c}" for c in map(chr, [*range(1, 0x100), *range(0x2000, 0x2070), 0x1680, 0x180E, 0x3000, 0xFEFF])] + ["", " ", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip_ws("t").alias("s")).collect()
    assert all(r.s == (r.t if r.t is None else r.t.strip()) for r in got)
