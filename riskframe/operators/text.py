"""Guideline corpus: sections, chunks, postings, retrieval and citations.

Sectioning and packing are sequential within a document, so they run as
higher-order functions inside each document row (a fold over line offsets,
never over growing strings) and parallelise across documents. Retrieval is a
token equi-join between distinct query token sets and the chunk postings,
an aggregate per (query, chunk) and a per-query top-k.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe import presets as P
from riskframe.functions.columns import barrier, plain_double, split_lines, strip_ws, tokens

CHUNK_COLUMNS = ["chunk_id", "doc_id", "doc_title", "year", "source", "section_path",
                 "locator", "content"]
#: Parts that query sets and chunk sets are dealt to; each part of one side meets each of the other.
SET_PARTS = 8
#: Query sets and chunks that are compared at once.
QUERY_BLOCK, CHUNK_BLOCK = 1024, 8192


def _empty(t: str) -> Column:
    return F.array().cast(f"array<{t}>")


def _indices(arr: Column) -> Column:
    n = F.size(arr)
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(_empty("int"))


def with_sections(docs: DataFrame) -> DataFrame:
    """Add ``sections``: array<struct<path, body>> of each document's kept sections.

    Staged so each intermediate array is computed once per document: lines,
    heading positions, heading paths (a fold holding the heading stack), line
    ranges, then bodies.
    """
    d = barrier(docs.withColumn("_lines", split_lines(F.col("markdown"))))
    d = barrier(d.withColumn("_heads", F.filter(
        _indices(F.col("_lines")), lambda i: F.startswith(F.get(F.col("_lines"), i), F.lit("#")))))

    def push(acc, i):
        line = F.get(F.col("_lines"), i)
        level = F.length(F.regexp_extract(line, "^#+", 0))
        title = strip_ws(F.regexp_replace(line, "^#+", ""))
        stack = F.concat(F.slice(acc["stack"], 1, level - 1), F.array(title))
        return F.struct(stack.alias("stack"),
                        F.concat(acc["paths"], F.array(F.array_join(stack, " > "))).alias("paths"))

    start = F.struct(_empty("string").alias("stack"), _empty("string").alias("paths"))
    d = barrier(d.withColumn("_paths", F.aggregate("_heads", start, push)["paths"]))
    n = F.size("_lines")
    n_heads = F.size("_heads")

    def segment(j):
        begin = F.when(j == 0, F.lit(0)).otherwise(F.get(F.col("_heads"), j - 1) + 1)
        end = F.when(j < n_heads, F.get(F.col("_heads"), j)).otherwise(n)
        path = F.when(j == 0, F.lit("General")).otherwise(F.get(F.col("_paths"), j - 1))
        return F.struct(path.alias("path"), begin.alias("begin"), (end - begin).alias("len"))

    d = barrier(d.withColumn("_segs", F.filter(
        F.transform(F.sequence(F.lit(0), n_heads), segment), lambda sg: sg["len"] > 0)))
    sections = F.transform("_segs", lambda sg: F.struct(
        sg["path"].alias("path"),
        strip_ws(F.array_join(F.slice(F.col("_lines"), sg["begin"] + 1, sg["len"]), "\n"))
        .alias("body")))
    return d.withColumn("sections", sections).drop("_lines", "_heads", "_paths", "_segs")


def _pack_lines(kept: Column, max_chars: int) -> Column:
    """Chunk texts from one section's non-blank lines: greedy packing, lines never split."""
    m = F.size(kept)

    def step(acc, i):
        n = F.length(F.get(kept, i))
        flush = (acc["count"] > 0) & (acc["len"] + n + 1 > max_chars)
        return F.struct(
            F.when(flush, n).otherwise(acc["len"] + n + 1).alias("len"),
            F.when(flush, F.lit(1)).otherwise(acc["count"] + 1).alias("count"),
            F.when(flush, F.concat(acc["starts"], F.array(i))).otherwise(acc["starts"]).alias("starts"))

    start = F.struct(F.lit(0).alias("len"), F.lit(0).alias("count"), F.array(F.lit(0)).alias("starts"))
    starts = F.aggregate(_indices(kept), start, step)["starts"]
    return F.when(m > 0, starts).otherwise(_empty("int"))


def with_chunks(sectioned: DataFrame, max_chars: int = P.CHUNK_MAX_CHARS) -> DataFrame:
    """Add ``chunked``: per section, struct<path, chunks array<string>>."""
    d = barrier(sectioned.withColumn("_kept", F.transform("sections", lambda sc: F.filter(
        F.split(sc["body"], "\n", -1), lambda l: strip_ws(l) != ""))))
    d = barrier(d.withColumn("_starts", F.transform("_kept", lambda k: _pack_lines(k, max_chars))))

    def chunks(k, st):
        count = F.size(st)
        return F.transform(st, lambda s0, j: strip_ws(F.array_join(F.slice(
            k, s0 + 1, F.when(j + 1 < count, F.get(st, j + 1)).otherwise(F.size(k)) - s0), "\n")))

    chunked = F.transform(F.arrays_zip(F.col("sections").alias("sc"), F.col("_kept").alias("k"),
                                       F.col("_starts").alias("st")),
                          lambda z: F.struct(z["sc"]["path"].alias("path"),
                                             chunks(z["k"], z["st"]).alias("chunks")))
    return d.withColumn("chunked", chunked).drop("_kept", "_starts")


def split_sections(docs: DataFrame) -> DataFrame:
    """(doc_id, section_no, section_path, body) for documents with text."""
    return with_sections(docs.filter(F.col("markdown").isNotNull()).select("doc_id", "markdown")) \
        .select("doc_id", F.posexplode("sections").alias("section_no", "s")) \
        .select("doc_id", F.col("section_no").cast("int"), F.col("s.path").alias("section_path"),
                F.col("s.body").alias("body"))


def pack_chunks(docs: DataFrame, max_chars: int = P.CHUNK_MAX_CHARS) -> DataFrame:
    """(doc_id, section_no, part_no, section_path, content) of greedily packed chunks."""
    d = with_chunks(with_sections(docs.filter(F.col("markdown").isNotNull())
                                  .select("doc_id", "markdown")), max_chars)
    return d.select("doc_id", F.posexplode("chunked").alias("section_no", "c")) \
        .select("doc_id", "section_no", F.col("c.path").alias("section_path"),
                F.posexplode("c.chunks").alias("part_no", "content")) \
        .select("doc_id", F.col("section_no").cast("int"), F.col("part_no").cast("int"),
                "section_path", "content")


def build_index(docs: DataFrame, max_chars: int = P.CHUNK_MAX_CHARS) -> DataFrame:
    """Citable chunks with document metadata and ids ``<doc_id>::<position, 4+ digits>``.

    One narrow pass per document: sections, packing and numbering all happen
    inside the document's row, so the corpus is never shuffled.
    """
    d = with_chunks(with_sections(docs.filter(F.col("markdown").isNotNull())
                                  .select("doc_id", "title", "year", "source", "markdown")),
                    max_chars)
    flat = F.flatten(F.transform("chunked", lambda c: F.transform(
        c["chunks"], lambda t: F.struct(c["path"].alias("path"), t.alias("content")))))
    return d.select("doc_id", "title", "year", "source", F.posexplode(flat).alias("pos", "c")).select(
        F.concat(F.col("doc_id"), F.lit("::"), F.format_string("%04d", F.col("pos"))).alias("chunk_id"),
        "doc_id", F.col("title").alias("doc_title"), "year", "source",
        F.col("c.path").alias("section_path"), F.col("c.path").alias("locator"),
        F.col("c.content").alias("content"),
    ).filter(F.col("content") != "")


def missing_documents(docs: DataFrame) -> DataFrame:
    """Documents listed in the manifest whose processed text is missing."""
    keep = [c for c in ("doc_id", "title", "path") if c in docs.columns]
    return docs.filter(F.col("markdown").isNull()).select(*keep)


CHUNK_STORE_SCHEMA = ("chunk_id string, doc_id string, doc_title string, year string, "
                      "source string, section_path string, locator string, content string")


def write_chunk_store(chunks: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Store chunks as JSON lines, one record per chunk."""
    chunks.select(*CHUNK_COLUMNS).write.mode(mode).json(path)
    return path


def read_chunk_store(spark, path: str) -> DataFrame:
    """Chunks from a store; a missing section path or locator reads as empty text."""
    df = spark.read.schema(CHUNK_STORE_SCHEMA).json(path)
    return df.filter(F.col("chunk_id").isNotNull()).select(
        "chunk_id", "doc_id", "doc_title", F.col("year").cast("string").alias("year"), "source",
        F.coalesce("section_path", F.lit("")).alias("section_path"),
        F.coalesce("locator", F.lit("")).alias("locator"), "content")


def chunk_text() -> Column:
    """What of a chunk can be searched."""
    return F.concat_ws(" ", F.col("content"), F.col("section_path"))


def chunk_postings(chunks: DataFrame) -> DataFrame:
    """(chunk_id, token): each distinct token of a chunk's content and section path."""
    return chunks.select("chunk_id", F.explode(tokens(chunk_text())).alias("token"))


def search_table(chunks: DataFrame) -> DataFrame:
    """(chunk_id, doc_id, tokens, citation): all that retrieval needs to know of the chunks it may cite."""
    return candidate_chunks(chunks).select("chunk_id", "doc_id", tokens(chunk_text()).alias("tokens"), citation_text().alias("citation"))


def query_text(values: Mapping[str, Column] | None = None) -> Column:
    """``bmi:<v> waist:<v> alt:<v> ast:<v>`` then present-lab and alcohol tags."""
    c = values or {k: F.col(k) for k in ("bmi_kg_m2", "waist_cm", "alt_u_l", "ast_u_l",
                                         "triglycerides_mg_dl", "fasting_glucose_mg_dl",
                                         "alcohol_drinks_per_day")}
    # one expression for all four values: written out for each, it is too long to compile
    values = F.array(*[F.struct(F.lit(tag).alias("tag"), c[name].alias("value")) for tag, name in (
        ("bmi:", "bmi_kg_m2"), ("waist:", "waist_cm"), ("alt:", "alt_u_l"), ("ast:", "ast_u_l"))])
    parts = [F.transform(values, lambda x: F.concat(x["tag"], plain_double(x["value"]))),
             F.when(c["triglycerides_mg_dl"].isNotNull(), F.lit("triglycerides")),
             F.when(c["fasting_glucose_mg_dl"].isNotNull(), F.lit("fasting_glucose")),
             F.when(c["alcohol_drinks_per_day"].isNotNull(), F.lit("alcohol"))]
    return F.concat_ws(" ", *parts)


def candidate_chunks(chunks: DataFrame, allowed: Sequence[str] = P.ALLOWED_SOURCES) -> DataFrame:
    """Chunks whose upper-cased source is exactly one of the allowed sources."""
    return chunks.filter(F.upper(F.col("source")).isin(*allowed))


def _marks(sets: pa.ListArray, words: pa.Array) -> np.ndarray:
    """Which of the words each set holds, as [sets, words] of 0 and 1."""
    place = pc.index_in(sets.flatten(), value_set=words)
    known = place.is_valid().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sets), len(words)), np.float32)
    out[pc.list_parent_indices(sets).to_numpy()[known], place.drop_null().to_numpy()] = 1
    return out


def _best_chunks(asked: DataFrame, chunk_sets: DataFrame, k: int) -> DataFrame:
    """(_asked, chunk_id, score): for each query set, chunks that share tokens with it, the k best among them.

    Pairs of sets are counted where they meet and never become rows, since there are
    far more of them than sets. The number of tasks is fixed: the sets take few
    bytes, from which Spark would conclude that one task is enough.
    """
    parts = F.array(*[F.lit(i) for i in range(SET_PARTS)])
    own = F.pmod(F.xxhash64("_set"), F.lit(SET_PARTS)).cast("int")
    mine = asked.select(F.col("_asked").alias("_set")).select("_set", own.alias("_q"), F.explode(parts).alias("_c"))
    theirs = chunk_sets.select(F.col("_held").alias("_set"), "chunk_id").select(
        "_set", "chunk_id", F.explode(parts).alias("_q"), own.alias("_c"))
    schema = pa.schema([("_asked", pa.list_(pa.string())), ("chunk_id", pa.string()), ("score", pa.int32())])

    def meet(queries: pa.Table, chunks: pa.Table) -> pa.Table:
        found = [schema.empty_table()]
        chunks = chunks.sort_by("chunk_id")
        for first in range(0, len(chunks), CHUNK_BLOCK):
            block = chunks.slice(first, CHUNK_BLOCK).combine_chunks()
            held, ids = (pa.concat_arrays(block[c].chunks) for c in ("_set", "chunk_id"))
            words = held.flatten().unique()
            marks = _marks(held, words).T
            for at in range(0, len(queries), QUERY_BLOCK):
                sets = pa.concat_arrays(queries["_set"].slice(at, QUERY_BLOCK).chunks)
                shared = (_marks(sets, words) @ marks).astype(np.int64)
                # of equal scores, the first chunk is best
                order = shared * len(ids) - np.arange(len(ids))
                best = np.argpartition(-order, min(k, len(ids)) - 1, axis=1)[:, :k]
                score = np.take_along_axis(shared, best, axis=1)
                row, column = np.nonzero(score)
                found.append(pa.table([sets.take(pa.array(row)), ids.take(pa.array(best[row, column])),
                                       pa.array(score[row, column], pa.int32())], schema=schema))
        return pa.concat_tables(found)

    dealt = [side.repartition(SET_PARTS ** 2, "_q", "_c").groupBy("_q", "_c") for side in (mine, theirs)]
    return dealt[0].cogroup(dealt[1]).applyInArrow(meet, "_asked array<string>, chunk_id string, score int")


def _ranked_sets(queries: DataFrame, postings: DataFrame, k: int, key: str) -> tuple[DataFrame, DataFrame]:
    """The token set of each query, and (set, rank, chunk_id, score) of the k best chunks for each distinct set.

    Only tokens that stand in both a query and a chunk count. Cut to those,
    most queries have equal token sets, and so have most chunks. Each distinct query
    set is scored once against each distinct chunk set, which stands for its first k chunks.
    """
    asked = queries.select(key, F.explode(tokens(F.col("query"))).alias("token"))
    wanted = asked.select("token").distinct()
    chunk_sets = postings.join(wanted, "token", "left_semi").groupBy("chunk_id") \
        .agg(F.array_sort(F.collect_set("token")).alias("_held"))
    first = Window.partitionBy("_held").orderBy("chunk_id")
    chunk_sets = chunk_sets.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") <= k)

    q = asked.join(postings.select("token").distinct(), "token", "left_semi").groupBy(key) \
        .agg(F.array_sort(F.collect_list("token")).alias("_asked"))
    w = Window.partitionBy("_asked").orderBy(F.col("score").desc(), F.col("chunk_id"))
    top = _best_chunks(q.select("_asked").distinct(), chunk_sets, k) \
        .withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return q, top.select("_asked", "rank", "chunk_id", "score")


def retrieve_topk(queries: DataFrame, postings: DataFrame, k: int = P.RETRIEVE_K,
                  key: str = "log_id") -> DataFrame:
    """(key, rank, chunk_id, score): best k chunks by shared distinct tokens, ties by chunk_id."""
    q, top = _ranked_sets(queries, postings, k, key)
    # at most k rows for each distinct query set, joined to all queries at once
    best = top.groupBy("_asked").agg(F.collect_list(F.struct("rank", "chunk_id", "score")).alias("_top"))
    return q.join(best, "_asked").select(key, F.inline("_top"))


def citation_text() -> Column:
    """``<title> (<year>) — <section> — <locator>``; a NULL part prints as None."""
    def part(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit("None"))
    return F.concat(part("doc_title"), F.lit(" ("), part("year"), F.lit(") — "),
                    part("section_path"), F.lit(" — "), part("locator"))


def format_citations(queries: DataFrame, searched: DataFrame, k: int = P.RETRIEVE_K, key: str = "log_id") -> DataFrame:
    """(key, citations in rank order, retrieval_warning when nothing was found), given a ``search_table``.

    Citations are looked up once for each distinct token set of the queries, not for each query.
    """
    q, top = _ranked_sets(queries, searched.select("chunk_id", F.explode("tokens").alias("token")), k, key)
    cited = top.join(searched.select("chunk_id", "citation"), "chunk_id").groupBy("_asked") \
        .agg(F.sort_array(F.collect_list(F.struct("rank", "citation"))).alias("_cited"))
    found = queries.select(key).join(q.join(cited, "_asked").select(key, F.col("_cited.citation").alias("_cites")), key, "left")
    cites = F.coalesce("_cites", _empty("string"))
    return found.select(key, cites.alias("citations"),
                        F.when(F.size(cites) == 0, F.lit(P.RETRIEVAL_WARNING)).alias("retrieval_warning"))


def document_ranks(ranked: DataFrame, docs: DataFrame, item: str, key: str = "log_id") -> DataFrame:
    """(key, doc_id, place, item): documents by their best-ranked passage, given each passage's document."""
    first = ranked.join(docs.select(item, "doc_id").hint("merge"), item).groupBy(key, "doc_id").agg(F.min(F.struct("rank", item)).alias("_first"))
    w = Window.partitionBy(key).orderBy("_first")
    return first.select(key, "doc_id", F.row_number().over(w).alias("place"), F.col(f"_first.{item}").alias(item))


def hybrid_topk(lexical: DataFrame, vector: DataFrame, chunks: DataFrame, k: int = P.RETRIEVE_K,
                rrf_k: int = P.RRF_K, key: str = "log_id") -> DataFrame:
    """(key, rank, chunk_id, rrf_score): reciprocal-rank fusion of two rankings of documents.

    Both come from ``document_ranks``, so the rankings may cut documents into passages
    in their own ways. A document scores the sum of 1 / (rrf_k + place). It is
    cited by its best lexical chunk, or by its first chunk when only its vectors matched.
    """
    both = lexical.select(key, "doc_id", "chunk_id", "place").unionByName(
        vector.select(key, "doc_id", F.lit(None).cast("string").alias("chunk_id"), "place"))
    fused = both.groupBy(key, "doc_id").agg(F.sum(1.0 / (F.lit(rrf_k) + F.col("place"))).alias("rrf_score"),
                                            F.max("chunk_id").alias("chunk_id"))
    first = chunks.groupBy("doc_id").agg(F.min("chunk_id").alias("_first"))
    w = Window.partitionBy(key).orderBy(F.col("rrf_score").desc(), "doc_id")
    top = fused.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return top.join(first, "doc_id").select(key, "rank", F.coalesce("chunk_id", "_first").alias("chunk_id"), "rrf_score")


# ------------------------------------------------------------- reports
def display_name(feature: Column, names: Mapping[str, str] = P.DISPLAY_NAMES) -> Column:
    lookup = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
    return F.coalesce(F.element_at(lookup, feature), F.regexp_replace(feature, "_", " "))


def factor_display(scored: DataFrame, min_pct: float = P.MIN_BAR_PCT) -> DataFrame:
    """(log_id, rank, feature, display_name, direction, bar_pct) for each top factor."""
    top = F.array_max(F.transform("top_factors", lambda f: f["impact"]))
    rows = scored.select("log_id", top.alias("_max"), F.posexplode("top_factors").alias("_r", "f"))
    pct = F.when(F.col("_max") > 0,
                 F.greatest(F.lit(min_pct), F.lit(100.0) * F.col("f.impact") / F.col("_max"))) \
        .otherwise(F.lit(min_pct))
    return rows.select("log_id", (F.col("_r") + 1).cast("int").alias("rank"),
                       F.col("f.feature").alias("feature"),
                       display_name(F.col("f.feature")).alias("display_name"),
                       F.col("f.direction").alias("direction"), pct.cast("double").alias("bar_pct"))


def brief_text(briefs: DataFrame, n_citations: int = P.CITATIONS_IN_BRIEF) -> DataFrame:
    """(log_id, text): a copyable plain-text brief of each scored request."""
    lines = F.transform(F.split(F.col("guideline_next_steps"), "\n", -1), lambda l: strip_ws(l))
    bullets = F.transform(F.filter(lines, lambda l: F.startswith(l, F.lit("- "))),
                          lambda l: strip_ws(F.substring(l, 3, 1 << 30)))
    steps = F.when(F.size(bullets) > 0, bullets).otherwise(F.filter(lines, lambda l: l != ""))
    numbered = F.transform(steps, lambda s, i: F.concat((i + 1).cast("string"), F.lit(". "), s))
    pct = F.round(F.col("risk_probability") * F.lit(100.0)).cast("long").cast("string")
    parts = F.concat(
        F.array(F.concat(F.lit("Clinical Brief ("), F.col("model_used"), F.lit(")")),
                F.concat(F.lit("Risk: "), pct, F.lit("% ("), F.col("risk_label"), F.lit(")")),
                F.lit(""), F.lit("Guideline Steps:")),
        numbered,
        F.array(F.lit(""), F.concat(F.lit("Citations: "), F.array_join(
            F.slice(F.coalesce("citations", F.array().cast("array<string>")), 1, n_citations),
            " | "))),
    )
    return briefs.filter(F.col("status") == "scored").select("log_id", F.array_join(parts, "\n")
                                                               .alias("text"))
