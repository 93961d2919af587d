"""Guideline jobs: index the corpus, retrieve for requests, cite, recommend and brief.

The chunk store is written once by ``build_index`` and read once per job.
Retrieval runs for all queries at once as joins; nothing iterates per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import presets as P
from riskframe.functions.columns import tokens
from riskframe.operators import scoring, text
from riskframe.operators.neighbours import nearest
from riskframe.plans.models import load_packaged
from riskframe.plans.requests import RECOMMEND_ROUTE, RISK_ROUTE, prepared_requests, routed_requests, score_accepted, score_prepared
from riskframe.session import materialize, run_dir
from riskframe.sources.tables import read_table, write_table


def guideline_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "guideline_docs")


def split_sections(spark: SparkSession, root: str) -> DataFrame:
    """Sections of every guideline document with their heading path."""
    return text.split_sections(guideline_docs(spark, root))


def pack_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Greedily packed chunks of about 1,200 characters per section."""
    return text.pack_chunks(guideline_docs(spark, root))


def build_index(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Corpus to stored, citable chunks; returns the chunks read back from the store.

    Documents without text are listed in ``<store>_missing`` next to the store.
    """
    docs = guideline_docs(spark, root)
    path = store or run_dir(spark, "chunk_store")
    text.write_chunk_store(text.build_index(docs), path)
    text.missing_documents(docs).write.json(path + "_missing")
    return text.read_chunk_store(spark, path)


def chunk_postings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (chunk, token) postings of every chunk."""
    return text.chunk_postings(text.build_index(guideline_docs(spark, root)))


def _queries(prepared: DataFrame, route: str) -> DataFrame:
    valid = prepared.filter((F.col("route") == route) & F.col("valid"))
    return valid.select("log_id", text.query_text().alias("query"))


def build_query(spark: SparkSession, root: str) -> DataFrame:
    """Retrieval query text of each valid recommendation request."""
    return _queries(prepared_requests(spark, root), RECOMMEND_ROUTE)


def _search_table(spark: SparkSession, root: str) -> DataFrame:
    """The chunk store, read once and cut to what retrieval needs."""
    return materialize(text.search_table(build_index(spark, root)), "search")


def retrieve_topk(spark: SparkSession, root: str) -> DataFrame:
    """Four best chunks of the allowed source per recommendation query."""
    searched = _search_table(spark, root)
    return text.retrieve_topk(materialize(build_query(spark, root), "queries"),
                              searched.select("chunk_id", F.explode("tokens").alias("token")))


def format_citations(spark: SparkSession, root: str) -> DataFrame:
    """Citation strings of the retrieved chunks per query, with a warning when none."""
    searched = _search_table(spark, root)
    return text.format_citations(materialize(build_query(spark, root), "queries"), searched)


RECOMMEND_COLUMNS = ["log_id", "request_id", "status", "guideline_next_steps", "citations",
                     "warnings", "validation_errors"]


def recommend_prepared(prepared: DataFrame, searched: DataFrame,
                       advice: str = P.ADVICE_TEMPLATE) -> DataFrame:
    """Recommendation answers and rejects for prepared requests, given the chunks' search table."""
    rec = prepared.filter(F.col("route") == RECOMMEND_ROUTE)
    cites = text.format_citations(_queries(prepared, RECOMMEND_ROUTE), searched)
    ok = rec.filter("valid").join(cites, "log_id", "left").select(
        "log_id", "request_id", F.lit("recommended").alias("status"),
        F.lit(advice).alias("guideline_next_steps"),
        F.coalesce("citations", F.array().cast("array<string>")).alias("citations"),
        F.concat("unit_warnings", F.array_compact(F.array("retrieval_warning"))).alias("warnings"),
        F.array().cast(scoring.ERRORS_TYPE).alias("validation_errors"))
    bad = rec.filter(~F.col("valid")).select(
        "log_id", "request_id", F.lit("rejected").alias("status"),
        F.lit(None).cast("string").alias("guideline_next_steps"),
        F.lit(None).cast("array<string>").alias("citations"),
        F.lit(None).cast("array<string>").alias("warnings"),
        F.col("validation_errors").cast(scoring.ERRORS_TYPE).alias("validation_errors"))
    return ok.unionByName(bad)


def recommend(spark: SparkSession, root: str, out_dir: str | None = None,
              advice: str = P.ADVICE_TEMPLATE) -> DataFrame:
    """Answer recommendation requests with fixed advice and up to four citations.

    Answers and rejects are written to separate tables under ``out_dir``.
    """
    searched = _search_table(spark, root)
    out = recommend_prepared(routed_requests(spark, root, RECOMMEND_ROUTE), searched, advice)
    target = out_dir or run_dir(spark, "recommend")
    write_table(out.filter(F.col("status") == "recommended"), target, "answers", csv=False)
    write_table(out.filter(F.col("status") == "rejected"), target, "rejects", csv=False)
    return spark.read.parquet(f"{target}/answers.parquet", f"{target}/rejects.parquet") \
        .select(*RECOMMEND_COLUMNS)


def clinical_brief_prepared(prepared: DataFrame, pk, searched: DataFrame,
                            advice: str = P.ADVICE_TEMPLATE) -> DataFrame:
    responses = score_prepared(prepared, pk)
    cites = text.format_citations(_queries(prepared, RISK_ROUTE), searched)
    out = responses.join(cites, "log_id", "left")
    scored = F.col("status") == "scored"
    return out.select(
        "log_id", "request_id", "status", "model_used", "risk_probability", "risk_label",
        "top_factors",
        F.when(scored, F.lit(advice)).alias("guideline_next_steps"),
        F.when(scored, F.coalesce("citations", F.array().cast("array<string>"))).alias("citations"),
        F.when(scored, F.concat("warnings", F.array_compact(F.array("retrieval_warning"))))
        .alias("warnings"),
        "validation_errors")


def clinical_brief(spark: SparkSession, root: str) -> DataFrame:
    """One record per risk request: risk, drivers, next steps, citations, warnings."""
    pk = load_packaged(spark, root)
    return clinical_brief_prepared(routed_requests(spark, root, RISK_ROUTE), pk, _search_table(spark, root))


def brief_text(spark: SparkSession, root: str) -> DataFrame:
    """Plain-text brief of each scored risk request."""
    return text.brief_text(clinical_brief(spark, root))


def factor_display(spark: SparkSession, root: str) -> DataFrame:
    """Display names and bar widths of the top factors of scored risk requests."""
    pk = load_packaged(spark, root)
    responses = score_prepared(prepared_requests(spark, root), pk)
    return text.factor_display(responses.filter(F.col("status") == "scored"))


def risk_query(spark: SparkSession, root: str) -> DataFrame:
    """Retrieval query of each scored risk request, extended with risk and drivers."""
    pk = load_packaged(spark, root)
    prepared = routed_requests(spark, root, RISK_ROUTE)
    scored = score_accepted(prepared.withColumn("query", text.query_text()), pk, keep=["query"])
    rounded = F.round(F.col("risk_probability") * F.lit(100.0)) / F.lit(100.0)
    extra = F.concat(F.lit(" risk:"), F.format_string("%.2f", rounded), F.lit(" "),
                     F.col("risk_label"),
                     F.concat_ws("", F.transform("top_factors",
                                                 lambda f: F.concat(F.lit(" "), f["feature"]))))
    out = scored.select("log_id", F.concat("query", extra).alias("query"))
    return out.select("log_id", "query", F.array_sort(tokens(F.col("query"))).alias("tokens"))


def _passages(spark: SparkSession, root: str) -> DataFrame:
    """Embedded passages of documents from the allowed source."""
    docs = text.candidate_chunks(guideline_docs(spark, root)).select("doc_id")
    return read_table(spark, root, "chunk_embeddings").join(docs, "doc_id", "left_semi")


def vector_topk(spark: SparkSession, root: str) -> DataFrame:
    """Nearest passages of the allowed source per recommendation request, by cosine of embeddings."""
    return nearest(read_table(spark, root, "request_embeddings"), _passages(spark, root), P.RETRIEVE_K)


def hybrid_topk(spark: SparkSession, root: str, depth: int = P.HYBRID_DEPTH) -> DataFrame:
    """Reciprocal-rank fusion of lexical and embedding rankings per recommendation request.

    The embedded passages are not the chunks of the lexical index, so documents
    are ranked on both sides, each by its best of the ``depth`` first passages.
    """
    searched, passages = _search_table(spark, root), _passages(spark, root)
    words = text.retrieve_topk(build_query(spark, root), searched.select("chunk_id", F.explode("tokens").alias("token")), depth)
    vectors = nearest(read_table(spark, root, "request_embeddings"), passages, depth)
    return text.hybrid_topk(text.document_ranks(words, searched, "chunk_id"), text.document_ranks(vectors, passages, "chunk_id"), searched)
