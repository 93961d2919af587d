"""URL filters: many pattern rules, few of them tried on any one URL.

Each rule is indexed under its rarest literal token, by how many distinct URLs
hold the token. A URL's own tokens fetch the rules filed under them, and only
those rules run their regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.words import lower_ascii, read_table

#: (rule, verdict): a host with all its subdomains, and a path prefix.
HOST_RULES = [
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
    ("net/es/", "block"), ("net/fr/", "block"),
]
#: (pattern, verdict): text found anywhere in host and path; ``*`` stands for any run.
PATTERNS = [
    ("/cart/", "block"), ("/checkout/", "block"), ("/login/", "block"), ("/wp-admin/", "block"),
    ("/cgi-bin/", "block"), (".ads.", "block"), (".tracker.", "block"), (".casino.", "block"),
    ("/tag/*/page/", "block"), ("/search/*/sort/", "block"), ("/docs/*/login/", "allow"),
]
TOKEN = "[A-Za-z0-9]+"
#: A token with a literal delimiter on both sides, so a matching URL holds it whole.
WHOLE_TOKEN = "(?<=[^A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def compile_rules(spark: SparkSession, host_rules: list[tuple[str, str]],
                  patterns: list[tuple[str, str]]) -> DataFrame:
    """One row per rule with its regular expression and candidate tokens.

    URLs are matched as ``.`` + host + path, so a host rule is the text
    ``.`` + rule that starts before the first slash.
    """
    rows = [("host", r, v, "." + r) for r, v in host_rules] + [("pattern", r, v, r) for r, v in patterns]
    names = ("kind", "rule", "action", "body")
    rules = spark.range(1).select(F.inline(F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row)]) for row in rows])))
    escaped = F.regexp_replace("body", r"([^A-Za-z0-9*])", r"\\$1")
    found = F.regexp_replace(escaped, r"\*+", ".*")
    return rules.select(
        "kind", "rule", "action",
        F.concat(F.when(F.col("kind") == "host", "(?s)^[^/]*").otherwise("(?s)"), found).alias("regex"),
        F.regexp_extract_all("body", F.lit(WHOLE_TOKEN), 0).alias("tokens"))


def index_rules(rules: DataFrame, targets: DataFrame) -> DataFrame:
    """File each rule under its rarest token in ``targets``; under '' if it has none."""
    wanted = rules.select("kind", "rule", F.explode("tokens").alias("token"))
    held = targets.select(F.explode("tokens").alias("token")) \
        .join(wanted.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    rarest = wanted.join(held, "token", "left").groupBy("kind", "rule") \
        .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token"))
    return rules.drop("tokens").join(rarest, ["kind", "rule"], "left") \
        .withColumn("token", F.coalesce("token", F.lit("")))


def judge_urls(pages: DataFrame, host_rules: list[tuple[str, str]] = HOST_RULES,
               patterns: list[tuple[str, str]] = PATTERNS, url: str = "url") -> DataFrame:
    """Add host, path, rule, pattern and verdict to every row of ``pages``.

    The longest matching host rule decides; without one, the longest matching
    pattern; without either, the URL is allowed. A null URL, or one without
    ``://``, has empty host and path and is allowed. Repeated rows and URLs are
    judged alike; existing columns of the five names are replaced.
    """
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "pattern", "verdict")]
    split = pages.select(*[F.col(f"`{c}`") for c in own], host_of(F.col(url)).alias("host"),
                         path_of(F.col(url)).alias("path"))
    text = F.concat(F.lit("."), "host", "path")
    targets = split.select("host", "path").distinct().select(
        "host", "path", text.alias("target"),
        F.array_distinct(F.regexp_extract_all(text, F.lit(TOKEN), 0)).alias("tokens"))
    rules = index_rules(compile_rules(pages.sparkSession, host_rules, patterns), targets)
    best = F.struct(F.length("rule"), "rule", "action")
    fits = targets.select("host", "path", "target",
                          F.explode(F.array_append("tokens", F.lit(""))).alias("token")) \
        .join(rules, "token").where(F.regexp_like("target", F.col("regex"))) \
        .groupBy("host", "path").agg(
            F.max(F.when(F.col("kind") == "host", best)).alias("_host"),
            F.max(F.when(F.col("kind") == "pattern", best)).alias("_pattern"))
    return split.join(fits, ["host", "path"], "left").select(
        *[F.col(f"`{c}`") for c in own], "host", "path", F.col("_host.rule").alias("rule"),
        F.col("_pattern.rule").alias("pattern"),
        F.coalesce("_host.action", "_pattern.action", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep each crawled page, judged by its URL alone."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages).drop("url")
