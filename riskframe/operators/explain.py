"""Per-row factors and global importance from Shapley contributions.

Rows carry ``features`` (model inputs) and ``contributions`` as arrays in the
variant's input order. Top factors are an array sort inside each row (no
shuffle); global importance adds up sums that each batch of rows sends on.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe import presets as P
from riskframe.operators.trees import CompiledEnsemble, mean_contributions


def names_column(feature_orders: Mapping[str, Sequence[str]], variant: str = "variant") -> Column:
    """The input names of each row's variant as an array literal."""
    out = F.lit(None).cast("array<string>")
    for v, names in feature_orders.items():
        out = F.when(F.col(variant) == v, F.array(*[F.lit(n) for n in names])).otherwise(out)
    return out


def factor_array(names: Column, values: Column, contributions: Column, k: int = P.TOP_K_FACTORS
                 ) -> Column:
    """Top-k inputs by absolute contribution as array<struct<feature, direction, impact, value>>.

    Equal impacts keep input order; a contribution of exactly 0 decreases risk.
    """
    entries = F.transform(
        F.arrays_zip(names.alias("n"), values.alias("v"), contributions.alias("c")),
        lambda e, i: F.struct(
            (-F.abs(e["c"])).alias("neg_impact"), i.alias("pos"),
            e["n"].alias("feature"),
            F.when(e["c"] > 0, F.lit("increases_risk")).otherwise(F.lit("decreases_risk"))
            .alias("direction"),
            F.abs(e["c"]).alias("impact"), e["v"].alias("value")),
    )
    top = F.slice(F.sort_array(entries), 1, k)
    return F.transform(top, lambda e: F.struct(
        e["feature"].alias("feature"), e["direction"].alias("direction"),
        e["impact"].alias("impact"), e["value"].alias("value")))


def explode_contributions(scored: DataFrame, feature_orders: Mapping[str, Sequence[str]],
                          key: str = P.KEY) -> DataFrame:
    """(variant, key, feature, contribution) for every input of every row."""
    return scored.select(
        "variant", key, names_column(feature_orders).alias("_names"), "contributions",
    ).select("variant", key, F.inline(F.arrays_zip(F.col("_names").alias("feature"),
                                                   F.col("contributions").alias("contribution"))))


def shap_importance(vectors: DataFrame, ensembles: Mapping[str, CompiledEnsemble]) -> DataFrame:
    """Mean absolute contribution per (variant, input), ranked; zero importance included."""
    w = Window.partitionBy("variant").orderBy(F.col("mean_abs_shap").desc(), F.col("position"))
    return mean_contributions(vectors, ensembles).select(
        "variant", "feature", "mean_abs_shap", F.row_number().over(w).cast("int").alias("rank"))


def select_top_features(importance: DataFrame, n: int = P.TOP_FEATURES) -> DataFrame:
    """The n most important inputs per variant (all when fewer)."""
    return importance.filter(F.col("rank") <= n).select("variant", "feature", "rank")


def top_factor_rows(scored: DataFrame, feature_orders: Mapping[str, Sequence[str]],
                    key: str = P.KEY, k: int = P.TOP_K_FACTORS) -> DataFrame:
    """(variant, key, rank, feature, direction, impact, value) for the top-k inputs of each row."""
    arr = factor_array(names_column(feature_orders), F.col("features"), F.col("contributions"), k)
    return scored.select("variant", key, F.posexplode(arr).alias("_r", "_f")).select(
        "variant", key, (F.col("_r") + 1).cast("int").alias("rank"),
        F.col("_f.feature").alias("feature"), F.col("_f.direction").alias("direction"),
        F.col("_f.impact").alias("impact"), F.col("_f.value").alias("value"))


def risk_label(probability: Column, low_lt: Column, medium_lt: Column) -> Column:
    """'low' below low_lt, 'medium' below medium_lt, else 'high'; NULL stays NULL."""
    return F.when(probability.isNull(), F.lit(None).cast("string")) \
        .when(probability < low_lt, "low").when(probability < medium_lt, "medium") \
        .otherwise("high")
