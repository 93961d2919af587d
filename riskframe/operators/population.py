"""Population reports: care pathway, weighted prevalence, drift of clinics, calibration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe import presets as P
from riskframe.operators.ranking import prefix_sums


def by_sex(male: float, female: float) -> Column:
    """A limit that depends on sex; NULL, and so never met, where sex is unknown."""
    return F.when(F.col("sex_code") == 1, F.lit(male)).when(F.col("sex_code") == 2, F.lit(female))


def met(condition: Column) -> Column:
    """The condition, false where a measurement is missing."""
    return F.coalesce(condition, F.lit(False))


def fibrosis_pathway(labelled: DataFrame) -> DataFrame:
    """Diagnosis group and FIB-4 fibrosis risk of every adult.

    The group follows the order of the decision tree: steatosis, cardiometabolic
    criteria, then alcohol in grams a day.
    """
    criteria = [
        met(F.col("bmi") >= 25) | met(F.col("waist_cm") > by_sex(94, 80)),
        met(F.col("fasting_glucose_mg_dl") >= 100),
        met(F.col("triglycerides_mg_dl") >= 150),
        met(F.col("hdl_mg_dl") <= by_sex(40, 50)),
    ]
    alcohol = F.col("alcohol_drinks_per_day") * P.GRAMS_PER_DRINK
    pathway = F.when(F.col(P.LABEL).isNull(), F.lit(None)).when(F.col(P.LABEL) == 0, "no_steatosis") \
        .when(F.col("n_criteria") == 0, "possible_masld").when(met(alcohol > by_sex(60, 50)), "ald") \
        .when(met(alcohol >= by_sex(30, 20)), "met_ald").otherwise("masld")
    fib4 = F.when(F.col("alt_u_l") > 0, F.col("age_years") * F.col("ast_u_l")
                  / (F.col("platelets_1000cells_ul") * F.sqrt("alt_u_l")))
    low, high = P.FIB4_LIMITS
    return labelled.withColumns({
        "alt_elevated": met(F.col("alt_u_l") > by_sex(33, 25)),
        "n_criteria": sum((c.cast("int") for c in criteria[1:]), criteria[0].cast("int")), "fib4": fib4,
    }).select(P.KEY, "alt_elevated", "n_criteria", pathway.alias("pathway"), "fib4",
              F.when(F.col("fib4") < low, "low").when(F.col("fib4") > high, "high")
              .when(F.col("fib4").isNotNull(), "indeterminate").alias("fibrosis_risk"))


def weighted_prevalence(labelled: DataFrame, weights: DataFrame) -> DataFrame:
    """Share and mean score of the population by sex, age group and ethnicity, with all subtotals.

    ``weights`` has the participant key, ``weight`` and ``ridreth3``. Each labelled
    adult stands for ``weight`` people. A column that a row sums over reads ``all``.
    """
    people = labelled.join(weights.hint("merge"), P.KEY).select(
        F.when(F.col("sex_code") == 1, "male").when(F.col("sex_code") == 2, "female").otherwise("unknown").alias("sex"),
        F.when(F.col("age_years") < 40, "18-39").when(F.col("age_years") < 60, "40-59").otherwise("60+").alias("age_group"),
        F.coalesce(F.col("ridreth3").cast("long").cast("string"), F.lit("unknown")).alias("ethnicity"),
        F.coalesce("weight", F.lit(0.0)).alias("w"), P.LABEL, P.SCORE)
    groups = ["sex", "age_group", "ethnicity"]
    sums = people.cube(*groups).agg(
        F.count("*").alias("n_participants"), F.sum("w").alias("population"),
        F.sum(F.col("w") * F.col(P.LABEL)).alias("_cases"), F.sum(F.col("w") * F.col(P.SCORE)).alias("_score"))
    return sums.select(
        *[F.coalesce(g, F.lit("all")).alias(g) for g in groups], "n_participants", "population",
        F.try_divide("_cases", "population").alias("prevalence"), F.try_divide("_score", "population").alias("mean_score")) \
        .where("n_participants > 0")


def long_values(rows: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """How often each group has each value of each feature, as (keys, feature, value, n)."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    return rows.select(*keys, F.inline(pairs)).groupBy(*keys, "feature", "value").agg(F.count("*").alias("n"))


def clinic_drift(requests: DataFrame, cohort: DataFrame, features: Sequence[str] = P.ENHANCED_FEATURES) -> DataFrame:
    """How far each clinic's patients are from the cohort, feature by feature.

    ``ks_distance`` is the largest gap between the two cumulative distributions.
    Between two values of a clinic its own distribution is flat, so the gap
    is largest at one of its values or just before it. Rows are counted for each distinct
    value first, so a busy clinic weighs no more than its distinct values.
    """
    seen = long_values(requests, ["client_id"], features)
    known = long_values(cohort, [], features)
    filled = F.col("value").isNotNull()
    side = known.groupBy("feature").agg(F.sum("n").alias("_rows"), F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("_known"))

    points = known.where(filled).unionByName(seen.where(filled).select("feature", "value", F.lit(0).cast("long").alias("n")))
    below = prefix_sums(points.groupBy("feature", "value").agg(F.sum("n").alias("n")), ["feature"], ["value"], ["n"]) \
        .select("feature", "value", "before_n", F.col("n").alias("_at"))

    own = Window.partitionBy("client_id", "feature")
    count = F.when(filled, F.col("n")).otherwise(0)
    shares = seen.join(below, ["feature", "value"], "left").withColumn("_own", F.sum(count).over(own)) \
        .withColumn("_to", F.sum(count).over(own.orderBy("value").rowsBetween(Window.unboundedPreceding, 0))) \
        .join(F.broadcast(side), "feature")  # one row for each feature
    at = F.abs(F.try_divide("_to", "_own") - F.try_divide(F.col("before_n") + F.col("_at"), F.col("_known")))
    before = F.abs(F.try_divide(F.col("_to") - F.col("n"), F.col("_own")) - F.try_divide("before_n", "_known"))
    return shares.groupBy("client_id", "feature").agg(
        F.sum("n").alias("n_requests"), (F.sum(F.when(filled, 0).otherwise(F.col("n"))) / F.sum("n")).alias("missing_share"),
        F.first(1 - F.col("_known") / F.col("_rows")).alias("cohort_missing_share"),
        F.max(F.when(filled, F.greatest(at, before))).alias("ks_distance"))


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel:
    """The never-decreasing map from ``probability`` to the observed share of ``y`` with the least squared error.

    Rows of equal probability are counted together first.
    """
    points = scored.groupBy("probability").agg(F.avg("y").alias("share"), F.count("*").cast("double").alias("n"))
    return IsotonicRegression(featuresCol="probability", labelCol="share", weightCol="n", predictionCol="calibrated").fit(points)
