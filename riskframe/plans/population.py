"""Population jobs over the labelled cohort, the packaged models and the request log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import presets as P
from riskframe.operators import population, scoring
from riskframe.plans.cohort import labelled_adults, labelled_table
from riskframe.plans.models import scored_labelled
from riskframe.plans.requests import prepared_requests
from riskframe.session import materialize, run_dir
from riskframe.sources.tables import read_modules


def fibrosis_pathway(spark: SparkSession, root: str) -> DataFrame:
    """Place every adult on the decision tree for steatotic liver disease, with FIB-4 fibrosis risk."""
    return population.fibrosis_pathway(labelled_table(spark, root))


def weighted_prevalence(spark: SparkSession, root: str) -> DataFrame:
    """Prevalence of fatty liver in the population that the survey stands for, with all subtotals."""
    modules = read_modules(spark, root, ("p_demo", "p_glu"))
    weights = modules["p_glu"].select(P.KEY, F.col("wtsaf2yr").alias("weight")).join(
        modules["p_demo"].select(P.KEY, "ridreth3").hint("merge"), P.KEY)
    return population.weighted_prevalence(labelled_adults(spark, root), weights)


def clinic_drift(spark: SparkSession, root: str) -> DataFrame:
    """Which clinics send patients unlike the cohort that the models were trained on."""
    requests = prepared_requests(spark, root).where("valid").withColumns(scoring.feature_columns()) \
        .select("client_id", *P.ENHANCED_FEATURES)
    return population.clinic_drift(materialize(requests, "request-features"),
                                   materialize(labelled_adults(spark, root), "labelled-adults"))


def recalibrate_models(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Correct each packaged model's probabilities to the risk observed in labelled adults.

    Each variant's calibration map is saved under ``out_dir`` (a new shared folder by
    default) as a fitted model that can be loaded to correct new scores.
    """
    scored = materialize(scored_labelled(spark, root).select(
        "variant", P.KEY, F.round("p", 9).alias("probability"), "y"), "calibration-scores")
    out, parts = out_dir or run_dir(spark, "calibration"), []
    for variant in sorted(r["variant"] for r in scored.select("variant").distinct().collect()):
        rows = scored.where(F.col("variant") == variant)
        model = population.fit_calibration(rows)
        model.save(f"{out}/{variant}")
        parts.append(model.transform(rows).select("variant", P.KEY, "probability", "calibrated"))
    return reduce(DataFrame.unionByName, parts) if parts else scored.select(
        "variant", P.KEY, "probability", F.col("probability").alias("calibrated"))
