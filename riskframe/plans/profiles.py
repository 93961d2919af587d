"""Profile reports of the labelled table and key checks of the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe import presets as P
from riskframe.operators import profile
from riskframe.plans.cohort import labelled_table
from riskframe.sources.tables import read_modules, read_table


def missingness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Percentage missing per column of the labelled table, highest first."""
    return profile.missingness_profile(labelled_table(spark, root))


def feature_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Minimum and maximum of each model feature, per feature set."""
    return profile.feature_ranges(labelled_table(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by more than one row in the survey modules and the request log."""
    mods = read_modules(spark, root, P.FEATURE_MODULES)
    tables = {name: (df, P.KEY) for name, df in mods.items()}
    tables["request_log"] = (read_table(spark, root, "request_log"), "log_id")
    return profile.duplicate_keys(tables)


def data_overview(spark: SparkSession, root: str) -> DataFrame:
    """Counts, positive rate, missingness and feature ranges as one long report."""
    return profile.data_overview(labelled_table(spark, root))
