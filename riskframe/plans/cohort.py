"""Cohort jobs: feature table, label table, labelled table and their reports.

Each job takes a session and the folder holding the survey modules. Jobs that
produce a table write it (Parquet plus headed CSV) to ``out_dir`` -- by default
a new folder under the shared checkpoint folder -- and return the table read
back, which also cuts the lineage for the jobs that build on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe import presets as P
from riskframe.operators import cohort
from riskframe.session import run_dir
from riskframe.sources.tables import read_modules, write_table


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Lazy cleaned feature table of adults (no write)."""
    return cohort.build_features(read_modules(spark, root, P.FEATURE_MODULES))


def label_table(spark: SparkSession, root: str) -> DataFrame:
    """Lazy fatty liver index table (no write)."""
    return cohort.usfli_labels(read_modules(spark, root, P.LABEL_MODULES))


def labelled_table(spark: SparkSession, root: str) -> DataFrame:
    """Lazy labelled modelling table: every adult, with score and label or NULLs."""
    mods = read_modules(spark, root, P.FEATURE_MODULES)
    return cohort.attach_labels(cohort.build_features(mods), cohort.usfli_labels(mods))


def labelled_adults(spark: SparkSession, root: str) -> DataFrame:
    """Adults that carry a label."""
    return cohort.labelled_rows(labelled_table(spark, root))


def _written(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    out = out_dir or run_dir(spark, name)
    path = write_table(df, out, name)
    return spark.read.parquet(path)


def build_features(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Join and clean the nine survey modules into the adult feature table, written out."""
    return _written(spark, feature_table(spark, root), "features", out_dir)


def usfli_labels(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Derive the fatty liver index score and label per participant, written out."""
    return _written(spark, label_table(spark, root), "usfli_labels", out_dir)


def build_labels(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Attach score and label to the feature table, written out with a report of its counts."""
    out = out_dir or run_dir(spark, "features_labeled")
    stored = _written(spark, labelled_table(spark, root), "features_labeled", out)
    cohort.label_summary(stored).write.json(f"{out}/label_summary.json")
    return stored


def label_summary(spark: SparkSession, root: str) -> DataFrame:
    """How many adults exist, how many carry a label, and the share of positives."""
    return cohort.label_summary(labelled_table(spark, root))
