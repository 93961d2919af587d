"""Cohort building: survey modules to the cleaned feature table and its labels.

The feature table is one lazy plan: every module is shuffled once on the
participant key and the eight left joins share that partitioning, so the
joins add no further exchange. The adult filter is pushed below the joins by
the optimizer. Modules are always merged by key: their files compress so well
that Spark would take them for small tables and hold each whole in memory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import presets as P
from riskframe.functions.columns import (
    null_codes, null_unless_between, safe_ln, safe_ratio, snap_zero,
)


def first_present(df: DataFrame, sources: Sequence[tuple[str, float]], name: str) -> Column:
    """The first candidate column that exists in ``df``, times its scale.

    This picks a column by schema, not by row: it is how the survey ships the
    same measure under a different variable name in other cycles.
    """
    for column, scale in sources:
        if column in df.columns:
            c = F.col(column).cast("double")
            return (c * F.lit(scale) if scale != 1.0 else c).alias(name)
    raise ValueError(f"none of {[c for c, _ in sources]} present for {name}")


def _module(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Key plus the named columns of one module, keyed rows only."""
    return df.filter(F.col(P.KEY).isNotNull()).select(
        F.col(P.KEY).cast("long").alias(P.KEY), *[c.alias(n) for n, c in columns.items()]
    ).hint("merge")


def build_features(modules: Mapping[str, DataFrame],
                   missing_codes: Sequence[float] = P.MISSING_CODES,
                   snap_eps: float = P.SNAP_EPS,
                   min_age: float = P.ADULT_AGE) -> DataFrame:
    """One cleaned feature row per adult participant of the demographics module.

    Order of cleaning: refusal codes in the alcohol and activity answers become
    NULL, then near-zero magnitudes snap to 0 (the files store a true zero as
    5.4e-79), then the skip pattern (never drank -> 0 drinks), then range
    checks that null a value but keep the row.
    """
    m = modules
    demo = _module(m["p_demo"], {
        "age_years": F.col("ridageyr"), "riagendr": F.col("riagendr"),
    }).filter(F.col("age_years") >= min_age)
    bmx = _module(m["p_bmx"], {"bmi": F.col("bmxbmi"), "waist_cm": F.col("bmxwaist")})
    bio = _module(m["p_biopro"], {"alt_u_l": F.col("lbxsatsi"), "ast_u_l": F.col("lbxsassi")})
    cbc = _module(m["p_cbc"], {"lbxpltsi": F.col("lbxpltsi")})
    hdl = _module(m["p_hdl"], {"hdl_mg_dl": first_present(m["p_hdl"], P.HDL_SOURCES, "hdl")})
    tri = _module(m["p_trigly"], {"triglycerides_mg_dl": F.col("lbxtr")})
    glu = _module(m["p_glu"], {"fasting_glucose_mg_dl": F.col("lbxglu")})
    alq = _module(m["p_alq"], {
        c: snap_zero(null_codes(c, missing_codes), snap_eps) for c in ("alq121", "alq130")
    })
    paq = _module(m["p_paq"], {"pad680": snap_zero(null_codes("pad680", missing_codes), snap_eps)})

    joined = demo
    for module in (bmx, bio, cbc, hdl, tri, glu, alq, paq):
        joined = joined.join(module, P.KEY, "left")

    drinks = F.when(F.col("alq121") == 0, F.lit(0.0)).otherwise(F.col("alq130"))
    return joined.select(
        F.col(P.KEY),
        F.col("age_years").cast("double").alias("age_years"),
        F.when(F.col("riagendr").isin(*P.SEX_CODES), F.col("riagendr")).cast("double")
        .alias("sex_code"),
        F.col("bmi").cast("double").alias("bmi"),
        F.col("waist_cm").cast("double").alias("waist_cm"),
        F.col("alt_u_l").cast("double").alias("alt_u_l"),
        F.col("ast_u_l").cast("double").alias("ast_u_l"),
        null_unless_between("lbxpltsi", *P.PLATELETS_RANGE).cast("double")
        .alias("platelets_1000cells_ul"),
        F.col("triglycerides_mg_dl").cast("double").alias("triglycerides_mg_dl"),
        F.col("hdl_mg_dl").cast("double").alias("hdl_mg_dl"),
        F.col("fasting_glucose_mg_dl").cast("double").alias("fasting_glucose_mg_dl"),
        null_unless_between(drinks, *P.DRINKS_RANGE).cast("double").alias("alcohol_drinks_per_day"),
        null_unless_between("pad680", *P.SEDENTARY_RANGE).cast("double")
        .alias("sedentary_min_per_day"),
    )


def usfli_score(valid: Column, terms: Mapping[str, Column],
                coefficients: Mapping[str, float] = P.USFLI_COEFFICIENTS,
                intercept: float = P.USFLI_INTERCEPT, clip: float = P.USFLI_CLIP) -> Column:
    """Clipped logistic index on a 0-100 scale; NULL unless ``valid``.

    The guard matters: ``least``/``greatest`` skip NULL, so an unguarded
    invalid row would clip to -50 and get a score near 0 and label 0.
    """
    y = F.lit(intercept)
    for name, coef in coefficients.items():
        y = y + F.lit(coef) * terms[name]
    y = F.least(F.greatest(y, F.lit(-clip)), F.lit(clip))
    return F.when(valid, F.lit(100.0) * F.exp(y) / (F.lit(1.0) + F.exp(y)))


def usfli_labels(modules: Mapping[str, DataFrame], cutoff: float = P.USFLI_CUTOFF) -> DataFrame:
    """Fatty liver index inputs, score and label for every participant in all four modules.

    No age filter. Invalid rows (missing age, or a non-positive or missing
    waist, GGT, glucose or insulin) keep their inputs with NULL score and label.
    """
    m = modules
    demo = _module(m["p_demo"], {
        "age_years": F.col("ridageyr"),
        "ridreth": first_present(m["p_demo"], P.ETHNICITY_SOURCES, "ridreth"),
    })
    bmx = _module(m["p_bmx"], {"waist_cm": F.col("bmxwaist")})
    bio = _module(m["p_biopro"], {"ggt_u_l": F.col("lbxsgtsi")})
    glu = _module(m["p_glu"], {
        "fasting_glucose_mg_dl": F.col("lbxglu"),
        "fasting_insulin_pmol_l": first_present(m["p_glu"], P.INSULIN_PMOL_SOURCES, "ins"),
    })
    joined = demo.join(bmx, P.KEY, "inner").join(bio, P.KEY, "inner").join(glu, P.KEY, "inner")

    mex = F.col("ridreth").eqNullSafe(P.MEXICAN_AMERICAN_CODE).cast("int")
    blk = F.col("ridreth").eqNullSafe(P.NON_HISPANIC_BLACK_CODE).cast("int")
    valid = (F.col("age_years").isNotNull() & (F.col("waist_cm") > 0) & (F.col("ggt_u_l") > 0)
             & (F.col("fasting_glucose_mg_dl") > 0) & (F.col("fasting_insulin_pmol_l") > 0))
    score = usfli_score(valid, {
        "non_hisp_black": blk.cast("double"),
        "mexican_american": mex.cast("double"),
        "age_years": F.col("age_years"),
        "ln_ggt": safe_ln("ggt_u_l"),
        "waist_cm": F.col("waist_cm"),
        "ln_insulin": safe_ln("fasting_insulin_pmol_l"),
        "ln_glucose": safe_ln("fasting_glucose_mg_dl"),
    })
    out = joined.select(
        P.KEY, F.col("age_years").cast("double").alias("age_years"),
        F.col("ridreth").cast("double").alias("ridreth"),
        mex.alias("mexican_american"), blk.alias("non_hisp_black"),
        F.col("waist_cm").cast("double").alias("waist_cm"),
        F.col("ggt_u_l").cast("double").alias("ggt_u_l"),
        F.col("fasting_glucose_mg_dl").cast("double").alias("fasting_glucose_mg_dl"),
        F.col("fasting_insulin_pmol_l").cast("double").alias("fasting_insulin_pmol_l"),
        score.alias(P.SCORE),
    )
    return out.withColumn(P.LABEL, (F.col(P.SCORE) >= cutoff).cast("int"))


def attach_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Features with the index score and label; adults without a label get NULLs."""
    lab = labels.select(P.KEY, P.SCORE, P.LABEL).hint("merge")
    return features.join(lab, P.KEY, "left").select(*P.LABELLED_COLUMNS)


def labelled_rows(labelled: DataFrame) -> DataFrame:
    """Rows that carry a label, with the label as an integer."""
    return labelled.filter(F.col(P.LABEL).isNotNull()) \
        .withColumn(P.LABEL, F.col(P.LABEL).cast("int"))


def label_summary(labelled: DataFrame) -> DataFrame:
    """Total rows, labelled rows, coverage and positive rate in one row."""
    return labelled.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(P.LABEL).alias("labeled_rows"),
        F.sum(F.col(P.LABEL)).alias("_pos"),
    ).select(
        F.col("total_rows").cast("long"),
        F.col("labeled_rows").cast("long"),
        safe_ratio(F.col("labeled_rows"), F.col("total_rows")).alias("coverage"),
        safe_ratio(F.col("_pos"), F.col("labeled_rows")).alias("positive_rate"),
    )
