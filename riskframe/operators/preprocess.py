"""Median imputation with missing-value flags, and standardisation.

Fitting takes a few aggregations over the training rows; the fitted state is a
small frozen object (medians, flags, input order) that applies as plain
column expressions -- no UDF, no join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import presets as P
from riskframe.operators.ranking import medians


@dataclass(frozen=True)
class Imputer:
    """Fitted imputation: base features, their medians, flagged features, input order."""

    variant: str
    base_features: tuple[str, ...]
    medians: tuple[tuple[str, float], ...]
    indicator_features: tuple[str, ...]

    @property
    def feature_order(self) -> tuple[str, ...]:
        return self.base_features + self.indicator_features

    def median(self, feature: str) -> float:
        for f, v in self.medians:
            if f == feature:
                return v
        raise KeyError(f"no median for base feature {feature} in {self.variant}")

    def input_map(self) -> dict[str, Column]:
        """Model input name -> expression, in feature order."""
        cols = {f: F.coalesce(F.col(f).cast("double"), F.lit(self.median(f)))
                for f in self.base_features}
        for ind in self.indicator_features:
            cols[ind] = F.col(ind[: -len("_missing")]).isNull().cast("double")
        return cols

    def input_columns(self, names=None) -> list[Column]:
        """Model inputs (all, or the named ones in the given order) as named double columns."""
        m = self.input_map()
        return [m[n].alias(n) for n in (names or m)]

    def vector(self, names=None) -> Column:
        """Model inputs (all, or the named ones) as one array<double>."""
        return F.array(*self.input_columns(names))


def imputer_from_bundle(row) -> Imputer:
    """The imputation of a packaged bundle row; every base feature needs a median."""
    medians = {m["feature"]: m["value"] for m in row["medians"]}
    missing = [f for f in row["base_features"] if f not in medians]
    if missing:
        raise ValueError(f"bundle {row['variant']} has no median for {missing}")
    return Imputer(
        variant=row["variant"], base_features=tuple(row["base_features"]),
        medians=tuple((f, float(medians[f])) for f in row["base_features"]),
        indicator_features=tuple(row["indicator_features"]),
    )


def fit_imputer(train: DataFrame, variant: str, features: Sequence[str],
                exact: bool = True, accuracy: int = 10000) -> Imputer:
    """Learn medians and which features get a missing flag from training rows only.

    ``exact`` takes the mean of the two middle values for an even count; otherwise
    ``percentile_approx`` gives a value with rank error about 1/accuracy, in one pass.
    """
    aggs = [F.count_if(F.col(f).isNull()).alias(f"n_{f}") for f in features]
    if not exact:
        aggs += [F.percentile_approx(F.col(f), 0.5, accuracy).cast("double").alias(f"m_{f}") for f in features]
    row = train.agg(*aggs).collect()[0]
    middle = medians(train, features) if exact else {f: row[f"m_{f}"] for f in features}
    empty = [f for f in features if middle[f] is None]
    if empty:
        raise ValueError(f"no training values at all for {empty}; cannot impute")
    return Imputer(
        variant=variant, base_features=tuple(features),
        medians=tuple((f, float(middle[f])) for f in features),
        indicator_features=tuple(f"{f}_missing" for f in features if row[f"n_{f}"] > 0),
    )


def imputer_rows(imp: Imputer) -> list[tuple]:
    """(variant, feature, position, median) rows of a fitted imputer."""
    out = [(imp.variant, f, i, v) for i, (f, v) in enumerate(imp.medians)]
    base = len(imp.base_features)
    out += [(imp.variant, f, base + i, None) for i, f in enumerate(imp.indicator_features)]
    return out


IMPUTER_SCHEMA = "variant string, feature string, position int, median double"


def impute_apply(features: DataFrame, imputers: Sequence[Imputer], key: str = P.KEY,
                 keep: Sequence[str] = ()) -> DataFrame:
    """(variant, key, kept columns..., features array) for every row and every imputer.

    One narrow pass: each input row yields one row per imputer, so the input
    plan runs once and rows never meet the models in a join.
    """
    per_model = F.array(*[F.struct(F.lit(imp.variant).alias("variant"),
                                   imp.vector().alias("features")) for imp in imputers])
    return features.select(key, *keep, F.inline(per_model)) \
        .select("variant", key, *keep, "features")


@dataclass(frozen=True)
class Scaler:
    variant: str
    stats: tuple[tuple[str, float, float], ...]  # (feature, mean, scale)

    def columns(self) -> list[Column]:
        return [((F.col(f) - F.lit(m)) / F.lit(s)).alias(f) for f, m, s in self.stats]


def fit_scaler(imputed: DataFrame, variant: str, features: Sequence[str]) -> Scaler:
    """Training mean and population standard deviation per input (scale 1 for a constant input)."""
    row = imputed.agg(*[F.struct(F.avg(f).alias("m"), F.stddev_pop(f).alias("s")).alias(f)
                        for f in features]).collect()[0]
    stats = []
    for f in features:
        m, s = row[f]["m"], row[f]["s"]
        stats.append((f, float(m), float(s) if s else 1.0))
    return Scaler(variant, tuple(stats))
