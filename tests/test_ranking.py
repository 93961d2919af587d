"""Medians picked from ranked values."""

import random
import statistics

import pytest

from riskframe.operators.preprocess import fit_imputer, imputer_rows
from riskframe.operators.ranking import medians


def test_known_medians_and_flags(spark):
    rows = [(1.0, 5.0, 9.0), (2.0, None, 9.0), (4.0, 7.0, 9.0), (100.0, 6.0, None)]
    train = spark.createDataFrame(rows, "odd_name double, b double, c double")
    imputer = fit_imputer(train, "v", ["odd_name", "b", "c"])
    assert imputer_rows(imputer) == [("v", "odd_name", 0, 3.0), ("v", "b", 1, 6.0), ("v", "c", 2, 9.0),
                                     ("v", "b_missing", 3, None), ("v", "c_missing", 4, None)]
    with pytest.raises(ValueError):
        fit_imputer(train.limit(0), "v", ["b"])


@pytest.mark.parametrize("count", [1, 2, 999, 1000])
@pytest.mark.parametrize("per_range", [4, 1_000_000])
def test_medians_of_any_count(spark, count, per_range):
    rng = random.Random(count)
    rows = [(rng.gauss(0, 1), float(rng.randrange(4)), None if i % 3 == 0 else rng.random()) for i in range(count)]
    got = medians(spark.createDataFrame(rows, "a double, b double, c double").repartition(5), ["a", "b", "c"], per_range)
    for i, name in enumerate("abc"):
        known = [r[i] for r in rows if r[i] is not None]
        assert got[name] == (pytest.approx(statistics.median(known), abs=1e-15) if known else None)
