"""Population reports on small rows with known results."""

import pytest

from riskframe import presets as P
from riskframe.operators import population


def labelled(spark, rows):
    """Labelled adults from dictionaries; columns that a row leaves out are missing."""
    types = {P.KEY: "long", P.LABEL: "int"}
    names = list(P.LABELLED_COLUMNS)
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows],
                                 ", ".join(f"{c} {types.get(c, 'double')}" for c in names))


def test_pathway_follows_the_tree(spark):
    man = {"sex_code": 1.0, "bmi": 25.0, P.LABEL: 1}
    rows = [
        man, man | {P.LABEL: None}, man | {P.LABEL: 0}, man | {"bmi": 24.0, "waist_cm": 94.0},
        man | {"alcohol_drinks_per_day": 5.0}, man | {"alcohol_drinks_per_day": 3.0},
        man | {"sex_code": None, "alcohol_drinks_per_day": 9.0},
        man | {"age_years": 50.0, "ast_u_l": 36.0, "alt_u_l": 36.0, "platelets_1000cells_ul": 100.0},
        man | {"age_years": 50.0, "ast_u_l": 36.0, "alt_u_l": 0.0, "platelets_1000cells_ul": 100.0}]
    got = {r.seqn: r for r in population.fibrosis_pathway(labelled(spark, [r | {P.KEY: i} for i, r in enumerate(rows)])).collect()}
    assert [got[i].pathway for i in range(7)] == ["masld", None, "no_steatosis", "possible_masld", "ald", "met_ald", "masld"]
    assert (got[7].fib4, got[7].fibrosis_risk, got[7].alt_elevated) == (3.0, "high", True)
    assert (got[8].fib4, got[8].fibrosis_risk, got[8].alt_elevated) == (None, None, False)


def test_prevalence_weighs_people_and_sums_up(spark):
    rows = [{P.KEY: i, "sex_code": s, "age_years": a, P.LABEL: y, P.SCORE: 10.0 * i}
            for i, (s, a, y) in enumerate([(1.0, 39.0, 1), (1.0, 40.0, 0), (None, 60.0, 1)])]
    weights = spark.createDataFrame([(0, 3.0, 3.0), (1, 1.0, 3.0), (2, 0.0, 6.0)], f"{P.KEY} long, weight double, ridreth3 double")
    got = {(r.sex, r.age_group, r.ethnicity): r for r in population.weighted_prevalence(labelled(spark, rows), weights).collect()}
    total = got["all", "all", "all"]
    assert (total.n_participants, total.population, total.prevalence, total.mean_score) == (3, 4.0, 0.75, 2.5)
    assert got["male", "18-39", "3"].prevalence == 1 and got["unknown", "60+", "6"].prevalence is None


def test_drift_equals_brute_force(spark):
    clinics = {"a": [1.0, 2.0, 2.0, None], None: [5.0, 0.5, 3.0], "empty": [None]}
    cohort = [2.0, 2.0, 3.0, 4.0, None]
    requests = spark.createDataFrame([(c, v) for c, vs in clinics.items() for v in vs], "client_id string, bmi double")
    got = {r.client_id: r for r in population.clinic_drift(
        requests, spark.createDataFrame([(v,) for v in cohort], "bmi double"), ["bmi"]).collect()}
    share = lambda values, x: sum(v <= x for v in values) / len(values)
    known = [v for v in cohort if v is not None]
    for clinic, values in clinics.items():
        own = [v for v in values if v is not None]
        want = max(abs(share(own, x) - share(known, x)) for x in own + known) if own else None
        assert got[clinic].ks_distance == (pytest.approx(want) if own else None)
        assert got[clinic].missing_share == values.count(None) / len(values)
        assert got[clinic].cohort_missing_share == pytest.approx(0.2)


def test_calibration_never_decreases(spark):
    rows = spark.createDataFrame([(0.1, 0), (0.2, 1), (0.3, 0), (0.3, 0), (0.8, 1)], "probability double, y int")
    got = {r.probability: r.calibrated for r in population.fit_calibration(rows).transform(rows).collect()}
    assert got == {0.1: 0, 0.2: pytest.approx(1 / 3), 0.3: pytest.approx(1 / 3), 0.8: 1}
