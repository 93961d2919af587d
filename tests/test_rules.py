"""Cleaning, index and formatting rules on small hand-built rows."""

import math

from pyspark.sql import functions as F

from riskframe.functions.columns import plain_double, split_lines, strip_ws
from riskframe.operators import cohort


def _modules(spark, demo, bmx=(), bio=(), glu=(), alq=(), paq=(), cbc=(), hdl=(), tri=()):
    def df(rows, schema):
        return spark.createDataFrame(list(rows), schema)
    return {
        "p_demo": df(demo, "seqn long, ridageyr double, riagendr double, ridreth3 double"),
        "p_bmx": df(bmx, "seqn long, bmxbmi double, bmxwaist double"),
        "p_biopro": df(bio, "seqn long, lbxsatsi double, lbxsassi double, lbxsgtsi double"),
        "p_cbc": df(cbc, "seqn long, lbxpltsi double"),
        "p_hdl": df(hdl, "seqn long, lbdhdd double"),
        "p_trigly": df(tri, "seqn long, lbxtr double"),
        "p_glu": df(glu, "seqn long, lbxglu double, lbxin double"),
        "p_alq": df(alq, "seqn long, alq121 double, alq130 double"),
        "p_paq": df(paq, "seqn long, pad680 double"),
    }


def test_index_values(spark):
    # age 50, GGT 30, waist 100, insulin 60 pmol/L (10 uU/mL), glucose 100
    mods = _modules(
        spark,
        demo=[(1, 50.0, 1.0, 3.0), (2, 50.0, 1.0, 1.0), (3, 50.0, 1.0, 4.0), (4, 50.0, 1.0, 3.0),
              (5, None, 1.0, None)],
        bmx=[(i, 25.0, 100.0) for i in range(1, 6)],
        bio=[(i, 20.0, 20.0, 30.0) for i in range(1, 6)],
        glu=[(1, 100.0, 10.0), (2, 100.0, 10.0), (3, 100.0, 10.0), (4, 100.0, 0.0), (5, 100.0, 10.0)],
    )
    rows = {r.seqn: r for r in cohort.usfli_labels(mods).collect()}
    assert math.isclose(rows[1].usfli_score, 24.7779, abs_tol=1e-4) and rows[1].masld_usfli_label == 0
    assert math.isclose(rows[2].usfli_score, 31.7629, abs_tol=1e-4) and rows[2].masld_usfli_label == 1
    assert math.isclose(rows[3].usfli_score, 12.8108, abs_tol=1e-4)
    # insulin 0 and a missing age are invalid: NULL, never 0
    assert rows[4].usfli_score is None and rows[4].masld_usfli_label is None
    assert rows[5].usfli_score is None and rows[5].masld_usfli_label is None
    assert rows[5].non_hisp_black == 0 and rows[5].mexican_american == 0


def test_cleaning_order(spark):
    tiny = 5.397605e-79  # how the survey files store a true zero
    mods = _modules(
        spark,
        demo=[(1, 30.0, 1.0, 1.0), (2, 40.0, 3.0, 1.0), (3, 17.0, 2.0, 1.0), (4, 60.0, 2.0, 1.0),
              (5, 61.0, 2.0, 1.0)],
        alq=[(1, tiny, None), (2, 3.0, 7.0), (4, 99.0, 4.0), (5, 2.0, 16.0)],
        paq=[(1, tiny), (2, 9999.0), (4, 1440.0), (5, 1441.0)],
        cbc=[(1, 49.0), (2, 50.0), (4, 1000.0), (5, 1001.0)],
    )
    rows = {r.seqn: r for r in cohort.build_features(mods).collect()}
    assert set(rows) == {1, 2, 4, 5}  # the 17-year-old is not an adult
    assert rows[1].alcohol_drinks_per_day == 0.0 and rows[1].sedentary_min_per_day == 0.0
    assert rows[2].alcohol_drinks_per_day is None  # a true 7 drinks is a refusal code
    assert rows[2].sedentary_min_per_day is None and rows[2].sex_code is None
    assert rows[4].alcohol_drinks_per_day == 4.0 and rows[4].sedentary_min_per_day == 1440.0
    assert rows[5].alcohol_drinks_per_day is None and rows[5].sedentary_min_per_day is None
    assert rows[1].platelets_1000cells_ul is None and rows[2].platelets_1000cells_ul == 50.0
    assert rows[4].platelets_1000cells_ul == 1000.0 and rows[5].platelets_1000cells_ul is None


def test_plain_double_is_shortest_without_exponent(spark):
    values = [27.8, 90.0, 90.17, 1e7, 12345678.9, 1e-5, 0.00012, -2.5e-7, 35.5 * 2.54, 0.1 + 0.2,
              1.3 * 38.67, 5.0, 1e21]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.s for r in df.select(plain_double("x").alias("s")).collect()]
    for v, s in zip(values, got):
        assert float(s) == v and "E" not in s and "e" not in s and "." in s
    assert got[:5] == ["27.8", "90.0", "90.17", "10000000.0", "12345678.9"]
    assert got[5] == "0.00001"


def test_split_lines_and_strip(spark):
    text = "a\r\nb\rc\x0bd\x1ce f\n"
    df = spark.createDataFrame([(text,), ("",), ("\tx  ",)], "t string")
    rows = df.select(split_lines("t").alias("l"), strip_ws("t").alias("s")).collect()
    assert rows[0].l == text.splitlines()
    assert rows[1].l == []
    assert rows[2].s == "\tx  ".strip()
