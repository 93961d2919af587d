"""Inputs that once gave wrong results."""

from pyspark.sql import functions as F

from riskframe.functions.columns import split_lines
from riskframe.operators import profile
from riskframe.sources import requests as rq
from riskframe.sources.tables import text_to_numbers


def test_text_after_a_body_and_repeated_keys(spark):
    # made-up bodies, some damaged on purpose
    bodies = {'{"request_id":"a"}': True, ' {"request_id":"a"} \n': True, '{"request_id":"a"} trailing': False,
              '{"request_id":"a"}{"b":1}': False, '{"request_id":"a"}}': False, '{"request_id":"a"},{"b":1}': False,
              '{"b":1,"b":2,"request_id":"a"}': True, "[1]": False, "": False, "{": False}
    log = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "log_id long, body string") \
        .withColumns({"received_at": F.current_timestamp(), "client_id": F.lit("c"), "route": F.lit("/v1/risk")})
    got = {r.log_id: (r.parse_ok, r.request_id) for r in rq.parse_requests(log).collect()}
    assert got == {i: (ok, "a" if ok else None) for i, ok in enumerate(bodies.values())}


def test_a_last_blank_line_counts(spark):
    rows = spark.createDataFrame([("# S\n\n",), ("a\r\n",), ("",)], "t string").select(split_lines("t")).collect()
    assert [r[0] for r in rows] == [["# S", ""], ["a"], []]


def test_text_that_is_no_number_is_missing(spark):
    rows = text_to_numbers(spark.createDataFrame([("1.5",), ("n/a",), (None,)], "x string")).collect()
    assert [r.x for r in rows] == [1.5, None, None]


def test_hash_covers_every_row(spark):
    rows = [(i, i / 7, i % 2) for i in range(6000)]
    one = spark.createDataFrame(rows, "seqn long, bmi double, label int")
    two = spark.createDataFrame(rows[::-1], one.schema)
    other = spark.createDataFrame(rows[:-1] + [(5999, 0.5, 1)], one.schema)
    first, second, third = (profile.training_data_hash(x, ["seqn", "bmi"], "label").first() for x in (one, two, other))
    assert first == second and first.rows_hashed == 6000 and first.fingerprint != third.fingerprint
    none = profile.training_data_hash(one.limit(0), ["seqn", "bmi"], "label").first()
    assert tuple(none) == ("000000000000", 0)
