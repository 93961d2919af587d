"""Stored ids of a stream, and feeds that deliver copies late."""

import numpy as np

from riskframe.plans.models import load_packaged
from riskframe.streaming.seen import SeenIds, make_filter, may_hold


def test_filters_never_miss_and_rarely_err():
    rng = np.random.default_rng(3)
    known, others = rng.integers(-2 ** 63, 2 ** 63 - 1, (2, 5000))
    bits = make_filter(known)
    assert may_hold(bits, known).all() and may_hold(bits, others).mean() < 0.02
    assert may_hold(make_filter(known[:1]), known[:1]).all()


def test_buckets_without_copies_stay_unread(spark, scratch):
    ids = lambda *values: spark.createDataFrame([(v,) for v in values], "log_id long")
    seen = SeenIds(spark, scratch)
    assert seen.unseen(ids(1, 2), 0).count() == 2
    for batch in range(4):
        seen.add(ids(*range(100 * batch, 100 * batch + 100)), batch)
    found = seen.buckets_to_read(ids(205), 4)
    assert 1 <= len(found) <= 2 and 2 in {batch for batch, _ in found}  # of 64 buckets
    assert sorted(r.log_id for r in seen.unseen(ids(5, 205, 399, 400, 401), 4).collect()) == [400, 401]
    # a batch that runs again does not meet its own ids
    assert seen.unseen(ids(205), 2).count() == 1
