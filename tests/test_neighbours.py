import numpy as np
import pytest

from riskframe.operators.neighbours import Clusters, _choose, angles, fit_centres, nearest


@pytest.mark.parametrize("block", [7, 1000])
def test_nearest_equal_brute_force(spark, block):
    rng = np.random.default_rng(5)
    items = {f"c{i:02}": rng.integers(-3, 4, 4).astype(float) for i in range(40)}
    items["c90"], items["c91"] = items["c07"], items["c07"] * 2  # ties
    items["c92"], items["c93"] = None, np.zeros(4)
    queries = {i: rng.integers(-3, 4, 4).astype(float) for i in range(20)} | {20: items["c07"], 21: None, 22: np.zeros(4)}

    def table(rows, kind):
        return spark.createDataFrame([(k, None if v is None else v.tolist()) for k, v in rows.items()],
                                     f"{kind}, embedding array<float>")

    found = nearest(table(queries, "log_id long"), table(items, "chunk_id string"), 4, block=block).collect()
    expected = []
    for q, a in queries.items():
        if a is not None and a.any():
            scores = [(-round(float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), 9), c)
                      for c, b in items.items() if b is not None and b.any()]
            expected += [(q, rank, c) for rank, (_, c) in enumerate(sorted(scores)[:4], 1)]
    assert sorted((r["log_id"], r["rank"], r["chunk_id"]) for r in found) == expected


def test_nothing_to_compare(spark):
    none = spark.createDataFrame([], "log_id long, embedding array<float>")
    items = spark.createDataFrame([("a", [1.0])], "chunk_id string, embedding array<float>")
    assert nearest(none, items, 4).collect() == []


def gathered(rng, spots, each):
    """Directions in tight groups around a few others."""
    middles = rng.normal(size=(spots, 16))
    return np.repeat(middles, each, axis=0) + 0.15 * rng.normal(size=(spots * each, 16))


def test_far_clusters_are_skipped(spark):
    rng = np.random.default_rng(2)
    items = gathered(rng, 30, 40)
    queries = items[::50] + 0.05
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    a, b = unit(queries), unit(items)
    rows = lambda x, name: [(name(i), v.tolist()) for i, v in enumerate(x)]
    found = nearest(spark.createDataFrame(rows(queries, int), "log_id long, embedding array<double>"),
                    spark.createDataFrame(rows(items, "c{:04}".format), "chunk_id string, embedding array<double>"), 4, clusters=30, block=25)
    best = np.argsort(-np.round(a @ b.T, 12), axis=1, kind="stable")[:, :4]
    assert [(r.log_id, r.rank, r.chunk_id) for r in found.orderBy("log_id", "rank").collect()] == [
        (i, rank, f"c{j:04}") for i, top in enumerate(best) for rank, j in enumerate(top, 1)]

    centres = fit_centres(b, 30)
    own = angles(b, centres)
    known = Clusters(centres, np.bincount(own.argmin(1), minlength=30),
                     np.array([own[own.argmin(1) == c].min(1).max(initial=0) for c in range(30)]))
    reach = np.arccos(np.take_along_axis(a @ b.T, best[:, 3:], 1)[:, 0])
    searched = known.around(a, 4) | known.within(a, reach)
    assert (searched @ known.sizes).sum() < 0.2 * len(a) * len(b)


def test_queries_are_sent_once_to_each_shelf(spark):
    rng = np.random.default_rng(3)
    known = Clusters(rng.normal(size=(40, 4)), np.full(40, 10), np.full(40, np.pi))
    known.shelve(200)
    queries = spark.createDataFrame([(i, rng.normal(size=4).tolist()) for i in range(5)], "log_id long, embedding array<double>")
    sent = _choose(queries, known, lambda q, _: np.ones((len(q), 40), bool)).collect()
    assert sorted((r["log_id"], r["_shelf"]) for r in sent) == [(i, shelf) for i in range(5) for shelf in range(2)]
