"""Node-table scoring and path-dependent Shapley contributions."""

import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from riskframe.operators import explain, trees

# One tree: waist <= 100 -> leaf -1 (cover 60); else alt <= 30 -> 0.5 (cover 30), else 2 (cover 10).
FIXED = [
    dict(tree=0, node=0, feature="waist", split=100.0, left_node=1, right_node=2, leaf=None, cover=100.0),
    dict(tree=0, node=1, feature=None, split=None, left_node=None, right_node=None, leaf=-1.0, cover=60.0),
    dict(tree=0, node=2, feature="alt", split=30.0, left_node=3, right_node=4, leaf=None, cover=40.0),
    dict(tree=0, node=3, feature=None, split=None, left_node=None, right_node=None, leaf=0.5, cover=30.0),
    dict(tree=0, node=4, feature=None, split=None, left_node=None, right_node=None, leaf=2.0, cover=10.0),
]


def test_fixed_tree_contributions():
    ens = trees.compile_ensemble("t", ["waist", "alt"], -0.25, FIXED)
    margin, contrib = trees.score_matrix(ens, np.array([[115.0, 65.0], [75.0, 18.0], [101.0, 18.0]]))
    assert np.allclose(margin, [1.75, -1.25, 0.25])
    assert np.allclose(contrib, [[1.4625, 0.7875], [-0.675, -0.075], [1.0125, -0.2625]])


def _random_tree(rng, t, n_features, depth):
    rows, counter = [], [0]

    def grow(node, d, cover):
        if d == depth or rng.random() < 0.2:
            rows.append(dict(tree=t, node=node, feature=None, split=None, left_node=None,
                             right_node=None, leaf=float(rng.normal()), cover=cover))
            return
        left, right = counter[0] + 1, counter[0] + 2
        counter[0] += 2
        frac = rng.uniform(0.1, 0.9)
        rows.append(dict(tree=t, node=node, feature=f"f{rng.integers(n_features)}",
                         split=float(rng.normal()), left_node=left, right_node=right, leaf=None,
                         cover=cover))
        grow(left, d + 1, cover * frac)
        grow(right, d + 1, cover * (1 - frac))

    grow(0, 0, 100.0)
    return rows


def _value(nodes, x, known):
    def walk(i):
        n = nodes[i]
        if n["feature"] is None:
            return n["leaf"]
        f = int(n["feature"][1:])
        if f in known:
            return walk(n["left_node"] if x[f] <= n["split"] else n["right_node"])
        lc, rc = nodes[n["left_node"]]["cover"], nodes[n["right_node"]]["cover"]
        return (lc * walk(n["left_node"]) + rc * walk(n["right_node"])) / n["cover"]
    return walk(0)


def test_contributions_equal_brute_force_shapley_values():
    rng = np.random.default_rng(7)
    nf = 4
    for _ in range(10):
        rows = [r for t in range(3) for r in _random_tree(rng, t, nf, 4)]
        ens = trees.compile_ensemble("r", [f"f{i}" for i in range(nf)], 0.3, rows)
        x = rng.normal(size=(5, nf))
        margin, contrib = trees.score_matrix(ens, x)
        for xi, row in enumerate(x):
            phi = np.zeros(nf)
            base = 0.3
            for t in range(3):
                nodes = {r["node"]: r for r in rows if r["tree"] == t}
                base += _value(nodes, row, set())
                for i in range(nf):
                    others = [j for j in range(nf) if j != i]
                    for k in range(nf):
                        w = math.factorial(k) * math.factorial(nf - k - 1) / math.factorial(nf)
                        for s in itertools.combinations(others, k):
                            phi[i] += w * (_value(nodes, row, set(s) | {i}) - _value(nodes, row, set(s)))
            assert np.allclose(phi, contrib[xi], atol=1e-12)
            assert math.isclose(base + phi.sum(), margin[xi], abs_tol=1e-12)


def test_paths_of_many_features():
    """A comb of 14 splits, each on a feature of its own, against all 2^14 sets of known features."""
    rng, n = np.random.default_rng(4), 14
    rows, cover = [], 100.0
    for i in range(n):
        side = cover * rng.uniform(0.1, 0.4)
        rows += [dict(tree=0, node=2 * i, feature=f"f{i}", split=0.0, left_node=2 * i + 1, right_node=2 * i + 2, leaf=None, cover=cover),
                 dict(tree=0, node=2 * i + 1, feature=None, split=None, left_node=None, right_node=None, leaf=float(rng.normal()), cover=side)]
        cover -= side
    rows.append(dict(tree=0, node=2 * n, feature=None, split=None, left_node=None, right_node=None, leaf=2.0, cover=cover))
    x = rng.normal(size=n)
    known = (np.arange(2 ** n)[:, None] >> np.arange(n)) & 1 == 1
    value, reach = np.zeros(2 ** n), np.ones(2 ** n)
    for i in range(n):
        leaf = rows[2 * i + 1]
        left = np.where(known[:, i], float(x[i] <= 0), leaf["cover"] / rows[2 * i]["cover"])
        value += reach * left * leaf["leaf"]
        reach = reach * (1 - left)
    value += reach * rows[-1]["leaf"]
    size = known.sum(1)
    weight = np.array([math.factorial(s) * math.factorial(n - s - 1) / math.factorial(n) for s in range(n)])
    expected = [np.sum(weight[size[without]] * (value[without + (1 << i)] - value[without]))
                for i in range(n) for without in [np.flatnonzero(~known[:, i])]]
    _, contrib = trees.score_matrix(trees.compile_ensemble("comb", [f"f{i}" for i in range(n)], 0.0, rows), x[None])
    assert np.allclose(contrib[0], expected, atol=1e-10)


def test_importance_is_the_mean_of_known_contributions(spark):
    ens = trees.compile_ensemble("t", ["waist", "alt", "age"], -0.25, FIXED)
    rows = [("t", [115.0, 65.0, 1.0]), ("t", [75.0, 18.0, 2.0]), ("t", [101.0, 18.0, 3.0]), ("other", [1.0])]
    df = spark.createDataFrame(rows, "variant string, features array<double>").repartition(3)
    got = explain.shap_importance(df, {"t": ens}).orderBy("rank").collect()
    assert [(r.feature, r.rank) for r in got] == [("waist", 1), ("alt", 2), ("age", 3)]
    assert np.allclose([r.mean_abs_shap for r in got], [(1.4625 + 0.675 + 1.0125) / 3, (0.7875 + 0.075 + 0.2625) / 3, 0])


def test_spark_scoring_matches_numpy_and_ignores_batching(spark):
    ens = trees.compile_ensemble("t", ["waist", "alt"], -0.25, FIXED)
    rows = [("t", i, [float(70 + i), float(10 + (i * 7) % 50)]) for i in range(200)]
    rows.append(("unknown", 999, [1.0, 2.0]))  # no ensemble for this variant
    df = spark.createDataFrame(rows, "variant string, id long, features array<double>")
    out = {r.id: r for r in trees.score_vectors(df.repartition(3), {"t": ens}).collect()}
    x = np.array([r[2] for r in rows[:-1]])
    margin, contrib = trees.score_matrix(ens, x)
    for i in range(200):
        assert out[i].margin == margin[i]
        assert out[i].contributions == list(contrib[i])
        assert math.isclose(out[i].probability, 1 / (1 + math.exp(-margin[i])))
    assert out[999].margin is None and out[999].contributions is None


def test_bundle_check(spark):
    good = [dict(r) for r in FIXED]
    broken = [dict(r) for r in FIXED[:-1]]  # a child is missing
    schema = ("variant string, feature_order array<string>, base_features array<string>, "
              "indicator_features array<string>, medians array<struct<feature:string,value:double>>, "
              "trees array<struct<tree:int,node:int,feature:string,split:double,left_node:int,"
              "right_node:int,leaf:double,cover:double>>")
    med = [("waist", 90.0), ("alt", 20.0)]
    df = spark.createDataFrame([
        ("good", ["waist", "alt"], ["waist", "alt"], [], med, [tuple(r.values()) for r in good]),
        ("broken", ["waist", "alt"], ["waist", "alt"], [], med, [tuple(r.values()) for r in broken]),
        ("no_median", ["waist", "alt"], ["waist", "alt"], [], med[:1], [tuple(r.values()) for r in good]),
    ], schema)
    rows = {r.variant: r for r in trees.bundle_check(df).collect()}
    assert trees.check_rows(df.collect()) == {v: r.ok for v, r in rows.items()}
    assert rows["good"].ok and rows["good"].max_depth == 2 and rows["good"].n_leaves == 3
    assert rows["good"].n_nodes == 5 and rows["good"].n_trees == 1 and rows["good"].n_inputs == 2
    assert not rows["broken"].ok
    assert not rows["no_median"].ok


def test_packaged_bundles_pass_both_checks(spark, sf001):
    from riskframe.plans.models import bundles_table
    b = bundles_table(spark, sf001)
    spark_side = {r.variant: r.ok for r in trees.bundle_check(b).collect()}
    assert spark_side == trees.check_rows(b.collect()) == {"core": True, "enhanced": True}


def test_explained_cases_are_kept_for_later_rows(monkeypatch):
    ens = trees.compile_ensemble("t", ["waist", "alt"], -0.25, FIXED)
    rows = np.array([[115.0, 65.0], [75.0, 18.0], [101.0, 18.0]])
    _, first = trees.score_matrix(ens, rows)
    monkeypatch.setattr(trees.TreePaths, "explain", None)
    _, again = trees.score_matrix(ens, rows[::-1] + 0.5)
    assert np.array_equal(again, first[::-1])


def test_contributions_when_no_more_cases_are_kept(monkeypatch):
    monkeypatch.setattr(trees, "KNOWN_CASES", 1)
    ens = trees.compile_ensemble("t", ["waist", "alt"], -0.25, FIXED)
    for _ in range(2):
        _, contrib = trees.score_matrix(ens, np.array([[115.0, 65.0], [75.0, 18.0], [101.0, 18.0]]))
        assert np.allclose(contrib, [[1.4625, 0.7875], [-0.675, -0.075], [1.0125, -0.2625]])


def test_every_row_finds_its_cell_again(monkeypatch):
    """Values at and between splits, and missing ones: kept cells give what trees without kept cells give."""
    rng = np.random.default_rng(3)
    rows = [r for t in range(5) for r in _random_tree(rng, t, 4, 5)]
    at = np.array([r["split"] for r in rows if r["split"] is not None])
    x = np.concatenate([rng.choice(at, (300, 4)), rng.normal(size=(300, 4)), [[np.nan] * 4]])
    kept = trees.compile_ensemble("r", [f"f{i}" for i in range(4)], 0.3, rows)
    first, again = trees.score_matrix(kept, x), trees.score_matrix(kept, x)
    assert 0 < kept.cells.n_kept <= len(kept.cells.place)
    monkeypatch.setattr(trees, "KNOWN_CASES", 0)
    anew = trees.score_matrix(trees.compile_ensemble("r", kept.feature_order, 0.3, rows), x)
    for a, b, c in zip(first, again, anew):
        assert np.array_equal(a, b) and np.allclose(a, c, atol=1e-12)
    assert np.array_equal(first[0], trees.score_matrix(kept, x, explain=False)[0])
