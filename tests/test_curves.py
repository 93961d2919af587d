"""Average margins by measurement, compared with scoring every row again."""

import numpy as np

from riskframe.operators import curves, trees
from riskframe.operators.preprocess import Imputer

INPUTS = ("a", "b", "c", "unused")


def grown(rng, tree, order, depth):
    """The node rows of a random tree; splits repeat, and flags are split like other inputs."""
    rows, last = [], 0

    def grow(node, level):
        nonlocal last
        if level == depth or rng.random() < 0.15:
            rows.append(dict(tree=tree, node=node, feature=None, split=None, left_node=None, right_node=None, leaf=float(rng.normal()), cover=1.0))
            return
        name = str(rng.choice([f for f in order if f != "unused"]))
        left, right, last = last + 1, last + 2, last + 2
        split = 0.5 if name.endswith("_missing") else float(rng.integers(-3, 4)) / 2
        rows.append(dict(tree=tree, node=node, feature=name, split=split, left_node=left, right_node=right, leaf=None, cover=1.0))
        grow(left, level + 1)
        grow(right, level + 1)

    grow(0, 0)
    return rows


def test_steps_equal_scoring_every_row_again(spark):
    rng = np.random.default_rng(7)
    imputer = Imputer("m", INPUTS, tuple((f, 0.25) for f in INPUTS), ("a_missing", "c_missing"))
    ens = trees.compile_ensemble("m", imputer.feature_order, 0.3, [r for t in range(12) for r in grown(rng, t, imputer.feature_order, 4 * (t > 0))])
    rows = [[None if rng.random() < 0.3 else float(rng.integers(-8, 9)) / 4 for _ in INPUTS] for _ in range(70)]
    df = spark.createDataFrame([tuple(r) for r in rows], "a double, b double, c double, unused double").repartition(3)
    x = np.array([[0.25 if v is None else v for v in r] + [float(r[0] is None), float(r[2] is None)] for r in rows])
    got = curves.risk_curves(df, [imputer], {"m": ens}).orderBy("feature", "step").collect()
    for r in got:
        i = INPUTS.index(r.feature)
        low, high = -np.inf if r.from_value is None else r.from_value, np.inf if r.to_value is None else r.to_value
        for value in (min(high, 99.0), (max(low, -99) + min(high, 99)) / 2):
            changed = x.copy()
            changed[:, i] = value
            if r.feature in "ac":
                changed[:, 4 if r.feature == "a" else 5] = 0
            assert np.isclose(r.mean_margin, trees.score_matrix(ens, changed, explain=False)[0].mean())
        assert r.n_adults == sum(row[i] is not None and low < row[i] <= high for row in rows)
    assert [(r.step, r.from_value, r.to_value) for r in got if r.feature == "unused"] == [(0, None, None)]
    empty = curves.risk_curves(df.limit(0), [imputer], {"m": ens}).collect()
    assert len(empty) == len(got) and {(r.mean_margin, r.n_adults) for r in empty} == {(None, 0)}
