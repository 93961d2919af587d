"""How a tree ensemble's average margin moves as one measurement rises.

A tree only compares an input with its splits, so the average margin is the
same everywhere between two neighbouring splits: the curve is a staircase, and
it can be had exactly without scoring the rows again for each step. A row
reaches a leaf for every value of an input that fits the leaf's own bounds on
it, provided that the row meets all other conditions on the way. So one pass
counts the rows that meet the others, for each leaf and input on its path, and
adds the leaf's value where its bounds begin and takes it off where they end.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.preprocess import Imputer
from riskframe.operators.trees import CompiledEnsemble, leaf_paths, score_matrix

FLAG = "_missing"
#: Conditions times rows that are looked at together.
BLOCK = 1 << 23


@dataclass
class Staircase:
    """The steps of all base inputs in one row of places, and the conditions of all leaves.

    Conditions are sorted by leaf and input, so that those of one leaf on one
    input (or on its missing-value flag) are neighbours: a group.
    """

    ensemble: CompiledEnsemble
    inputs: tuple[str, ...]
    splits: list[np.ndarray]  # of each input, in order
    first: np.ndarray         # place of each input's first step, and the end
    node: np.ndarray          # of each condition
    left: np.ndarray
    group_at: np.ndarray      # first condition of each group
    leaf_at: np.ndarray       # first group of each leaf
    leaf: np.ndarray          # of each group, as is what follows
    value: np.ndarray
    owner: np.ndarray
    begin: np.ndarray         # place where the leaf's bounds on the input begin, and the one behind their end
    end: np.ndarray

    def add_up(self, x: np.ndarray) -> np.ndarray:
        """Change of the summed margin from step to step, over the rows of an input matrix."""
        change = np.zeros(self.first[-1] + 1)
        change[self.first[:-1]] = score_matrix(self.ensemble, x, explain=False)[0].sum()
        if not len(self.node):
            return change[:-1]
        others, reached = np.zeros(len(self.leaf), np.int64), np.zeros(len(self.leaf), np.int64)
        feature, split = self.ensemble.feature[self.node], self.ensemble.split[self.node][:, None]
        rows = max(1, BLOCK // len(self.node))
        for at in range(0, len(x), rows):
            failed = (x[at:at + rows].T[feature] <= split) != self.left[:, None]
            failed = np.logical_or.reduceat(failed, self.group_at, axis=0)
            count = np.add.reduceat(failed, self.leaf_at, axis=0, dtype=np.int32)[self.leaf]
            others += (count == failed).sum(axis=1)
            reached += (count == 0).sum(axis=1)
        np.subtract.at(change, self.first[self.owner], self.value * reached)
        some = self.begin < self.end
        np.add.at(change, self.begin[some], (self.value * others)[some])
        inside = some & (self.end < self.first[self.owner + 1])
        np.subtract.at(change, self.end[inside], (self.value * others)[inside])
        return change[:-1]


def build_staircase(ens: CompiledEnsemble, inputs: Sequence[str]) -> Staircase:
    """Lay out the steps of the base inputs and the conditions of every leaf."""
    owner_of = [inputs.index(f if f in inputs else f.removesuffix(FLAG)) for f in ens.feature_order]
    is_flag = [f not in inputs for f in ens.feature_order]
    inner = ens.children[::2] != np.arange(len(ens.feature))
    splits = [np.unique(ens.split[inner & (ens.feature == ens.feature_order.index(f))]) for f in inputs]
    first = np.cumsum([0, *(len(s) + 1 for s in splits)])
    conditions, groups, group_at, leaf_at = [], [], [], []
    ways = ((node, path, splits_of) for leaves, splits_of in (leaf_paths(ens, int(root)) for root in ens.roots)
            for node, path in leaves if path)
    for leaf, (node, path, nodes) in enumerate(ways):
        leaf_at.append(len(groups))
        by_input: dict[int, list] = {}
        for place, feature, went_left, _ in path:
            by_input.setdefault(owner_of[feature], []).append((nodes[place], feature, went_left))
        for owner, own in by_input.items():
            group_at.append(len(conditions))
            low, high = 0, len(splits[owner]) + 1
            for at, feature, went_left in own:
                conditions.append((at, went_left))
                if is_flag[feature]:
                    high = high if (0 <= ens.split[at]) == went_left else 0
                elif went_left:
                    high = min(high, int(np.searchsorted(splits[owner], ens.split[at])) + 1)
                else:
                    low = max(low, int(np.searchsorted(splits[owner], ens.split[at])) + 1)
            groups.append((leaf, ens.leaf[node], owner, first[owner] + low, first[owner] + high))
    node, left = (np.array(c) for c in zip(*conditions)) if conditions else (np.zeros(0, int), np.zeros(0, bool))
    columns = [np.array(c) for c in zip(*groups)] if groups else [np.zeros(0, int)] * 5
    return Staircase(ens, tuple(inputs), splits, first, node, left, np.array(group_at, int), np.array(leaf_at, int), *columns)


def risk_curves(adults: DataFrame, imputers: Sequence[Imputer], ensembles: Mapping[str, CompiledEnsemble]) -> DataFrame:
    """(variant, feature, step, from_value, to_value, mean_margin, n_adults) for every base input.

    ``mean_margin`` is the average over all rows when the input has a value above
    ``from_value`` and up to ``to_value``, is not flagged as missing, and all else
    stays. ``n_adults`` counts rows whose own value lies there. Without rows the
    steps are still listed, with no margin. Each batch sends one number for each step.
    """
    spark = adults.sparkSession
    stairs = {i.variant: (i, build_staircase(ensembles[i.variant], i.base_features)) for i in imputers}
    shared = spark.sparkContext.broadcast({v: s for v, (_, s) in stairs.items()})
    one_each = F.array(*[F.struct(F.lit(i.variant).alias("variant"), i.vector().alias("features"),
                                  F.array(*[F.col(f).cast("double") for f in i.base_features]).alias("own")) for i in imputers])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            variants = np.array(batch.column(0).to_pylist(), object)
            for name, stair in shared.value.items():
                rows = pa.array(np.flatnonzero(variants == name))
                if not len(rows):
                    continue
                x, own = (batch.column(c).take(rows).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), -1)
                          for c in (1, 2))
                count = np.concatenate([np.bincount(np.searchsorted(s, v[~np.isnan(v)]), minlength=len(s) + 1)
                                        for s, v in zip(stair.splits, own.T)])
                size = len(count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * size), pa.array(np.arange(size, dtype=np.int32)), pa.array(stair.add_up(x)),
                     pa.array(count.astype(np.int64)), pa.array(np.full(size, len(rows)))],
                    ["variant", "place", "change", "n_adults", "n"])

    sums = adults.select(F.inline(one_each)).mapInArrow(run, "variant string, place int, change double, n_adults long, n long") \
        .groupBy("variant", "place").agg(*[F.sum(c).alias(c) for c in ("change", "n_adults", "n")])
    steps = [(v, f, int(stair.first[i]) + k, k, *(float(x) if x is not None else None for x in (low, high)))
             for v, (_, stair) in stairs.items() for i, f in enumerate(stair.inputs)
             for k, (low, high) in enumerate(zip([None, *stair.splits[i]], [*stair.splits[i], None]))]
    listed = spark.createDataFrame(steps, "variant string, feature string, place int, step int, from_value double, to_value double")
    so_far = Window.partitionBy("variant", "feature").orderBy("step")  # at most the model's splits
    return listed.join(sums, ["variant", "place"], "left").select(
        "variant", "feature", "step", "from_value", "to_value", (F.sum("change").over(so_far) / F.col("n")).alias("mean_margin"),
        F.coalesce("n_adults", F.lit(0)).alias("n_adults"))
