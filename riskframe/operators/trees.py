"""Tree-ensemble scoring and Shapley contributions over a node table.

A bundle stores its trees as rows ``(tree, node, feature, split, left_node,
right_node, leaf, cover)``; an inner node sends a row left when its input is
``<= split``. The bundle is loaded once per job (its size is checked first),
compiled on the driver into node arrays, and broadcast. Scoring is a narrow
``mapInArrow`` stage: a whole Arrow batch walks all trees level by level, so
rows never meet the trees in a join and nothing is shuffled.

Contributions are path-dependent TreeSHAP values (Lundberg et al., 2018). For
a leaf with value v whose path uses the features D, let z_j be the product of
cover ratios of the splits on j, and o_j be 1 when the row satisfies all of
them, else 0. The leaf adds to feature i in D

    v * (o_i - z_i) * integral over t from 0 to 1 of prod_{j in D, j != i} (z_j (1 - t) + o_j t)

since the integral of t^s (1-t)^(d-s-1) is the weight s!(d-s-1)!/d! of a set of
s features. The product is a polynomial in t, which Gauss-Legendre
quadrature integrates exactly with half as many points as features. Rows
that take the same side at every split of a tree share its contributions. The
splits of a tree cut the space of its inputs into cells, whose number is
bounded; contributions are worked out once for each cell that a row falls into,
and kept for the next rows. Only trees with too many cells work them out anew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Size guard for collecting a bundle to the driver and broadcasting it.
MAX_BUNDLE_NODES = 2_000_000
# Rows that walk the trees together; sides of splits, and parts of contributions, held at once.
ROW_BLOCK, SIDES_BLOCK, EXPLAIN_BLOCK = 1024, 1 << 20, 1 << 16
# Cells of an ensemble's trees whose contributions a worker may keep for later rows.
KNOWN_CASES = 1 << 20


@dataclass
class TreePaths:
    """The leaves of some trees of like size, and the splits on the way to each.

    Arrays are filled up to the largest tree's numbers of splits N, leaves L, path
    steps S and distinct features on a path K.
    """

    inner: np.ndarray     # [T, N] node of each split
    step: np.ndarray      # [T, L, S] split (place in ``inner``) of each path step
    left: np.ndarray      # [T, L, S] whether the path goes left there
    slot: np.ndarray      # [T, L, S] distinct feature of each step; K for steps that a path lacks
    ratio: np.ndarray     # [T, L, K] product of cover ratios of each distinct feature; 1 for features a path lacks
    value: np.ndarray     # [T, L] 0 for leaves that a tree lacks
    owner: np.ndarray     # [T, L, K] input of each distinct feature

    def explain(self, tree: np.ndarray, went_left: np.ndarray, n_inputs: int) -> np.ndarray:
        """Contributions [n, inputs] for n trees (places in the arrays) and the sides taken at their splits [n, N]."""
        leaves, slots = self.ratio.shape[1:]
        points, weights = np.polynomial.legendre.leggauss((slots + 1) // 2)
        out = np.empty((len(tree), n_inputs))
        rows = max(1, EXPLAIN_BLOCK // (leaves * slots))
        for at in range(0, len(tree), rows):
            t, sides = tree[at:at + rows], went_left[at:at + rows]
            case, leaf = np.ogrid[:len(t), :leaves]
            met = np.ones((len(t), leaves, slots + 1), dtype=bool)
            for s in range(self.step.shape[2]):
                met[case, leaf, self.slot[t, :, s]] &= sides[case, self.step[t, :, s]] == self.left[t, :, s]
            # slots first, so that each factor is one block of memory
            met, ratio = (np.ascontiguousarray(np.moveaxis(x, 2, 0)) for x in (met[:, :, :slots], self.ratio[t]))
            total = np.zeros(met.shape)
            for point, weight in zip((points + 1) / 2, weights / 2):
                # an unused slot has ratio 1 and is always met, so its factor is 1
                factor = ratio * (1 - point) + met * point
                before = np.full(met.shape[1:], weight)
                others = np.empty(met.shape)
                for k in range(slots):
                    others[k] = before
                    before = before * factor[k]
                behind = np.ones(met.shape[1:])
                for k in range(slots - 1, -1, -1):
                    total[k] += others[k] * behind
                    behind = behind * factor[k]
            parts = total * (met - ratio) * self.value[t]
            places = np.arange(len(t))[:, None] * n_inputs + np.moveaxis(self.owner[t], 2, 0)
            out[at:at + rows] = np.bincount(places.ravel(), parts.ravel(), len(t) * n_inputs).reshape(-1, n_inputs)
        return out


@dataclass
class Cells:
    """The cells of those trees that have few enough, numbered through, and what is known of them.

    A row's cell in a tree is the sum of one number for each input, which depends only
    on the splits that the input's value lies between.
    """

    which: np.ndarray            # of each tree, its place among the ensemble's roots
    group: np.ndarray            # its place in the ensemble's ``paths``
    tree: np.ndarray             # and its place there
    splits: list[np.ndarray]     # of each input, in order
    share: list[np.ndarray]      # of each input, [splits + 1, trees]
    place: np.ndarray            # of each cell in ``kept``; -1 if no row was there yet
    leaf: np.ndarray             # value of the leaf that each known cell leads to
    kept: np.ndarray             # [cells, inputs] contributions, filled from the start
    n_kept: int = 0

    def of_rows(self, x: np.ndarray) -> np.ndarray:
        """The cell of each row in each tree."""
        out = np.zeros((len(x), len(self.tree)), np.int32)
        for value, splits, share in zip(x.T, self.splits, self.share):
            out += share[np.searchsorted(splits, value)]
        return out

    def explain(self, ens: CompiledEnsemble, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaf values [rows, trees], and contributions [rows, inputs] summed over the trees."""
        cell = self.of_rows(x)
        place = self.place[cell]
        if (place < 0).any():
            row, tree = np.nonzero(place < 0)
            new, one = np.unique(cell[row, tree], return_index=True)
            row, tree = row[one], tree[one]
            self.place[new] = np.arange(self.n_kept, self.n_kept + len(new))
            self.leaf[new] = _leaf_values(ens, x[row], ens.roots[self.which[tree]][:, None])[:, 0]
            for group, paths in enumerate(ens.paths):
                mine = np.flatnonzero(self.group[tree] == group)
                at = self.tree[tree[mine]]
                sides = x[row[mine][:, None], ens.feature[paths.inner[at]]] <= ens.split[paths.inner[at]]
                self.kept[self.n_kept + mine] = paths.explain(at, sides, ens.n_inputs)
            self.n_kept += len(new)
            place = self.place[cell]
        out = np.zeros((len(x), ens.n_inputs))
        places = np.ascontiguousarray(place.T)
        for tree in np.lexsort((self.tree, self.group)):
            out += self.kept.take(places[tree], axis=0)
        return self.leaf[cell], out


@dataclass
class CompiledEnsemble:
    """Node arrays of one tree ensemble over a fixed input order; a leaf leads to itself."""

    variant: str
    feature_order: tuple[str, ...]
    bias: float
    roots: np.ndarray      # [T]
    feature: np.ndarray    # [N] input of each split, 0 at leaves
    split: np.ndarray      # [N]
    children: np.ndarray   # [2 N] right child, then left child of each node
    leaf: np.ndarray       # [N] value, 0 at splits
    cover: np.ndarray      # [N]
    depth: int

    @cached_property
    def cells(self) -> Cells:
        """Cells of as many trees as ``KNOWN_CASES`` allows; every worker has its own."""
        return _lay_out_cells(self)

    @property
    def n_inputs(self) -> int:
        return len(self.feature_order)

    @cached_property
    def paths(self) -> list[TreePaths]:
        """What explaining needs of the trees; left out when rows are only scored."""
        by_size: dict[tuple, list] = {}
        for root in self.roots:
            leaves, inner = leaf_paths(self, int(root))
            if inner:
                size = (len(leaves).bit_length(), max(len(path) for _, path in leaves).bit_length())
                by_size.setdefault(size, []).append((leaves, inner))
        return [_tree_paths(self, trees) for trees in by_size.values()]


def leaf_paths(ens: CompiledEnsemble, root: int) -> tuple[list, list[int]]:
    """(leaf, [(split, input, went left, cover ratio), ...]) of one tree, and the nodes of its splits."""
    inner: list[int] = []
    leaves, stack = [], [(root, [])]
    while stack:
        node, path = stack.pop()
        right, left = ens.children[2 * node:2 * node + 2].tolist()
        if left == node:
            leaves.append((node, path))
            continue
        inner.append(node)
        for child, went_left in ((left, True), (right, False)):
            ratio = ens.cover[child] / ens.cover[node] if ens.cover[node] > 0 else 0.0
            stack.append((child, [*path, (len(inner) - 1, int(ens.feature[node]), went_left, ratio)]))
    return leaves, inner


def _tree_paths(ens: CompiledEnsemble, trees: list) -> TreePaths:
    paths = [path for leaves, _ in trees for _, path in leaves]
    shape = (len(trees), max(len(leaves) for leaves, _ in trees))
    steps, slots = max(map(len, paths)), max(len({x[1] for x in path}) for path in paths)
    inner = np.zeros((len(trees), max(len(splits) for _, splits in trees)), np.int64)
    step, left, slot = np.zeros((*shape, steps), np.int64), np.zeros((*shape, steps), bool), np.full((*shape, steps), slots)
    ratio, owner, value = np.ones((*shape, slots)), np.zeros((*shape, slots), np.int64), np.zeros(shape)
    for t, (leaves, splits) in enumerate(trees):
        inner[t, :len(splits)] = splits
        for at, (node, path) in enumerate(leaves):
            value[t, at] = ens.leaf[node]
            own: dict[int, int] = {}
            for s, (place, feature, went_left, share) in enumerate(path):
                k = own.setdefault(feature, len(own))
                step[t, at, s], left[t, at, s], slot[t, at, s], owner[t, at, k] = place, went_left, k, feature
                ratio[t, at, k] *= share
    return TreePaths(inner, step, left, slot, ratio, value, owner)


def compile_ensemble(variant: str, feature_order: Sequence[str], bias: float,
                     trees: Sequence[Mapping]) -> CompiledEnsemble:
    """Number the node-table rows of all trees through and turn them into arrays."""
    index = {f: i for i, f in enumerate(feature_order)}
    place = {(r["tree"], r["node"]): i for i, r in enumerate(trees)}
    n = len(trees)
    feature, split, leaf, cover = np.zeros(n, np.int64), np.zeros(n), np.zeros(n), np.zeros(n)
    children = np.repeat(np.arange(n), 2)
    for i, r in enumerate(trees):
        cover[i] = r["cover"] or 0.0
        if r["feature"] is None:
            leaf[i] = r["leaf"]
        else:
            feature[i], split[i] = index[r["feature"]], r["split"]
            children[2 * i:2 * i + 2] = place[r["tree"], r["right_node"]], place[r["tree"], r["left_node"]]
    roots = np.array([i for (_, node), i in sorted(place.items()) if node == 0], np.int64)
    depth, level = 0, roots
    while len(level := np.setdiff1d(children.reshape(-1, 2)[level], level)):
        depth += 1
        if depth > n:
            raise ValueError(f"the trees of {variant} have no end")
    return CompiledEnsemble(variant, tuple(feature_order), float(bias), roots, feature, split, children, leaf, cover, depth)


def _as_numbers(packed: np.ndarray) -> np.ndarray:
    """One comparable value for each row of bytes; numbers where they fit, since those sort faster."""
    width = packed.shape[1]
    if width > 8:
        return np.ascontiguousarray(packed).view(f"V{width}")[:, 0]
    size = next(w for w in (1, 2, 4, 8) if w >= width)
    padded = np.zeros((len(packed), size), np.uint8)
    padded[:, :width] = packed
    return padded.view(f"u{size}")[:, 0]


def _lay_out_cells(ens: CompiledEnsemble) -> Cells:
    inner = ens.children[::2] != np.arange(len(ens.feature))
    splits = [np.unique(ens.split[inner & (ens.feature == i)]) for i in range(ens.n_inputs)]
    at = {int(nodes[0]): (group, tree) for group, paths in enumerate(ens.paths) for tree, nodes in enumerate(paths.inner)}
    chosen, steps, first = [], [], 0
    for which, root in enumerate(ens.roots.tolist()):
        nodes = np.array(leaf_paths(ens, root)[1], int)
        own = {int(i): np.unique(ens.split[nodes[ens.feature[nodes] == i]]) for i in np.unique(ens.feature[nodes])}
        size = math.prod(len(s) + 1 for s in own.values())
        if own and first + size <= KNOWN_CASES:
            chosen.append((which, *at[root]))
            steps.append((first, own))
            first += size
    share = [np.zeros((len(s) + 1, len(steps)), np.int32) for s in splits]
    for t, (start, own) in enumerate(steps):
        share[0][:, t] += start
        width = 1
        for i, mine in own.items():
            # a value above the k-th of all splits, and up to the next, lies above so many of the tree's own
            share[i][1:, t] += width * np.searchsorted(mine, splits[i], side="right").astype(np.int32)
            width *= len(mine) + 1
    which, group, tree = np.array(chosen, int).reshape(-1, 3).T
    return Cells(which, group, tree, splits, share, np.full(first, -1, np.int32), np.zeros(first), np.empty((first, ens.n_inputs)))


def _leaf_values(ens: CompiledEnsemble, x: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Value of the leaf [rows, trees] that each row reaches from each root; ``roots`` may differ by row."""
    first = (np.arange(len(x)) * x.shape[1])[:, None]
    values = np.ascontiguousarray(x).ravel()
    node = np.broadcast_to(roots, (len(x), roots.shape[-1]))
    for _ in range(ens.depth):
        went_left = values[first + ens.feature[node]] <= ens.split[node]
        node = ens.children[2 * node + went_left]
    return ens.leaf[node]


def score_matrix(ens: CompiledEnsemble, x: np.ndarray, explain: bool = True
                 ) -> tuple[np.ndarray, np.ndarray | None]:
    """Margins [n] and, when ``explain``, contributions [n, inputs] for an input matrix.

    Sums run row by row and tree by tree, so a row's result never depends on its batch.
    """
    n = len(x)
    margin, contrib = np.empty(n), np.empty((n, ens.n_inputs)) if explain else None
    others = np.setdiff1d(np.arange(len(ens.roots)), ens.cells.which) if explain else None
    for start in range(0, n, ROW_BLOCK):  # few rows at once stay in the processor's cache
        block = x[start:start + ROW_BLOCK]
        if explain:
            leaves = np.empty((len(block), len(ens.roots)))
            leaves[:, ens.cells.which], contrib[start:start + len(block)] = ens.cells.explain(ens, block)
            leaves[:, others] = _leaf_values(ens, block, ens.roots[others])
        else:
            leaves = _leaf_values(ens, block, ens.roots)
        margin[start:start + len(block)] = ens.bias + leaves.sum(axis=1)
    if not explain:
        return margin, None
    columns = np.ascontiguousarray(x.T)
    for group, paths in enumerate(ens.paths):
        rest = np.setdiff1d(np.arange(len(paths.inner)), ens.cells.tree[ens.cells.group == group])
        some = max(1, SIDES_BLOCK // max(1, n * paths.inner.shape[1]))
        for start in range(0, len(rest), some):
            inner = paths.inner[rest[start:start + some]]
            went_left = columns[ens.feature[inner]] <= ens.split[inner][:, :, None]      # [trees, splits, rows]
            for t, packed in enumerate(np.packbits(went_left, axis=1)):
                _, one, same = np.unique(_as_numbers(packed.T), return_index=True, return_inverse=True)
                contrib += paths.explain(np.full(len(one), rest[start + t]), went_left[t][:, one].T, ens.n_inputs)[same]
    return margin, contrib


def load_bundles(spark: SparkSession, bundles: DataFrame) -> list:
    """Collect bundle rows after checking their total tree size."""
    total = bundles.agg(F.sum(F.size("trees")).alias("n"), F.count(F.lit(1)).alias("b")).collect()[0]
    if (total["n"] or 0) > MAX_BUNDLE_NODES:
        raise ValueError(f"bundles hold {total['n']} nodes; more than {MAX_BUNDLE_NODES} to broadcast")
    return bundles.collect()


def compile_bundles(rows: Sequence) -> dict[str, CompiledEnsemble]:
    return {r["variant"]: compile_ensemble(r["variant"], r["feature_order"], r["bias"], r["trees"])
            for r in rows}


SCORE_FIELDS = [
    T.StructField("margin", T.DoubleType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("contributions", T.ArrayType(T.DoubleType())),
]


def share(spark: SparkSession, ensembles: Mapping[str, CompiledEnsemble], explain: bool = True) -> Broadcast:
    """Broadcast compiled ensembles once, for jobs that score many times (e.g. per batch)."""
    if explain:
        for ens in ensembles.values():
            ens.paths  # worked out here once, not by every worker
    return spark.sparkContext.broadcast(dict(ensembles))


def _scored_parts(batch: pa.RecordBatch, ensembles: Mapping[str, CompiledEnsemble], explain: bool
                  ) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray | None]]:
    """(variant, row numbers, margins, contributions) for the rows of each known variant."""
    variant, features = batch.column("variant"), batch.column("features")
    for name, ens in ensembles.items():
        mine = pc.fill_null(pc.and_(pc.equal(variant, name), pc.is_valid(features)), False)
        rows = np.flatnonzero(mine.to_numpy(zero_copy_only=False))
        if len(rows):
            x = features.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            yield name, rows, *score_matrix(ens, x.reshape(len(rows), ens.n_inputs), explain)


def score_vectors(df: DataFrame, ensembles: Mapping[str, CompiledEnsemble] | Broadcast,
                  explain: bool = True) -> DataFrame:
    """Append margin, probability and contributions to rows of (variant, features, ...).

    ``features`` must follow the variant's input order. Rows of a variant
    without an ensemble, or with a NULL vector, get NULL outputs. Pass a
    ``share``d broadcast to reuse one broadcast across calls.
    """
    shared = ensembles if isinstance(ensembles, Broadcast) else share(df.sparkSession, ensembles, explain)
    schema = T.StructType(df.schema.fields + SCORE_FIELDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            margin, known, width = np.zeros(n), np.zeros(n, bool), np.zeros(n, np.int64)
            parts = []
            for _, rows, found, contributions in _scored_parts(batch, shared.value, explain):
                margin[rows], known[rows] = found, True
                if explain:
                    width[rows] = contributions.shape[1]
                    parts.append((rows, contributions))
            ends = np.append(0, np.cumsum(width)).astype(np.int32)
            values = np.empty(ends[-1])
            for rows, contributions in parts:
                values[ends[rows][:, None] + np.arange(contributions.shape[1])] = contributions
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values, pa.float64()), mask=pa.array(width == 0))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(margin, mask=~known), pa.array(1 / (1 + np.exp(-margin)), mask=~known), lists],
                [*batch.schema.names, *(f.name for f in SCORE_FIELDS)])

    return df.mapInArrow(run, schema)


def mean_contributions(df: DataFrame, ensembles: Mapping[str, CompiledEnsemble]) -> DataFrame:
    """(variant, position, feature, mean_abs_shap) over rows of (variant, features, ...).

    Contributions are summed where they are computed: each batch of rows sends one
    number for each input on, whatever its size.
    """
    shared = share(df.sparkSession, ensembles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, rows, _, found in _scored_parts(batch, shared.value, True):
                order = shared.value[name].feature_order
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(order)), pa.array(range(len(order)), pa.int32()), pa.array(order),
                     pa.array(np.abs(found).sum(axis=0)), pa.array([len(rows)] * len(order), pa.int64())],
                    ["variant", "position", "feature", "total", "n"])

    sums = df.select("variant", "features").mapInArrow(run, "variant string, position int, feature string, total double, n long")
    return sums.groupBy("variant", "position", "feature").agg((F.sum("total") / F.sum("n")).alias("mean_abs_shap"))


def tree_rows(bundles: DataFrame) -> DataFrame:
    """The node table of every bundle: (variant, tree, node, feature, split, left, right, leaf, cover)."""
    return bundles.select("variant", F.inline("trees"))


def bundle_check(bundles: DataFrame) -> DataFrame:
    """Structural checks of packaged bundles, one row per variant.

    Depth is a breadth-first walk inside each tree's node list (a tree is a
    small, bounded group); everything else is a handful of aggregations over
    the node table.
    """
    nodes = tree_rows(bundles)
    meta = bundles.select(
        "variant", "feature_order", "base_features", "indicator_features", "medians",
        F.size("feature_order").cast("int").alias("n_inputs"),
    )
    stats = nodes.groupBy("variant").agg(
        F.countDistinct("tree").cast("int").alias("n_trees"),
        F.count(F.lit(1)).cast("long").alias("n_nodes"),
        F.count_if(F.col("feature").isNull()).cast("long").alias("n_leaves"),
    )
    # depth: breadth-first expansion inside each tree's own node list
    per_tree = nodes.groupBy("variant", "tree").agg(
        F.collect_list(F.struct("node", "left_node", "right_node")).alias("ns"))

    def expand(acc, _):
        kids = F.flatten(F.transform(acc["f"], lambda n: F.flatten(F.transform(
            F.filter("ns", lambda x: x["node"] == n),
            lambda x: F.array(x["left_node"], x["right_node"])))))
        kids = F.filter(kids, lambda c: c.isNotNull() & F.exists("ns", lambda x: x["node"] == c))
        return F.struct(kids.alias("f"),
                        F.when(F.size(kids) > 0, acc["d"] + 1).otherwise(acc["d"]).alias("d"))

    start = F.struct(F.array(F.lit(0)).alias("f"), F.lit(0).alias("d"))
    # a tree of n nodes is at most n - 1 deep
    levels = F.sequence(F.lit(1), F.size("ns"))
    depth = F.aggregate(levels, start, expand)["d"]
    max_depth = per_tree.groupBy("variant").agg(F.max(depth).cast("int").alias("max_depth"))

    # structural problems, counted per variant
    inner = nodes.filter(F.col("feature").isNotNull())
    keys = nodes.select("variant", "tree", F.col("node").alias("child"))
    child_rows = inner.select("variant", "tree", F.explode(F.array("left_node", "right_node"))
                              .alias("child"))
    missing_children = child_rows.join(keys, ["variant", "tree", "child"], "left_anti") \
        .groupBy("variant").agg(F.count(F.lit(1)).alias("bad_children"))
    roots = nodes.filter(F.col("node") == 0).groupBy("variant") \
        .agg(F.countDistinct("tree").alias("n_roots"))
    bad_feats = inner.join(meta.select("variant", "feature_order"), "variant") \
        .filter(~F.array_contains("feature_order", F.col("feature"))) \
        .groupBy("variant").agg(F.count(F.lit(1)).alias("bad_features"))

    out = meta.join(stats, "variant", "left").join(max_depth, "variant", "left") \
        .join(missing_children, "variant", "left").join(roots, "variant", "left") \
        .join(bad_feats, "variant", "left")
    med_names = F.transform("medians", lambda m: m["feature"])
    medians_ok = F.forall("base_features", lambda f: F.size(F.filter(med_names, lambda g: g == f)) == 1)
    order_ok = (F.size("feature_order") > 0) & (
        F.col("feature_order") == F.concat("base_features", "indicator_features"))
    ok = (order_ok & medians_ok
          & (F.coalesce(F.col("bad_children"), F.lit(0)) == 0)
          & (F.coalesce(F.col("bad_features"), F.lit(0)) == 0)
          & (F.coalesce(F.col("n_roots"), F.lit(0)) == F.coalesce(F.col("n_trees"), F.lit(0))))
    return out.select(
        "variant", "n_inputs",
        F.coalesce("n_trees", F.lit(0)).cast("int").alias("n_trees"),
        F.coalesce("n_nodes", F.lit(0)).cast("long").alias("n_nodes"),
        F.coalesce("n_leaves", F.lit(0)).cast("long").alias("n_leaves"),
        F.coalesce("max_depth", F.lit(0)).cast("int").alias("max_depth"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
    )


def check_rows(rows: Sequence) -> dict[str, bool]:
    """The same structural checks as ``bundle_check``, on bundle rows already collected."""
    out = {}
    for r in rows:
        order = list(r["feature_order"] or [])
        base, ind = list(r["base_features"] or []), list(r["indicator_features"] or [])
        names = [m["feature"] for m in (r["medians"] or [])]
        ok = bool(order) and order == base + ind and all(names.count(f) == 1 for f in base)
        nodes: dict[int, set] = {}
        for t in r["trees"] or []:
            nodes.setdefault(t["tree"], set()).add(t["node"])
        for t in r["trees"] or []:
            if t["feature"] is not None:
                ok = ok and t["feature"] in order
                ok = ok and t["left_node"] in nodes[t["tree"]] and t["right_node"] in nodes[t["tree"]]
        ok = ok and all(0 in ids for ids in nodes.values())
        out[r["variant"]] = ok
    return out


def require_ok(check: DataFrame) -> None:
    """Stop a scoring job when any bundle fails its structural check."""
    bad = [r["variant"] for r in check.filter(~F.col("ok")).select("variant").collect()]
    if bad:
        raise ValueError(f"model bundles failed their check: {bad}")
