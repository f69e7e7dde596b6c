"""Boosted trees on binned rows, grown until the validation loss stops falling, or a given number of them.

Spark's own boosted models need to know the number of trees beforehand, and prepare all rows anew for every tree.
Here the rows are binned once and stay in memory, one byte a value, together with the log-odds reached so far. Each level of a
tree takes one pass, in which every partition sums the errors of its rows per node, feature and bin; the splits follow from
these sums. The trees form an ordinary Spark model.

All sums are of whole numbers, so the model does not depend on how the rows are partitioned or ordered.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietude.operators import modeling as ML
from quietude.session import checkpoint_dir, ship_package

TOGETHER = 5  # trees grown on the same log-odds, on different rows; one at a time takes several times as many passes
LEAST_GAIN = 0.001  # share of the log-loss that counts as an improvement; less is noise of the row sampling
CUT_ROWS = 20_000  # rows whose values place the borders of the bins; the trees are grown on all rows
SMALL_PARTITION, LARGE_PARTITION = 20_000, 1_000_000
BLOCK = 1 << 16
# Errors, slopes and losses are counted in these fractions. A sum of slopes over a block stays below COUNT, so that one
# number holds it together with the number of rows.
ERROR_UNIT, SLOPE_UNIT, LOSS_UNIT = 2.0 ** -26, 2.0 ** -20, 2.0 ** -30
COUNT = 2.0 ** 36
TREES_KEPT = 100  # trees after which the rows are written, so that a lost partition is not computed from the start
BLOCK_SCHEMA = "checks binary, label binary, ids binary, codes binary"


@dataclass
class Growth:
    """A fitted model cut where the loss was lowest, and the validation log-loss after every tree."""

    model: GBTClassificationModel
    losses: list[float]

    @property
    def best(self) -> int:
        return self.model.getNumTrees - 1  # the first one only holds the base rate


@dataclass
class Block:
    """Some binned rows. `codes` has a line for every two features, whose bins share one number."""

    checks: np.ndarray  # True for validation rows
    label: np.ndarray
    ids: np.ndarray
    codes: np.ndarray
    margin: np.ndarray
    losses: Sequence[int] = ()


@dataclass
class Tree:
    """Nodes in breadth-first places: the children of i are 2i + 1 and 2i + 2. A leaf sends all rows to the left."""

    feature: np.ndarray
    cut: np.ndarray  # the last bin that goes left
    gain: np.ndarray
    weight: np.ndarray
    value: np.ndarray
    seed: int

    @staticmethod
    def empty(depth: int, bins: int, seed: int) -> Tree:
        size = 2 ** (depth + 1) - 1
        return Tree(np.zeros(size, np.int64), np.full(size, bins), *np.zeros((3, size)), seed)

    def is_split(self, node: int) -> bool:
        return self.gain[node] > 0


@dataclass(frozen=True)
class Task:
    """What is the same for every pass over the rows."""

    width: int  # number of features
    bins: int
    params: ML.BoostParams
    regression: bool = False


def best_round(losses: Sequence[float], patience: int) -> tuple[int, bool]:
    """The number of trees with the lowest loss so far, and whether `patience` trees since then brought no gain."""
    best = 0
    for i, loss in enumerate(losses):
        if loss < losses[best] * (1 - LEAST_GAIN):
            best = i
        elif i - best >= patience:
            return best + 1, True
    return best + 1, False


# ----------------------------------------------------------------------------- binned rows


def borders(values: np.ndarray, bins: int) -> np.ndarray:
    """Upper borders of all bins but the last: each frequent value has a bin of its own, the others share the rest evenly."""
    found, counts = np.unique(values, return_counts=True)
    if len(found) <= bins:
        last = np.arange(len(found) - 1)
    else:
        frequent = np.zeros(len(found), bool)
        while (more := counts * (bins - frequent.sum()) > counts[~frequent].sum()).sum() > frequent.sum():
            frequent = more
        filled = np.cumsum(np.where(frequent, 1, counts * (bins - frequent.sum()) / max(counts[~frequent].sum(), 1)))
        last = np.unique(np.searchsorted(filled, np.arange(1, bins) - 1e-6))
        last = last[last < len(found) - 1]
    return (found[last] + found[last + 1]) / 2


def _binned(cuts: list[np.ndarray], bins: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.ascontiguousarray(batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1).T)
        codes = np.zeros(((len(cuts) + 1) // 2, batch.num_rows), np.uint16)
        for i, (cut, value) in enumerate(zip(cuts, values)):
            codes[i // 2] += (np.searchsorted(cut, value) * (1 if i % 2 else bins)).astype(np.uint16)
        columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("checks", "label", "id")] + [codes]
        yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], ["checks", "label", "ids", "codes"])


def _blocks(margin: float, lines: int, rows: Iterable) -> Iterator[Block]:
    """The binned rows of a partition in few large blocks."""
    def joined(parts):
        checks, label, ids = (np.concatenate([np.frombuffer(p[i], kind) for p in parts]) for i, kind in enumerate((bool, float, np.int64)))
        codes = np.concatenate([np.frombuffer(p[3], np.uint16).reshape(lines, -1) for p in parts], axis=1)
        return Block(checks, label, ids.view(np.uint64), codes, np.full(len(label), margin))

    held, size = [], 0
    for row in rows:
        if held and size + len(row[0]) > BLOCK:
            yield joined(held)
            held, size = [], 0
        held.append(row)
        size += len(row[0])
    if held:
        yield joined(held)


# ----------------------------------------------------------------------------- passes over the rows


def _walk(codes: np.ndarray, tree: Tree, levels: int, bins: int) -> np.ndarray:
    """The node that each row reaches after some levels."""
    count = codes.shape[1]
    node, row, flat = np.zeros(count, np.int64), np.arange(count), codes.ravel()
    line, unit = tree.feature // 2 * count, np.where(tree.feature % 2, 1, bins)
    for _ in range(levels):
        place = flat.take(line.take(node) + row) // unit.take(node) % bins
        node = 2 * node + 1 + (place > tree.cut.take(node))
    return node


def _drawn(ids: np.ndarray, seed: int, share: float) -> np.ndarray:
    """The share of rows that a tree sees; depends on the rows' ids and the tree's seed alone."""
    mixed = (ids ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2 ** 64)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return (mixed >> np.uint64(11)).astype(float) < share * 2.0 ** 53


def _steps(block: Block, regression: bool) -> tuple[np.ndarray, np.ndarray]:
    """Error and slope of each row, in their units; the sum of errors over that of slopes is the step of a leaf."""
    if regression:  # a leaf steps by its mean error; both parts are halved to keep the slopes of a block below COUNT
        return np.rint((block.label - block.margin) / 2 / ERROR_UNIT), np.full(len(block.label), 0.5 / SLOPE_UNIT)
    p = 1 / (1 + np.exp(-block.margin))
    error = block.label - p
    # The mean of expected and observed curvature. A leaf then steps by 2 (q - p) / (q + p), close to log(q / p) for a churn rate q
    # and never beyond 2; the expected one alone steps by q / p - 1, which overshoots without end where churn is rare.
    slope = (p * (1 - p) + error * error) / 2
    return np.rint(error / ERROR_UNIT), np.maximum(np.rint(slope / SLOPE_UNIT), 1)


def _level_sums(task: Task, trees: list[Tree], slots: list[np.ndarray], level: int, blocks: Iterable[Block]) -> Iterator[np.ndarray]:
    """Errors, slopes and rows per wanted node, feature and bin over a partition. slots: a number for each wanted node, else -1."""
    bins, square, wanted = task.bins, task.bins ** 2, [int(s.max()) + 1 for s in slots]
    total = np.zeros((3, sum(wanted), task.width + task.width % 2, bins))
    for block in blocks:
        error, slope = _steps(block, task.regression)
        slope += COUNT
        first = 0
        for tree, slot, size in zip(trees, slots, wanted):
            if not size:
                continue
            place = slot.take(_walk(block.codes, tree, level, bins) - (2 ** level - 1))
            rows = np.flatnonzero((place >= 0) & ~block.checks & _drawn(block.ids, tree.seed, task.params.subsample))
            start, e, s = place[rows] * square, error[rows], slope[rows]
            mine = total[:, first:first + size]
            for i, codes in enumerate(block.codes):
                at = start + codes[rows]
                errors, both = (np.bincount(at, w, size * square).reshape(size, bins, bins) for w in (e, s))
                for feature, axis in ((2 * i, 2), (2 * i + 1, 1)):
                    counted = both.sum(axis)
                    count = np.floor(counted / COUNT)
                    mine[0, :, feature] += errors.sum(axis)
                    mine[1, :, feature] += counted - count * COUNT
                    mine[2, :, feature] += count
            first += size
    yield total[:, :, :task.width]


def _advanced(task: Task, trees: list[Tree], block: Block) -> Block:
    """The rows with the trees added to their log-odds, and the validation loss after each tree."""
    margin, losses = block.margin, []
    for tree in trees:
        margin = margin + task.params.step_size * tree.value.take(_walk(block.codes, tree, task.params.max_depth, task.bins))
        wrong = np.where(block.label > 0.5, -margin, margin)[block.checks]
        loss = np.maximum(wrong, 0) + np.log1p(np.exp(-np.abs(wrong)))  # large margins do not overflow
        losses.append(int(np.rint(loss / LOSS_UNIT).astype(np.int64).sum()))
    return replace(block, margin=margin, losses=losses)


# ----------------------------------------------------------------------------- trees


def _best_splits(sums: np.ndarray, task: Task, draw: np.random.Generator) -> tuple[np.ndarray, ...]:
    """Feature, last left bin and gain of the best split of each node; the gain is 0 where none is allowed."""
    left = sums.cumsum(-1)[..., :-1]
    right = sums.sum(-1, keepdims=True) - left
    tried = draw.random(left.shape[1:3]).argsort(-1).argsort(-1) < math.ceil(task.params.feature_fraction * task.width)
    allowed = (np.minimum(left[2], right[2]) >= max(task.params.min_rows_per_leaf, 1)) & tried[..., None]
    whole = sums.sum(-1, keepdims=True)

    def explained(part):
        return part[0] ** 2 / np.maximum(part[1], 1)

    gain = np.where(allowed, explained(left) + explained(right) - explained(whole), 0).reshape(len(left[0]), -1)
    best = gain.argmax(-1)
    return *np.divmod(best, task.bins - 1), np.maximum(gain[np.arange(len(best)), best], 0)


def _summed(rows: RDD, sums) -> np.ndarray:
    """The sums of all partitions; many partitions are added up on the executors first."""
    parts = rows.mapPartitions(sums)
    return parts.treeReduce(np.add) if rows.getNumPartitions() > 32 else reduce(np.add, parts.collect())


def _grown(rows: RDD, task: Task, seeds: Sequence[int]) -> list[Tree]:
    """Trees for the errors that the rows have now, one per seed, a level of all trees in each pass.

    Of two children only the one with fewer rows is summed; the other one is the rest of its parent.
    """
    depth, unit = task.params.max_depth, ERROR_UNIT / SLOPE_UNIT
    trees = [Tree.empty(depth, task.bins, seed) for seed in seeds]
    known: list[dict[int, np.ndarray]] = [{} for _ in trees]  # sums of the nodes of this level that may be split
    asked = [[(0, None, None)] for _ in trees]  # node to sum, its sibling, sums of their parent
    for level in range(depth):
        slots = [np.full(2 ** level, -1) for _ in trees]
        for slot, nodes in zip(slots, asked):
            for i, (node, _, _) in enumerate(nodes):
                slot[node - (2 ** level - 1)] = i
        if not any(asked):
            break
        sums = iter(np.moveaxis(_summed(rows, partial(_level_sums, task, trees, slots, level)), 1, 0))
        known = [{} for _ in trees]
        for found, nodes in zip(known, asked):
            for node, sibling, parent in nodes:
                found[node] = next(sums)
                if sibling is not None:
                    found[sibling] = parent - found[node]
        asked = [[] for _ in trees]
        for tree, found, more in zip(trees, known, asked):
            if not found:
                continue
            nodes = sorted(found)
            best = _best_splits(np.stack([found[n] for n in nodes], axis=1), task, np.random.default_rng([tree.seed, level]))
            for node, feature, cut, gain in zip(nodes, *best):
                mine = found[node][:, feature]
                whole, left = mine.sum(-1), mine[:, :cut + 1].sum(-1)
                if node == 0:
                    tree.value[0], tree.weight[0] = whole[0] / max(whole[1], 1) * unit, whole[1] * SLOPE_UNIT
                if not gain > 0:
                    continue
                tree.feature[node], tree.cut[node], tree.gain[node] = feature, cut, gain / whole[1] * unit ** 2
                children = (2 * node + 1, left), (2 * node + 2, whole - left)
                for child, part in children:
                    tree.value[child], tree.weight[child] = part[0] / part[1] * unit, part[1] * SLOPE_UNIT
                (few, small), (many, large) = sorted(children, key=lambda c: c[1][2])
                if large[2] >= 2 * task.params.min_rows_per_leaf:
                    more.append((few, many, found[node]))
    for tree in trees:  # rows go on to the left below a leaf
        for node in range(2 ** depth - 1):
            if not tree.is_split(node):
                tree.value[2 * node + 1] = tree.value[node]
    return trees


def _spark_model(base: float, trees: Sequence[Tree], step: float, cuts: list[np.ndarray], regression: bool = False
                 ) -> GBTClassificationModel | GBTRegressionModel:
    """Spark's boosted model that adds the trees' steps to the base, which is in log-odds for a classifier.

    The nodes keep their weight and gain, from which Spark takes the importance of features, but not their variance.
    """
    sc = SparkContext.getOrCreate()
    ml = sc._jvm.org.apache.spark.ml
    leaf, inner, threshold, member = ml.tree.LeafNode, ml.tree.InternalNode, ml.tree.ContinuousSplit, ml.regression.DecisionTreeRegressionModel
    calculator, double = sc._jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator, sc._jvm.double

    def stats(weight: float):
        values = sc._gateway.new_array(double, 3)
        values[0] = float(weight)
        return calculator(values, int(weight))

    def node(tree: Tree, i: int):
        value, known = float(tree.value[i]), stats(tree.weight[i])
        if not tree.is_split(i):
            return leaf(value, 0.0, known)
        feature = int(tree.feature[i])
        return inner(value, 0.0, float(tree.gain[i]), node(tree, 2 * i + 1), node(tree, 2 * i + 2),
                     threshold(feature, float(cuts[feature][tree.cut[i]])), known)

    members, shares = sc._gateway.new_array(member, len(trees) + 1), sc._gateway.new_array(double, len(trees) + 1)
    for i, root in enumerate([leaf(base, 0.0, stats(1.0)), *(node(tree, 0) for tree in trees)]):
        # Spark's boosted classifier takes twice its margin as log-odds
        members[i], shares[i] = member(root, len(cuts)), (step if i else 1.0) / (1 if regression else 2)
    if regression:
        return GBTRegressionModel(ml.regression.GBTRegressionModel(f"boosted_{len(trees)}", members, shares, len(cuts)))
    return GBTClassificationModel(ml.classification.GBTClassificationModel(f"boosted_{len(trees)}", members, shares, len(cuts), 2))


# ----------------------------------------------------------------------------- fitting


def _prepared(train: DataFrame, valid: DataFrame | None, spec: ML.FeatureSpec, label: str, params: ML.BoostParams, keys: Sequence[str],
              regression: bool = False) -> tuple[RDD, int, float, list[np.ndarray]]:
    """All rows binned and in memory, the number of validation rows, the base (log-odds, or the mean), and the borders of the bins."""
    def inputs(rows: DataFrame, checks: bool) -> DataFrame:
        return ML.tree_columns(rows, spec).select(
            F.lit(checks).alias("checks"), F.col(label).cast("double").alias("label"), F.xxhash64(*keys).alias("id"),
            F.array(*[f"{c}__x" for c in spec.names]).alias("x"))

    context, points = train.sparkSession.sparkContext, inputs(train, False)
    (count, total), checks = points.agg(F.count("label"), F.sum(F.rint(F.col("label") / ERROR_UNIT))).first(), 0 if valid is None else valid.count()
    if not count or valid is not None and not checks:
        raise ValueError("boosting needs training rows, and validation rows to end the growth")
    base = total * ERROR_UNIT / count
    if not regression:
        share = min(max(base, 1e-6), 1 - 1e-6)
        base = math.log(share / (1 - share))

    drawn = F.pmod(F.xxhash64("id", F.lit(params.seed)), F.lit(1_000_000)) < F.lit(math.ceil(1_000_000 * CUT_ROWS / count))
    seen = points.where(drawn).select("x").toArrow().column("x").combine_chunks()
    cuts = [borders(v, params.max_bins) for v in seen.flatten().to_numpy().reshape(len(seen), -1).T]
    parts = max(min(-(-(count + checks) // SMALL_PARTITION), context.defaultParallelism), -(-(count + checks) // LARGE_PARTITION))
    binned = (points if valid is None else points.unionByName(inputs(valid, True))).mapInArrow(partial(_binned, cuts, params.max_bins), BLOCK_SCHEMA)
    blocks = partial(_blocks, base, (len(cuts) + 1) // 2)
    return binned.repartition(parts).rdd.mapPartitions(blocks).persist(StorageLevel.MEMORY_AND_DISK), checks, base, cuts


def grow_boosted(train: DataFrame, valid: DataFrame, spec: ML.FeatureSpec, label: str = "churn",
                 params: ML.BoostParams = ML.BoostParams(), keys: Sequence[str] = ("sub_id", "snapshot_month")) -> Growth:
    """Add trees until `params.patience` of them in a row bring no lower log-loss on the validation rows.

    It also ends where no tree finds a split, as in tables with too few rows for two leaves. The model keeps the trees up
    to the lowest loss; there is no limit to their number. The same rows and seed give the same model.
    """
    ship_package(train.sparkSession)
    checkpoint_dir(train.sparkSession)
    rows, checks, base, cuts = _prepared(train, valid, spec, label, params, keys)
    task, trees, losses, done = Task(len(cuts), params.max_bins, params), [], [], False
    while not done:
        new = _grown(rows, task, [params.seed + len(trees) + i for i in range(TOGETHER)])
        trees += new
        after = rows.map(partial(_advanced, task, new)).persist(StorageLevel.MEMORY_AND_DISK)
        if len(trees) % TREES_KEPT == 0:
            after.checkpoint()
        losses += [sum(parts) * LOSS_UNIT / checks for parts in zip(*after.map(lambda block: block.losses).collect())]
        rows.unpersist()
        rows = after
        best, done = best_round(losses, params.patience)
        done = done or not any(tree.is_split(0) for tree in new)
    rows.unpersist()
    return Growth(_spark_model(base, trees[:best], params.step_size, cuts), losses)


def fit_boosted(train: DataFrame, spec: ML.FeatureSpec, label: str = "churn", params: ML.BoostParams = ML.BoostParams(),
                regression: bool = False, keys: Sequence[str] = ("sub_id", "snapshot_month")) -> GBTClassificationModel | GBTRegressionModel:
    """`params.max_iter` boosted trees, for tables without validation rows; the same rows and seed give the same model.

    A regression takes labels between -1 and 1.
    """
    ship_package(train.sparkSession)
    rows, _, base, cuts = _prepared(train, None, spec, label, params, keys, regression)
    task, trees, held = Task(len(cuts), params.max_bins, params, regression), [], [rows]
    while len(trees) < params.max_iter:
        new = _grown(held[-1], task, [params.seed + i for i in range(len(trees), min(len(trees) + TOGETHER, params.max_iter))])
        trees += new
        # kept by the first pass of the next trees, which still needs the rows before
        held.append(held[-1].map(partial(_advanced, task, new)).persist(StorageLevel.MEMORY_AND_DISK))
    for rows in held:
        rows.unpersist()
    return _spark_model(base, trees, params.step_size, cuts, regression)
