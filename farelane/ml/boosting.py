"""Boosted regression trees by histograms of blocks of rows.

Rows are cached as small bin numbers in blocks, with what their predictions
still miss. One pass per tree level adds up the blocks' histograms, which decide
all splits of the level. The rows themselves never move after the start.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from farelane.session import remove_workspace

BINS = 32
# Two features share one number, so that one pass counts both.
CELLS = BINS * BINS
# Most rows of a block, so that its temporary columns stay in a core's cache, and the fewest worth a pass.
BLOCK_ROWS = 1 << 17
LEAST_BLOCK_ROWS = 1 << 14

BLOCK_SCHEMA = "learning boolean, codes binary, labels binary"
# Partitions whose histograms are added up in one step, and rounds between saved copies of the rows.
DIRECT_PARTS = 64
SAVE_ROUNDS = 20


def split_points(values: np.ndarray) -> np.ndarray:
    """At most ``BINS`` - 1 thresholds between the values, with about as many values in each bin."""
    found, counts = np.unique(values, return_counts=True)
    between = found[:-1] / 2 + found[1:] / 2
    if len(found) > BINS:
        stride = len(values) / BINS
        below = np.cumsum(counts)
        nearest = np.abs(below[:-1, None] - stride * np.arange(1, BINS)).argmin(axis=0)
        between = between[np.unique(nearest)]
    return np.unique(between)


def binned(rows: DataFrame, points: list[np.ndarray], learning: bool, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` (a double column per feature, then the label) as blocks of bin numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, labels, size = [], [], 0
        for batch in batches:
            *features, label = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            pairs = np.zeros((len(points) + 1 >> 1, len(label)), np.uint16)
            for i, (values, edges) in enumerate(zip(features, points)):
                pairs[i >> 1] += (np.searchsorted(edges, values) * (1 if i & 1 else BINS)).astype(np.uint16)
            codes.append(pairs)
            labels.append(label)
            size += len(label)
            if size >= block_rows:
                yield block(codes, labels)
                codes, labels, size = [], [], 0
        if size:
            yield block(codes, labels)

    def block(codes: list[np.ndarray], labels: list[np.ndarray]) -> pa.RecordBatch:
        columns = [[learning], [np.concatenate(codes, axis=1).tobytes()], [np.concatenate(labels).tobytes()]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["learning", "codes", "labels"])

    return rows.mapInArrow(run, BLOCK_SCHEMA)


def spread(blocks: DataFrame, tasks: int) -> RDD:
    """The blocks dealt to so many tasks, in an order that doesn't depend on how they arrive, and cached."""
    ordered = blocks.repartition(tasks).rdd.mapPartitions(lambda found: [Block(*block) for block in sorted(map(tuple, found))])
    return ordered.persist(StorageLevel.MEMORY_AND_DISK)


@dataclass
class Tree:
    """Nodes in heap order: the children of node i are 2i + 1 and 2i + 2. A leaf's feature is -1."""

    feature: np.ndarray
    bin: np.ndarray
    value: np.ndarray
    rows: np.ndarray
    gain: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.feature).bit_length() - 1

    @classmethod
    def empty(cls, depth: int) -> Tree:
        nodes = (2 << depth) - 1
        return cls(np.full(nodes, -1), np.zeros(nodes, int), np.zeros(nodes), np.zeros(nodes), np.zeros(nodes))

    def bottom(self) -> np.ndarray:
        """The value at each place below the last level, where a leaf higher up stands for all places under it."""
        value = self.value.copy()
        for node in np.flatnonzero(self.feature[: len(value) >> 1] < 0).tolist():
            value[2 * node + 1 : 2 * node + 3] = value[node]
        return value[len(value) >> 1 :]

    def smaller(self, level: int) -> np.ndarray:
        """For each parent of a level, whether fewer rows went to its right child (1) or not (0)."""
        left, right = self.rows[(1 << level) - 1 : (2 << level) - 1].reshape(-1, 2).T
        return (right < left).astype(int)


class Block:
    """Some rows, and how far the prediction of each still is from its label."""

    def __init__(self, learning: bool, codes: bytes, missing: bytes):
        self.learning, self.packed, self.missing = learning, codes, np.frombuffer(missing)
        self.size = len(self.missing)
        self.codes = np.frombuffer(codes, np.uint16).reshape(-1, self.size)
        self.numbers: dict[int, np.ndarray] = {}

    def __reduce__(self):
        return Block, (self.learning, self.packed, self.missing.tobytes())

    def number(self, feature: int) -> np.ndarray:
        """The rows' bin numbers of one feature, in single bytes."""
        if feature not in self.numbers:
            pair = self.codes[feature >> 1]
            self.numbers[feature] = (pair & BINS - 1 if feature & 1 else pair >> BINS.bit_length() - 1).astype(np.uint8)
        return self.numbers[feature]

    def going(self, tree: Tree, level: int, places: np.ndarray, sides: np.ndarray) -> np.ndarray:
        """Which rows go from their place in a level to the left (0) or right (1) child, as ``sides`` has it for each place.

        Comparing all rows with one node at a time takes whole columns of bytes, which is
        much faster than looking up each row's own node.
        """
        first = (1 << level) - 1
        found, here, side = np.zeros(self.size, bool), np.empty(self.size, bool), np.empty(self.size, bool)
        for place in np.flatnonzero(tree.feature[first : 2 * first + 1] >= 0).tolist():
            compare = np.greater if sides[place] else np.less_equal
            compare(self.number(int(tree.feature[first + place])), int(tree.bin[first + place]), out=side)
            if level:
                side &= np.equal(places, place, out=here)
            found |= side
        return found

    def places(self, tree: Tree, level: int) -> np.ndarray:
        """How far from the left each row stands in a level."""
        places = np.zeros(self.size, np.min_scalar_type((1 << level) - 1))
        for above in range(level):
            right = self.going(tree, above, places, np.ones(1 << above, int))
            places <<= 1
            places |= right
        return places

    def after(self, tree: Tree, weight: float) -> Block:
        """The same rows once the tree counts in their predictions."""
        value = (weight * tree.bottom()).take(self.places(tree, tree.depth).astype(np.intp))
        return Block(self.learning, self.packed, (self.missing - value).tobytes())

    def histogram(self, tree: Tree | None, level: int) -> np.ndarray:
        """Rows and sums per smaller child of a level (or the root), feature and bin."""
        slots, missing, chosen = 1, self.missing, None
        if level:
            slots, places = 1 << level - 1, self.places(tree, level - 1)
            chosen = np.flatnonzero(self.going(tree, level - 1, places, tree.smaller(level)))
            at, missing = places.take(chosen).astype(np.intp) * CELLS, missing.take(chosen)
        found = np.empty((2, slots, 2 * len(self.codes), BINS))
        for pair, code in enumerate(self.codes):
            cell = code.astype(np.intp) if chosen is None else code.take(chosen) + at
            for total, weights in zip(found, (None, missing)):
                cells = np.bincount(cell, weights, slots * CELLS).reshape(slots, BINS, BINS)
                total[:, 2 * pair], total[:, 2 * pair + 1] = cells.sum(axis=2), cells.sum(axis=1)
        return found


@cache
def settle() -> None:
    """Spare a worker from searching its loaded modules for garbage after every task, which takes longer than a short task.

    Once per process is enough.
    """
    gc.freeze()


def counted(blocks: RDD, tree: Tree | None, level: int) -> tuple[np.ndarray, np.ndarray]:
    """The histogram of all learning rows, and squared error and number of the others (at the root)."""

    def run(found: Iterator[Block]) -> Iterator[tuple]:
        settle()
        total, errors = 0, np.zeros(2)
        for block in found:
            if block.learning:
                total = total + block.histogram(tree, level)
            elif not level:
                errors += block.missing @ block.missing, block.size
        yield total, errors

    add = lambda a, b: (a[0] + b[0], a[1] + b[1])
    found = blocks.mapPartitions(run)
    # A few small histograms are added up here, which spares every task a second round of pickling.
    return reduce(add, found.collect()) if blocks.getNumPartitions() <= DIRECT_PARTS else found.treeReduce(add)


def grow(blocks: RDD, root: np.ndarray, depth: int, splits: np.ndarray) -> Tree:
    """A tree on what the predictions still miss; ``splits`` has the number of thresholds of each feature."""
    tree, above = Tree.empty(depth), root
    possible = np.arange(BINS) < splits[:, None]
    for level in range(depth):
        first = (1 << level) - 1
        if level:
            # What isn't in the smaller child is in the other one.
            fewer = counted(blocks, tree, level)[0]
            others = above * (tree.feature[first >> 1 : first] >= 0)[:, None, None] - fewer
            right = tree.smaller(level)[:, None, None] == 1
            children = [np.where(right, others, fewer), np.where(right, fewer, others)]
            above = np.stack(children, axis=2).reshape(2, 1 << level, len(splits), BINS)
        rows, sums = above.cumsum(axis=3)
        n, total = rows[:, :1, -1:], sums[:, :1, -1:]
        if not level:
            tree.rows[0], tree.value[0] = n.item(), total.item() / n.item()
        with np.errstate(divide="ignore", invalid="ignore"):
            whole = total**2 / n
            gain = sums**2 / rows + (total - sums) ** 2 / (n - rows) - whole
            # A smaller gain is only what rounding leaves.
            useful = possible & (rows > 0) & (rows < n) & (gain > 1e-12 * whole)
        gain = np.where(useful, gain, 0.0).reshape(1 << level, -1)
        # Of splits that are equally good but for rounding, the first: sums may be added in any order.
        best = (gain >= gain.max(axis=1, keepdims=True) * (1 - 1e-9)).argmax(axis=1)
        for slot in np.flatnonzero(gain.max(axis=1) > 0).tolist():
            node = first + slot
            feature, at = divmod(int(best[slot]), BINS)
            tree.feature[node], tree.bin[node], tree.gain[node] = feature, at, gain[slot, best[slot]] / tree.rows[node]
            size, missed = rows[slot, feature, at], sums[slot, feature, at]
            for child, rest, part in ((2 * node + 1, size, missed), (2 * node + 2, n[slot, 0, 0] - size, total[slot, 0, 0] - missed)):
                tree.rows[child], tree.value[child] = rest, part / rest
        if (tree.feature[first : 2 * first + 1] < 0).all():
            break
    return tree


def boost(
    blocks: RDD, points: list[np.ndarray], rounds: int, rate: float, depth: int, stopped: Callable[[list[float]], bool] | None = None
) -> tuple[list[Tree], list[float]]:
    """The trees of all rounds, and after each the mean squared error on the rows that aren't for learning.

    ``stopped`` ends the training early, by the errors so far. The first tree
    counts in full and each later one ``rate`` times.
    """
    splits = np.array([len(edges) for edges in points] + [0] * (len(points) & 1))
    trees, curve, now, saved = [], [], blocks, None
    try:
        while True:
            root, (squares, n) = counted(now, None, 0)
            if trees:
                if before is not blocks:
                    before.unpersist()
                curve.append(float(squares / n) if n else float("nan"))
                if len(trees) >= rounds or stopped and stopped(curve):
                    return trees, curve
                if now.isCheckpointed():
                    if saved:
                        remove_workspace(SparkSession.active(), saved)
                    saved = now.getCheckpointFile()
            tree, weight, before = grow(now, root, depth, splits), rate if trees else 1.0, now
            trees.append(tree)
            now = before.map(lambda block, tree=tree, weight=weight: block.after(tree, weight)).persist(StorageLevel.MEMORY_AND_DISK)
            if len(trees) % SAVE_ROUNDS == 0:
                now.checkpoint()  # or each round would add to what a lost task has to repeat
    finally:
        if now is not blocks:
            now.unpersist()
        if saved:
            remove_workspace(SparkSession.active(), saved)


def as_model(trees: list[Tree], rate: float, points: list[np.ndarray]) -> GBTRegressionModel:
    """The trees as an MLlib model, which scores and is saved like any other."""
    gateway = SparkContext._active_spark_context._gateway
    spark = gateway.jvm.org.apache.spark
    regression, nodes = spark.ml.regression, spark.ml.tree
    leaf, inner, threshold = nodes.LeafNode, nodes.InternalNode, nodes.ContinuousSplit
    impurity, parsed = spark.mllib.tree.impurity.VarianceCalculator, spark.mllib.linalg.Vectors.parse

    def node(tree: Tree, at: int):
        n, value = float(tree.rows[at]), float(tree.value[at])
        stats = impurity(parsed(f"[{n!r},{n * value!r},{n * value * value!r}]").toArray(), int(n))
        feature = int(tree.feature[at])
        if feature < 0:
            return leaf(value, 0.0, stats)
        split = threshold(feature, float(points[feature][tree.bin[at]]))
        return inner(value, 0.0, float(tree.gain[at]), node(tree, 2 * at + 1), node(tree, 2 * at + 2), split, stats)

    found = gateway.new_array(regression.DecisionTreeRegressionModel, len(trees))
    weights = gateway.new_array(gateway.jvm.double, len(trees))
    for i, tree in enumerate(trees):
        found[i], weights[i] = regression.DecisionTreeRegressionModel(f"tree_{i}", node(tree, 0), len(points)), rate if i else 1.0
    return GBTRegressionModel(regression.GBTRegressionModel("fare_trees", found, weights, len(points)))
