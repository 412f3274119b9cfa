"""Forests and boosted trees, grown a level at a time from sums over all rows.

Every feature is cut into a few ranges of values.  Rows are dealt to blocks; at
each level a block sums its rows' labels by node, feature and range, Spark adds
up the blocks' sums and picks every node's best split.  The driver receives
splits, whose number depends on the trees and not on the rows.  All
cross-validation fits of a learner grow side by side in the same jobs.  Rows
that fit in one block need no adding up: their trees grow within its task.

Neighbouring features of few ranges, such as flags, are kept as one code, so
they are summed in one go; a small table takes the sums apart again.

A tree is a full binary tree kept by level.  A node that isn't worth a split
sends all its rows left, so every row ends on the last level.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.session import shared_dir

RANGES = 32
SAMPLED_ROWS = 20_000  # rows that tell where to cut a feature into ranges
TREES_PER_TASK = 25
REDUCED_BYTES = 64 << 20  # sums that one task adds up
ROUNDS_PER_CHECKPOINT = 50
NO_SPLIT = 255  # above every range, so that no row goes right


def leaves(values: np.ndarray, line: np.ndarray, right: Callable[[np.ndarray, np.ndarray], np.ndarray], depth: int) -> np.ndarray:
    """The place on level ``depth`` that each row reaches.

    An inner node looks at its ``line`` of ``values``; ``right`` tells for nodes and values which go right.
    """
    n = values.shape[1]
    flat, row, node = values.ravel(), np.arange(n), np.zeros(n, np.int64)
    start = line.astype(np.int64) * n
    for level in range(depth):
        at = node + (2 ** level - 1)
        node = 2 * node + right(at, flat[start[at] + row])
    return node


@dataclass
class TreeEnsemble:
    """Fitted trees: per tree its weight, each inner node's feature and cut, the last level's values, the features' gains."""
    weight: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The prediction for every line of ``x``."""
        values, depth = np.ascontiguousarray(x.T), self.value.shape[1].bit_length() - 1
        total = np.zeros(len(x))
        for weight, feature, cut, value in zip(self.weight, self.feature, self.cut, self.value):
            total += weight * value[leaves(values, feature, lambda at, x, cut=cut: x > cut[at], depth)]
        return total

    def predict(self, features: Column) -> Column:
        def run(batch: pd.Series) -> pd.Series:
            return pd.Series(self.score(np.stack(batch.to_numpy()).astype(float)) if len(batch) else [], dtype=float)
        return F.pandas_udf(run, "double")(features)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", self.predict(F.col("features")))

    def importances(self) -> np.ndarray:
        """Each feature's share of the trees' gains."""
        shares = self.gain.sum(axis=0)
        return shares / (shares.sum() or 1.0)

    def save(self, spark, path: str) -> None:
        rows = [(i, *(x.tolist() for x in tree)) for i, tree in enumerate(zip(self.weight, self.feature, self.cut, self.value, self.gain))]
        spark.createDataFrame(rows, "tree int, weight double, feature array<int>, cut array<double>, value array<double>, "
                                    "gain array<double>").coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark, path: str) -> "TreeEnsemble":
        rows = spark.read.parquet(path).orderBy("tree").collect()
        return cls(*(np.array([r[c] for r in rows]) for c in ("weight", "feature", "cut", "value", "gain")))


def feature_cuts(values: np.ndarray) -> np.ndarray:
    """Where to cut a feature: between all its values if they are few, else into ranges of about as many rows."""
    found, counts = np.unique(values, return_counts=True)
    middles = (found[:-1] + found[1:]) / 2
    if len(middles) < RANGES:
        return middles
    below = np.cumsum(counts)[:-1]
    wanted = np.arange(1, RANGES) * len(values) / RANGES
    return middles[np.unique(np.abs(below[:, None] - wanted).argmin(axis=0))]


def best_splits(parts: list[np.ndarray], widths: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Per node the feature, range and gain of the split that lowers squared error most, and the means left and right.

    ``parts`` hold row counts and label sums by node and by range, the features' ranges side by side.
    """
    total = np.sum(parts, axis=0, dtype=float)
    last = np.cumsum(widths) - 1
    owner = np.repeat(np.arange(len(widths)), widths)
    running = np.cumsum(total, axis=2)
    before = np.concatenate([np.zeros((*total.shape[:2], 1)), running[:, :, last[:-1]]], axis=2)
    left = running - before[:, :, owner]
    right = running[:, :, last[owner]] - running
    n, s = running[:, :, last[0]]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - (s ** 2 / n)[:, None]
        gain = np.where((left[0] >= least) & (right[0] >= least) & (gain > 0), gain, 0.0)
        best = gain.argmax(axis=1)
        node = np.arange(len(best))
        split = gain[node, best] > 0
        mean = np.where(n > 0, s / n, 0.0)
        means = [np.where(split, side[1, node, best] / side[0, node, best], mean) for side in (left, right)]
    place = best - (last - widths + 1)[owner[best]]
    return np.where(split, owner[best], 0), np.where(split, place, NO_SPLIT), gain[node, best], *means


class Codes:
    """How one fit's ranges are kept: neighbouring features share a code while it has at most ``RANGES`` values."""

    def __init__(self, widths: np.ndarray):
        self.groups: list[list[int]] = []  # the features of each code
        for feature, width in enumerate(widths):
            if self.groups and np.prod(widths[self.groups[-1]]) * width <= RANGES:
                self.groups[-1].append(feature)
            else:
                self.groups.append([feature])
        self.widths = [widths[group] for group in self.groups]
        self.line = np.repeat(np.arange(len(self.groups)), [len(group) for group in self.groups])
        self.ranges = np.zeros((len(widths), RANGES), np.uint8)  # by feature and code
        self.parts = []  # per code: which ranges it stands for, the features' ranges side by side
        for group, own in zip(self.groups, self.widths):
            ranges = np.unravel_index(np.arange(np.prod(own)), own)
            self.ranges[group, :len(ranges[0])] = ranges
            self.parts.append(np.concatenate([np.eye(width)[x] for width, x in zip(own, ranges)], axis=1))

    def of(self, ranges: np.ndarray) -> np.ndarray:
        return np.stack([np.ravel_multi_index(ranges[group], own) for group, own in zip(self.groups, self.widths)]).astype(np.uint8)

    def leaves(self, codes: np.ndarray, feature: np.ndarray, cut: np.ndarray, depth: int) -> np.ndarray:
        right = (self.ranges[feature] > cut[:, None]).ravel()
        return leaves(codes, self.line[feature], lambda at, code: right[at * RANGES + code], depth)


@dataclass
class Share:
    """The rows of one block that one fit learns from, for some of its trees."""
    fit: int
    part: int
    block: int
    codes: np.ndarray
    label: np.ndarray
    prediction: np.ndarray

    def draws(self, tree: int) -> np.random.Generator:
        return np.random.default_rng([self.block, self.fit, tree])


# gives each row's weight in a tree, and the labels the tree learns
Task = Callable[[Share, int], tuple[np.ndarray, np.ndarray]]


def open_nodes(cut: np.ndarray, level: int) -> np.ndarray:
    """Which nodes of a level came from a split; the others hold no rows or weren't worth one."""
    return np.repeat(cut[2 ** (level - 1) - 1:] != NO_SPLIT, 2) if level else np.ones(1, bool)


@dataclass
class Growth:
    """How trees grow: their depth, least rows a leaf, and each fit's number of ranges by feature."""
    depth: int
    least: int
    parts: int
    widths: list[np.ndarray]
    codes: list[Codes]

    def sums(self, share: Share, trees: range, task: Task, level: int, known: dict):
        """Row counts and label sums of a share by open node and range, for each of its trees."""
        for tree in trees[share.part::self.parts]:
            feature, cut, _ = known[share.fit, tree]
            still = open_nodes(cut, level)
            nodes = int(still.sum())
            if not nodes:
                continue
            weight, label = task(share, tree)
            codes = self.codes[share.fit]
            place = codes.leaves(share.codes, feature, cut, level)
            used = np.flatnonzero((weight > 0) & still[place])
            weight = weight[used].astype(float)
            label = label[used] * weight
            start = (np.cumsum(still) - 1)[place[used]] * RANGES
            found, cell = [], np.empty_like(start)
            for own, parts in zip(share.codes[:, used], codes.parts):
                np.add(start, own, out=cell)
                found.append([np.bincount(cell, w, nodes * RANGES).reshape(nodes, RANGES)[:, :len(parts)] @ parts for w in (weight, label)])
            yield (share.fit, tree), np.concatenate(found, axis=2).astype(np.float32)

    def best(self, key: tuple[int, int], parts: list[np.ndarray]) -> tuple:
        return key, best_splits(parts, self.widths[key[0]], self.least)

    def trees(self, keys: list[tuple[int, int]], splits: Callable[[int, dict], Iterable]) -> dict:
        """Per fit and tree the inner nodes' features, ranges and gains and the last level's values; ``splits`` finds a level's."""
        grown = {key: [np.zeros(0, t) for t in (np.int16, np.uint8, float)] for key in keys}
        value = {key: np.zeros(1) for key in keys}
        for level in range(self.depth):
            found = dict(splits(level, grown))
            for key in keys:
                still = open_nodes(grown[key][1], level)
                value[key] = np.repeat(value[key], 2)
                level_of = [np.full(len(still), x) for x in (0, NO_SPLIT, 0.0)]
                if key in found:
                    *new, left, right = found[key]
                    for held, known in zip(level_of, new):
                        held[still] = known
                    value[key][np.repeat(still, 2)] = np.stack([left, right], axis=1).ravel()
                grown[key] = [np.append(held, new.astype(held.dtype)) for held, new in zip(grown[key], level_of)]
        return {key: (*grown[key], value[key]) for key in keys}

    def within(self, share: Share, trees: range, task: Task) -> dict:
        """The trees of a share that holds all rows of its fit."""
        return self.trees([(share.fit, tree) for tree in trees[share.part::self.parts]], lambda level, known: (
            self.best(key, [found]) for key, found in self.sums(share, trees, task, level, known)))


class Grower:
    """Grows trees of several fits at once; fit i learns from the rows outside fold ``held_out[i]``."""

    def __init__(self, blocks: DataFrame, held_out: list[int | None], depth: int, least: int, parts: int = 1):
        spark = blocks.sparkSession
        shared_dir(spark)
        own = [-1 if fold is None else fold for fold in held_out]
        rows = blocks.select("features", F.col("label").cast("double"), (F.col("fold") if "fold" in blocks.columns else F.lit(0)).alias("fold")).persist()
        n = rows.count()
        sample = rows.sample(min(1.0, SAMPLED_ROWS / max(n, 1)), seed=len(own)).select("features", "fold").collect()
        x, folds = np.array([r["features"] for r in sample]), np.array([r["fold"] for r in sample])
        if any(not (folds != fold).any() for fold in own):
            raise ValueError("no rows to learn from")
        cuts = [[feature_cuts(values) for values in x[folds != fold].T] for fold in own]
        widths = [np.array([len(c) + 1 for c in fit]) for fit in cuts]
        codes = [Codes(fit) for fit in widths]
        self.cuts, self.growth = cuts, Growth(depth, least, parts, widths, codes)

        def pack(batches):
            held = [b for b in batches if len(b)]
            if held:
                b = pd.concat(held)
                yield pd.DataFrame({"x": [np.stack(b["features"].to_numpy()).astype(float).tobytes()],
                                    "y": [b["label"].to_numpy(float).tobytes()], "fold": [b["fold"].to_numpy(np.int64).tobytes()]})

        def shares(block, packed):
            for r in packed:
                y, folds = np.frombuffer(r["y"]), np.frombuffer(r["fold"], np.int64)
                x = np.frombuffer(r["x"]).reshape(len(y), -1)
                for fit, fold in enumerate(own):
                    mine = folds != fold
                    kept = codes[fit].of(np.stack([np.searchsorted(c, v) for c, v in zip(cuts[fit], x[mine].T)]))
                    for part in range(parts):
                        yield (block * len(own) + fit) * parts + part, Share(fit, part, block, kept, y[mine], np.zeros(mine.sum()))

        self.blocks = rows.rdd.getNumPartitions()
        packed = rows.mapInPandas(pack, "x binary, y binary, fold binary").rdd.mapPartitionsWithIndex(shares)
        tasks = self.blocks * len(own) * parts
        if self.blocks > 1 and parts == 1:  # a level is soon summed, so starting more tasks than can run at once costs more than it gains
            tasks = min(tasks, spark.sparkContext.defaultParallelism)
        self.shares = packed.partitionBy(tasks, int).values().persist(StorageLevel.MEMORY_AND_DISK)
        self.shares.count()
        rows.unpersist()

    def grow(self, shares: RDD, trees: range, task: Task) -> dict:
        """The trees of every fit, level by level, from the sums of all blocks."""
        growth = self.growth
        keys = [(fit, tree) for fit in range(len(self.cuts)) for tree in trees]

        def splits(level, known):
            size = len(keys) * self.blocks * 2 ** level * int(growth.widths[0].sum()) * 8
            tasks = min(len(keys), max(shares.context.defaultParallelism, math.ceil(size / REDUCED_BYTES)))
            return shares.flatMap(lambda share: growth.sums(share, trees, task, level, known)).groupByKey(tasks).map(
                lambda found: growth.best(found[0], list(found[1]))).collect()

        return growth.trees(keys, splits)

    def ensemble(self, fit: int, trees: list[tuple], weights: list[float]) -> TreeEnsemble:
        """The fitted trees with cuts in the features' own units."""
        feature, place, gain, value = (np.stack(x) for x in zip(*trees))
        table = np.full((len(self.cuts[fit]), NO_SPLIT + 1), np.inf)
        for line, cuts in zip(table, self.cuts[fit]):
            line[:len(cuts)] = cuts
        gains = np.stack([np.bincount(f, g, len(table)) for f, g in zip(feature, gain)])
        return TreeEnsemble(np.array(weights), feature, table[feature, place], value, gains)


def fit_forests(blocks: DataFrame, held_out: list[int | None], trees: int, depth: int, least: int) -> list[TreeEnsemble]:
    """A forest for each fold held out: every tree learns from rows drawn with replacement."""
    grower = Grower(blocks, held_out, depth, least, math.ceil(trees / TREES_PER_TASK))
    growth, every = grower.growth, range(trees)

    def drawn(share, tree):
        return share.draws(tree).poisson(1.0, len(share.label)), share.label

    if grower.blocks == 1:
        grown = dict(grower.shares.flatMap(lambda share: growth.within(share, every, drawn).items()).collect())
    else:
        grown = grower.grow(grower.shares, every, drawn)
    grower.shares.unpersist()
    forests = [grower.ensemble(fit, [grown[fit, tree] for tree in every], [1 / trees] * trees) for fit in range(len(held_out))]
    for forest in forests:  # every tree counts the same, whatever rows it drew
        whole = forest.gain.sum(axis=1, keepdims=True)
        forest.gain = forest.gain / np.where(whole > 0, whole, 1.0)
    return forests


def fit_boosted(blocks: DataFrame, held_out: list[int | None], trees: int, depth: int, least: int, subsample: float,
                step: float) -> list[TreeEnsemble]:
    """Boosted trees for each fold held out: the first tree learns the labels, each later one twice what is still missing."""
    grower = Grower(blocks, held_out, depth, least)
    growth, shares, weights = grower.growth, grower.shares, [1.0] + [step] * (trees - 1)

    def missing(share, tree):
        return share.draws(tree).random(len(share.label)) < subsample, 2 * (share.label - share.prediction) if tree else share.label

    def add(share, tree, grown):
        feature, cut, _, value = grown[share.fit, tree]
        share.prediction = share.prediction + weights[tree] * value[growth.codes[share.fit].leaves(share.codes, feature, cut, depth)]
        return share

    def rounds(share):
        for tree in range(trees):
            grown = growth.within(share, range(tree, tree + 1), missing)
            add(share, tree, grown)
            yield from grown.items()

    if grower.blocks == 1:
        fitted = dict(shares.flatMap(rounds).collect())
    else:
        older, fitted = None, {}
        for tree in range(trees):
            grown = grower.grow(shares, range(tree, tree + 1), missing)
            fitted |= grown
            if older:
                older.unpersist()
            older, shares = shares, shares.map(lambda share, tree=tree, grown=grown: add(share, tree, grown)).persist(StorageLevel.MEMORY_AND_DISK)
            if tree % ROUNDS_PER_CHECKPOINT == ROUNDS_PER_CHECKPOINT - 1:
                shares.checkpoint()  # keeps the chain of rounds short
        older.unpersist()
    shares.unpersist()
    return [grower.ensemble(fit, [fitted[fit, tree] for tree in range(trees)], weights) for fit in range(len(held_out))]
