"""Tree ensembles on small tables made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelflow.operators import models, trees


@pytest.fixture(scope="module")
def rows(spark):
    draws = np.random.default_rng(5)
    x = np.round(draws.random((600, 3)) * 20) / 20  # few enough values to be cut between all of them
    x[:, 1] = x[:, 1] > 0.9
    y = 50 * (x[:, 0] > 0.5) + 20 * x[:, 1] + draws.random(600)
    data = [(a.tolist(), float(b), i % 3 + 1) for i, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(data, "features array<double>, label double, fold int").checkpoint()


def test_a_split_is_the_best_of_all(spark):
    x, y = np.array([0, 0, 1, 2, 2, 3, 5, 5.0]), np.array([1, 2, 1, 2, 9, 8, 9, 30.0])
    table = spark.createDataFrame([([0.0, float(a)], float(b)) for a, b in zip(x, y)], "features array<double>, label double").coalesce(1)
    model = trees.fit_boosted(table, [None], trees=1, depth=1, least=2, subsample=1.0, step=0.1)[0]
    cost = {c: sum(((side - side.mean()) ** 2).sum() for side in (y[x <= c], y[x > c])) for c in (0.5, 1.5, 2.5, 4.0)}
    best = min(cost, key=cost.get)
    assert (model.feature[0, 0], model.cut[0, 0]) == (1, best)
    assert model.value[0] == pytest.approx([y[x <= best].mean(), y[x > best].mean()])


def test_blocks_of_rows_grow_the_same_trees_as_the_whole(rows):
    one, many = (trees.fit_boosted(rows.repartition(n), [1, None], 6, 3, 3, 1.0, 0.05) for n in (1, 4))
    x = np.array([r["features"] for r in rows.collect()])
    for whole, summed in zip(one, many):
        assert summed.score(x) == pytest.approx(whole.score(x), abs=1e-3)


@pytest.mark.parametrize("block", [100, 10_000])
@pytest.mark.parametrize("spec", [models.TreeSpec("random_forest", "forest", 30, 4, 2), models.TreeSpec("gradient_boosting", "boosting", 12, 3, 3, 0.8)])
def test_held_out_rows_are_predicted(spark, rows, monkeypatch, tmp_path, spec, block):
    monkeypatch.setattr(models, "ROWS_PER_FIT_TASK", block)
    assert [r["r2"] > 0.95 for r in models.tree_cv(spec, rows, 3).collect()] == [True] * 3
    model = models.fit_tree(spec, rows)
    assert [name for name, _ in models.importances(model, ["half", "rare", "noise"])] == ["half", "rare", "noise"]
    model.save(spark, str(tmp_path / "model"))
    again = trees.TreeEnsemble.load(spark, str(tmp_path / "model"))
    both = model.transform(rows).withColumn("again", again.predict(F.col("features")))
    assert both.where("prediction <> again").count() == 0


def test_the_driver_gets_five_numbers_a_node(rows, monkeypatch):
    sent = []
    kept = trees.Growth.trees

    def counted(self, keys, splits):
        def seen(level, known):
            found = splits(level, known)
            sent.append(sum(x.size for _, parts in found for x in parts))
            return found
        return kept(self, keys, seen)

    monkeypatch.setattr(trees.Growth, "trees", counted)
    trees.fit_forests(rows.repartition(3), [None], 5, 3, 2)
    assert len(sent) == 3 and all(n <= 5 * 5 * 2 ** level for level, n in enumerate(sent))


def test_every_tree_of_a_forest_counts_the_same_for_importance(rows):
    forest = trees.fit_forests(rows.coalesce(1), [None], 5, 3, 2)[0]
    assert forest.gain.sum(axis=1) == pytest.approx([1.0] * 5)


def test_flags_that_share_a_code_are_summed_apart():
    draws = np.random.default_rng(2)
    widths = np.array([32, 2, 2, 3, 2, 2, 7])
    ranges, label = np.stack([draws.integers(0, w, 400) for w in widths]), draws.random(400)
    codes = trees.Codes(widths)
    share = trees.Share(0, 0, 0, codes.of(ranges), label, np.zeros(400))
    growth = trees.Growth(2, 2, 1, [widths], [codes])
    split = np.array([3], np.int16), np.array([1], np.uint8), None  # rows above range 1 of the fourth feature go right
    (_, sums), = growth.sums(share, range(1), lambda share, tree: (np.ones(400), label), 1, {(0, 0): split})
    for node, rows in enumerate([ranges[3] <= 1, ranges[3] > 1]):
        for k, weights in enumerate([None, label[rows]]):
            plain = np.concatenate([np.bincount(x[rows], weights, w) for x, w in zip(ranges, widths)])
            assert sums[k, node] == pytest.approx(plain, rel=1e-5)
    assert len(share.codes) == 3


def test_boosting_starts_no_more_tasks_than_can_run_at_once(rows):
    at_once = rows.sparkSession.sparkContext.defaultParallelism
    grower = trees.Grower(rows.repartition(at_once), [1, 2, 3], 3, 2)
    assert grower.shares.getNumPartitions() == at_once
    assert grower.shares.count() == 3 * grower.blocks
    grower.shares.unpersist()
