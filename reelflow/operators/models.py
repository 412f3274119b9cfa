"""Revenue regressors: exact least squares, tree ensembles, splits, folds and metrics.

Least squares is solved from sufficient statistics: one grouped aggregate
sums x x' and x y per group (fold), with partial aggregation on every task,
and the small (d+1) x (d+1) system is solved on the driver.  Its size depends
on the feature count only, never on the rows.  All five cross-validation
fits come from the same single pass: a fold's training statistics are the
total minus the fold's own.

Tree ensembles grow from sums over all rows (``reelflow.operators.trees``).
Row order for contiguous folds and the exact-size test split comes from a distributed global index
(``reelflow.operators.ordering``).
"""

from __future__ import annotations

import importlib.util
import json
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.operators.ordering import with_global_index
from reelflow.operators.trees import TreeEnsemble, fit_boosted, fit_forests

SEED = 42
TEST_FRACTION = 0.2
N_FOLDS = 5


# --------------------------------------------------------------------------- ordering

def split_train_test(matrix: DataFrame, seed: int = SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Add ``split``: exactly ceil(test_fraction * n) rows 'test', the rest 'train'.

    Rows are ordered by a seeded hash of their content (then the content
    itself), so the assignment depends on neither partitioning nor input
    order.
    """
    n = matrix.count()
    n_test = math.ceil(test_fraction * n)
    h = F.xxhash64(F.lit(seed), "movie_id", "label", F.to_json("features"))
    indexed = with_global_index(matrix, [h, F.col("movie_id"), F.col("label"), F.col("features")])
    return indexed.withColumn("split", F.when(F.col("_idx") < n_test, "test").otherwise("train")).drop("_idx")


def contiguous_folds(matrix: DataFrame, k: int = N_FOLDS) -> DataFrame:
    """Add ``fold`` 1..k: contiguous blocks in (movie_id, label, features) order, sizes as even as possible."""
    n = matrix.count()
    q, r = divmod(n, k)
    indexed = with_global_index(matrix, [F.col("movie_id"), F.col("label"), F.col("features")])
    i = F.col("_idx")
    big = r * (q + 1)
    fold = F.when(i < big, F.floor(i / (q + 1)) + 1).otherwise(F.floor((i - big) / F.lit(max(q, 1))) + r + 1)
    return indexed.withColumn("fold", fold.cast("int")).drop("_idx")


# --------------------------------------------------------------------------- least squares

def _partial_gram(d: int, grouped: bool):
    """Per-partition sufficient statistics, one row per group seen in the partition."""
    width = 3 + 2 * d + d * d

    def run(batches):
        import numpy as np
        import pandas as pd
        acc = {}
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf["_g"].to_numpy() if grouped else np.zeros(len(pdf), dtype=np.int64)
            x_all = np.vstack(pdf["features"].to_numpy()).astype(float).reshape(len(pdf), d)
            y_all = pdf["label"].to_numpy(dtype=float)
            for key in np.unique(keys):
                sel = keys == key
                x, y = x_all[sel], y_all[sel]
                part = np.concatenate([[len(y), y.sum(), y @ y], x.sum(axis=0), x.T @ y, (x.T @ x).ravel()])
                acc[key] = acc.get(key, 0) + part
        if acc:
            yield pd.DataFrame({"_g": list(acc.keys()), "stats": [v.tolist() for v in acc.values()]})
    return run, width


def gram_by(df: DataFrame, d: int, group: str | None = None) -> dict:
    """Sufficient statistics per group: n, sum y, sum yy, sum x, X'y and X'X.

    Each partition reduces its rows with NumPy to one vector per group; the
    vectors are summed element-wise by a distributed grouped sum, so the
    driver receives one small vector per group whatever the row count.
    """
    grouped = group is not None
    run, width = _partial_gram(d, grouped)
    src = df.select((F.col(group) if grouped else F.lit(0)).cast("bigint").alias("_g"), "features", "label")
    partial = src.mapInPandas(run, "_g bigint, stats array<double>")
    sums = (partial.select("_g", F.posexplode("stats").alias("i", "v"))
            .groupBy("_g", "i").agg(F.sum("v").alias("v")))
    vectors = {}
    for r in sums.collect():
        vectors.setdefault(r["_g"], np.zeros(width))[r["i"]] = r["v"]
    out = {}
    for key, v in vectors.items():
        out[key if grouped else None] = {
            "n": int(round(v[0])), "sy": v[1], "syy": v[2], "sx": v[3:3 + d], "xy": v[3 + d:3 + 2 * d],
            "xx": v[3 + 2 * d:].reshape(d, d)}
    if not grouped and None not in out:
        out[None] = {"n": 0, "sy": 0.0, "syy": 0.0, "sx": np.zeros(d), "xy": np.zeros(d), "xx": np.zeros((d, d))}
    return out


def combine(stats: list[dict]) -> dict:
    keys = ("n", "sy", "syy", "sx", "xy", "xx")
    return {k: sum(s[k] for s in stats) for k in keys}


def solve_ols(s: dict, rcond: float = 1e-10) -> tuple[float, np.ndarray]:
    """Intercept and minimum-norm coefficients from sufficient statistics.

    Centering removes the intercept from the system; the centered
    covariance is scaled to unit diagonal before a pseudo-inverse, so exact
    collinearity (genre flags summing to the genre count) is dropped and
    the fitted values stay unique.
    """
    n = s["n"]
    d = len(s["sx"])
    if n == 0:
        return 0.0, np.zeros(d)
    mx = s["sx"] / n
    my = s["sy"] / n
    cxx = s["xx"] - n * np.outer(mx, mx)
    cxy = s["xy"] - n * mx * my
    scale = np.sqrt(np.clip(np.diag(cxx), 0, None))
    live = scale > 1e-12 * max(1.0, scale.max(initial=0.0))
    beta = np.zeros(d)
    if live.any():
        sl = scale[live]
        a = cxx[np.ix_(live, live)] / np.outer(sl, sl)
        b = cxy[live] / sl
        beta[live] = (np.linalg.pinv(a, rcond=rcond, hermitian=True) @ b) / sl
    return float(my - mx @ beta), beta


@dataclass
class LinearFit:
    """An ordinary least squares model over the ``features`` array."""
    intercept: float
    coefficients: list[float]
    names: list[str]

    name = "linear_regression"

    @classmethod
    def fit(cls, df: DataFrame, names: list[str]) -> "LinearFit":
        b0, beta = solve_ols(gram_by(df, len(names))[None])
        return cls(b0, [float(x) for x in beta], list(names))

    def predict(self, features: Column) -> Column:
        coef = F.array(*[F.lit(c) for c in self.coefficients])
        terms = F.zip_with(features, coef, lambda x, c: x * c)
        return F.aggregate(terms, F.lit(self.intercept), lambda acc, t: acc + t)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", self.predict(F.col("features")))

    def save(self, spark, path: str) -> None:
        doc = json.dumps({"intercept": self.intercept, "coefficients": self.coefficients, "names": self.names})
        spark.createDataFrame([(doc,)], "model string").coalesce(1).write.text(path)

    @classmethod
    def load(cls, spark, path: str) -> "LinearFit":
        doc = json.loads(spark.read.text(path).first()["value"])
        return cls(doc["intercept"], doc["coefficients"], doc["names"])


def ols_cv(folded: DataFrame, d: int) -> DataFrame:
    """Per fold: OLS fitted on the other folds and R^2 on the fold (one pass for the sums)."""
    per_fold = gram_by(folded, d, "fold")
    total = combine(list(per_fold.values()))
    rows = []
    for fold, s in per_fold.items():
        train = {k: total[k] - s[k] for k in total}
        b0, beta = solve_ols(train)
        rows.append((int(fold), float(b0), [float(x) for x in beta]))
    spark = folded.sparkSession
    coefs = spark.createDataFrame(rows, "fold int, b0 double, beta array<double>")
    terms = F.zip_with(F.col("features"), F.col("beta"), lambda x, c: x * c)
    pred = F.aggregate(terms, F.col("b0"), lambda acc, t: acc + t)
    scored = folded.join(F.broadcast(coefs), "fold").withColumn("prediction", pred)
    return fold_r2(scored)


# --------------------------------------------------------------------------- metrics

def fold_r2(scored: DataFrame) -> DataFrame:
    """fold, n_test and R^2 (around the fold's own mean; null for a constant label)."""
    e = F.col("label") - F.col("prediction")
    g = scored.groupBy("fold").agg(F.count(F.lit(1)).alias("n_test"), F.sum(e * e).alias("ss_res"),
                                   F.var_pop("label").alias("vp"))
    ss_tot = F.col("vp") * F.col("n_test")
    return g.select(F.col("fold").cast("int"), F.col("n_test").cast("bigint"),
                    F.when(ss_tot > 0, 1 - F.col("ss_res") / ss_tot).alias("r2"))


def with_cv_summary(per_fold: DataFrame) -> DataFrame:
    """Add the mean and population deviation of the non-null fold scores to every row."""
    w = Window.partitionBy()  # five rows
    return per_fold.select("fold", "n_test", "r2", F.avg("r2").over(w).alias("r2_mean"),
                           F.stddev_pop("r2").over(w).alias("r2_std"))


def regression_metrics(scored: DataFrame) -> DataFrame:
    """One row: MAE, RMSE and R^2 (null for a constant label) of unclamped predictions."""
    e = F.col("prediction") - F.col("label")
    m = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"),
                   F.sqrt(F.avg(e * e)).alias("rmse"), F.sum(e * e).alias("ss_res"),
                   F.var_pop("label").alias("vp"))
    ss_tot = F.col("vp") * F.col("n")
    return m.select("mae", "rmse", F.when(ss_tot > 0, 1 - F.col("ss_res") / ss_tot).alias("r2_test"))


# --------------------------------------------------------------------------- trees

def as_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("fvec", array_to_vector("features"))


@dataclass
class TreeSpec:
    """A tree-ensemble learner and its sizes, the same for every input."""
    name: str
    kind: str
    trees: int
    depth: int
    min_leaf: int
    subsample: float = 1.0
    step: float = 0.1

    def fits(self, rows: DataFrame, held_out: list[int | None]) -> list[TreeEnsemble]:
        """A model for each entry of ``held_out``, fitted on the rows outside that fold (None: on all rows)."""
        if self.kind == "forest":
            return fit_forests(rows, held_out, self.trees, self.depth, self.min_leaf)
        return fit_boosted(rows, held_out, self.trees, self.depth, self.min_leaf, self.subsample, self.step)


# Learner sizes: trees, depth, least rows per leaf.  Boosting weights its
# first tree 1 and fits later ones to twice the residual, so a step of 0.05
# tracks a learning rate of 0.1.
RANDOM_FOREST = TreeSpec("random_forest", "forest", 100, 10, 2)
GRADIENT_BOOSTING = TreeSpec("gradient_boosting", "boosting", 200, 5, 3, 0.8, 0.05)


@dataclass
class RegularizedSpec:
    """Boosted trees with penalties on leaf weights, fitted by the optional xgboost package."""
    name: str = "regularized_boosting"
    trees: int = 300
    depth: int = 6
    rate: float = 0.1
    sampled: float = 0.8
    l1: float = 0.1
    l2: float = 1.0
    min_child_weight: float = 3

    def estimator(self):
        from xgboost.spark import SparkXGBRegressor
        return SparkXGBRegressor(features_col="fvec", label_col="label", n_estimators=self.trees, max_depth=self.depth,
                                 learning_rate=self.rate, subsample=self.sampled, colsample_bytree=self.sampled,
                                 reg_alpha=self.l1, reg_lambda=self.l2, min_child_weight=self.min_child_weight,
                                 random_state=SEED)


def regularized_boosting_available() -> bool:
    """Whether a regularized boosting learner for Spark can be imported."""
    return importlib.util.find_spec("xgboost") is not None


# Every task of a tree fit sends sums for each node, feature and bin, so what a
# fit shuffles grows with its tasks, whatever rows they hold.
ROWS_PER_FIT_TASK = 200_000


def dealt_for_fit(train: DataFrame) -> DataFrame:
    """The rows in as many partitions as their number calls for, however many files or tasks they come from."""
    tasks = math.ceil(train.count() / ROWS_PER_FIT_TASK)
    return train.repartition(tasks) if tasks > 1 else train.coalesce(1)


def fit_tree(spec: TreeSpec | RegularizedSpec, train: DataFrame):
    if isinstance(spec, TreeSpec):
        return spec.fits(dealt_for_fit(train), [None])[0]
    return spec.estimator().fit(as_vectors(dealt_for_fit(train)))


def tree_predict(model, df: DataFrame) -> DataFrame:
    if isinstance(model, TreeEnsemble):
        return model.transform(df)
    return model.transform(as_vectors(df)).drop("fvec")


def tree_cv(spec: TreeSpec | RegularizedSpec, folded: DataFrame, k: int = N_FOLDS, parallelism: int = N_FOLDS) -> DataFrame:
    """Per fold: the learner fitted on the other folds, R^2 on the fold.

    The folds' trees grow in the same Spark jobs.  Fits of an outside learner
    are independent jobs submitted from a thread pool, so the scheduler runs
    them side by side on the cluster.
    """
    folds = range(1, k + 1)
    grown = dict(zip(folds, spec.fits(dealt_for_fit(folded), list(folds)))) if isinstance(spec, TreeSpec) else {}

    def one(fold):
        model = grown.get(fold) or fit_tree(spec, folded.where(F.col("fold") != fold))
        return fold_r2(tree_predict(model, folded.where(F.col("fold") == fold))).collect()

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = [r for part in pool.map(one, folds) for r in part]
    return folded.sparkSession.createDataFrame(rows, "fold int, n_test bigint, r2 double")


def importances(model, names: list[str]) -> list[tuple[str, float]]:
    """Each feature's share of the trees' gain, largest first."""
    if hasattr(model, "get_feature_importances"):  # xgboost names used features f0, f1, ...
        gains = model.get_feature_importances(importance_type="gain")
        whole = sum(gains.values()) or 1.0
        vec = [gains.get(f"f{i}", 0.0) / whole for i in range(len(names))]
    else:
        vec = model.importances()
    return sorted(((names[i], float(vec[i])) for i in range(len(names))), key=lambda t: (-t[1], t[0]))

