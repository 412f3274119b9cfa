"""Feature and model jobs: features, matrix, split, regressors, comparison, predictions.

A training run fits the feature model and all regressors once and stores
them, with the comparison table and a summary, in a model registry folder
under the shared folder.  Scoring jobs load the stored best model instead of
training again; ``train_models`` always refits and replaces the stored run.
"""

from __future__ import annotations

import json
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.operators import features as feat
from reelflow.operators import models
from reelflow.plans.common import catalog_table, input_fingerprint, registered_table, scored_films, write_table
from reelflow.plans.enrichment import ENRICHED_INPUTS
from reelflow.session import new_output_dir, shared_dir
from reelflow.sources.tables import read_stored

log = logging.getLogger("reelflow")

MIN_TRAINING_ROWS = 30
TOP_IMPORTANCES = 15
TOP_COEFFICIENTS = 20
MODEL_ORDER = ("linear_regression", "random_forest", "gradient_boosting", "regularized_boosting")
# where 'the model' is looked for after the best one
LOAD_ORDER = ("regularized_boosting", "gradient_boosting", "random_forest", "linear_regression")
TREE_SPECS = {models.RANDOM_FOREST.name: models.RANDOM_FOREST,
              models.GRADIENT_BOOSTING.name: models.GRADIENT_BOOSTING}


def tree_specs() -> dict[str, models.TreeSpec | models.RegularizedSpec]:
    """The tree learners that can be fitted here; regularized boosting needs its package."""
    optional = [models.RegularizedSpec()] if models.regularized_boosting_available() else []
    return TREE_SPECS | {spec.name: spec for spec in optional}


# --------------------------------------------------------------------------- features

def scored_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue column plus sentiment scores, stored once per version of its inputs."""
    return registered_table(spark, data_dir, "scored_catalog", ENRICHED_INPUTS,
                            lambda: scored_films(spark, data_dir))


@dataclass
class FeatureSet:
    model: feat.FeatureModel
    features: DataFrame
    names: list[str]


def build_features(spark: SparkSession, data_dir: str, save_to: str | None = None) -> FeatureSet:
    films = scored_catalog_table(spark, data_dir)
    model = feat.FeatureModel.fit(films)
    if save_to:
        model.save(save_to)
    table = write_table(spark, model.transform(films).select(*feat.FEATURE_COLUMNS), "features")
    return FeatureSet(model, table, feat.feature_names(model.genres))


def matrix_of(fs: FeatureSet) -> DataFrame:
    m = feat.feature_matrix(fs.features, fs.model.genres)
    return m


def feature_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features for every enriched film; the fitted vocabulary and lookups are saved."""
    fs = build_features(spark, data_dir, save_to=new_output_dir(spark, "feature_model"))
    return fs.features


def genre_onehot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-genre dummies with the first level dropped; the vocabulary is saved."""
    rows, kept, dropped = feat.primary_genre_onehot(catalog_table(spark, data_dir))
    spark.createDataFrame([(g,) for g in kept], "genre string").coalesce(1).write \
        .parquet(new_output_dir(spark, "genre_onehot_vocabulary"))
    return rows


def scale_params_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaling parameters of budget and revenue, saved in the registry of the models they go with."""
    params = feat.scale_params(catalog_table(spark, data_dir))
    return write_table(spark, params, "scale_params",
                       f"{registry_root(spark, data_dir)}/scale_params-{uuid.uuid4().hex[:12]}")


def feature_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-ready matrix: ordered features and the revenue label, complete rows only."""
    fs = build_features(spark, data_dir)
    matrix = write_table(spark, matrix_of(fs), "feature_matrix")
    n = matrix.count()
    log.info("feature names: %s", fs.names)
    if n < MIN_TRAINING_ROWS:
        log.warning("only %d complete rows for training", n)
    return matrix


def train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 80/20 split of the feature matrix."""
    return models.split_train_test(matrix_of(build_features(spark, data_dir))).select("movie_id", "split")


def linear_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fitted values over the whole feature matrix."""
    fs = build_features(spark, data_dir)
    matrix = matrix_of(fs)
    fit = models.LinearFit.fit(matrix, fs.names)
    return fit.transform(matrix).select("movie_id", "label", "prediction")


def coefficient_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linear model's coefficients by absolute size, top 20."""
    fs = build_features(spark, data_dir)
    fit = models.LinearFit.fit(matrix_of(fs), fs.names)
    rows = sorted(zip(fit.names, fit.coefficients), key=lambda t: (-abs(t[1]), t[0]))[:TOP_COEFFICIENTS]
    return spark.createDataFrame([(n, c, abs(c), i + 1) for i, (n, c) in enumerate(rows)],
                                 "feature string, coefficient double, abs_coefficient double, rank int")


def cross_validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold R^2 of least squares on contiguous folds, with mean and population deviation."""
    fs = build_features(spark, data_dir)
    folded = models.contiguous_folds(matrix_of(fs))
    return models.with_cv_summary(models.ols_cv(folded, len(fs.names))).orderBy("fold")


# --------------------------------------------------------------------------- training run

CATALOG_RUN = "catalog"  # models of the scored catalogue, which the scoring jobs use


def registry_root(spark: SparkSession, data_dir: str, kind: str = CATALOG_RUN) -> str:
    """The registry of one kind of training run over one version of the inputs: a folder per run, plus a run log.

    New input files or code start a new registry, so a model never meets rows
    or a split it wasn't made for.
    """
    key = input_fingerprint(spark, data_dir, ENRICHED_INPUTS)
    return f"{shared_dir(spark).rstrip('/')}/model_registry/{kind}-{key}"


def registry_dir(spark: SparkSession, data_dir: str) -> str | None:
    """The newest completed training run's folder, or None.

    Runs are only ever added: a run is listed in the append-only run log
    after all its files are written, so a run cut short is never picked.
    """
    log_df = read_stored(spark, f"{registry_root(spark, data_dir)}/runs")
    if log_df is None:
        return None
    newest = log_df.orderBy(F.col("finished_at").desc(), F.col("path").desc()).first()
    return newest["path"] if newest else None


@dataclass
class TrainingRun:
    names: list[str]
    genres: list[str]
    fitted: dict = field(default_factory=dict)
    comparison: DataFrame | None = None
    best: str = "linear_regression"
    skipped: list[str] = field(default_factory=list)
    path: str | None = None

    def predict(self, model_name: str, df: DataFrame) -> DataFrame:
        m = self.fitted[model_name]
        if isinstance(m, models.LinearFit):
            return m.transform(df)
        return models.tree_predict(m, df)


def _score_row(name: str, scored_test: DataFrame, cv: DataFrame) -> DataFrame:
    metrics = models.regression_metrics(scored_test)
    cvs = cv.agg(F.avg("r2").alias("r2_cv_mean"), F.stddev_pop("r2").alias("r2_cv_std"))
    return metrics.crossJoin(cvs).select(F.lit(name).alias("model"), "*")


def train_models(spark: SparkSession, data_dir: str, learners=MODEL_ORDER, save: bool = True,
                 features: FeatureSet | None = None, kind: str = CATALOG_RUN) -> TrainingRun:
    """Fit every available regressor on the training split, score it, pick and save the best.

    Cross-validation folds all rows of the matrix, as the cross-validation job does.
    """
    root = registry_root(spark, data_dir, kind)
    reg = f"{root}/run-{uuid.uuid4().hex[:12]}"
    fs = features or build_features(spark, data_dir, save_to=f"{reg}/feature_model" if save else None)
    if features is not None and save:
        features.model.save(f"{reg}/feature_model")
    matrix = matrix_of(fs)
    split = write_table(spark, models.split_train_test(matrix), "split_matrix")
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    folded = write_table(spark, models.contiguous_folds(matrix), "cv_folds")
    run = TrainingRun(fs.names, fs.model.genres, path=reg if save else None)

    specs = tree_specs()

    def fit_and_score(name):
        if name == "linear_regression":
            return models.LinearFit.fit(train, fs.names), models.ols_cv(folded, len(fs.names))
        with ThreadPoolExecutor(max_workers=2) as inner:
            fit_f = inner.submit(models.fit_tree, specs[name], train)
            cv_f = inner.submit(models.tree_cv, specs[name], folded)
            return fit_f.result(), cv_f.result()

    available = [n for n in learners if n == "linear_regression" or n in specs]
    for name in learners:
        if name not in available:
            log.warning("learner %s is not available; skipped", name)
            run.skipped.append(name)
    # the learners are independent: their Spark jobs run side by side
    with ThreadPoolExecutor(max_workers=max(1, len(available))) as pool:
        results = dict(zip(available, pool.map(fit_and_score, available)))
    rows = []
    for name in available:
        fit, cv = results[name]
        run.fitted[name] = fit
        rows.append(_score_row(name, run.predict(name, test), cv))
    table = rows[0]
    for r in rows[1:]:
        table = table.unionByName(r)
    collected = table.collect()
    order = {n: i for i, n in enumerate(MODEL_ORDER)}
    best = min(collected, key=lambda r: (-(r["r2_cv_mean"] if r["r2_cv_mean"] is not None else float("-inf")),
                                         order[r["model"]]))["model"]
    run.best = best
    run.comparison = spark.createDataFrame(
        [(r["model"], r["mae"], r["rmse"], r["r2_test"], r["r2_cv_mean"], r["r2_cv_std"], r["model"] == best)
         for r in collected],
        "model string, mae double, rmse double, r2_test double, r2_cv_mean double, r2_cv_std double, "
        "is_best boolean")
    if save:
        save_run(spark, run, reg, split)
        feat.scale_params(catalog_table(spark, data_dir)).write.parquet(f"{reg}/scale_params")
        spark.createDataFrame([(reg,)], "path string").select("path", F.current_timestamp().alias("finished_at")) \
            .write.mode("append").parquet(f"{root}/runs")
    return run


def save_run(spark: SparkSession, run: TrainingRun, reg: str, split: DataFrame) -> None:
    for name, m in run.fitted.items():
        _save_model(spark, name, m, f"{reg}/models/{name}")
    _save_model(spark, run.best, run.fitted[run.best], f"{reg}/models/best")
    run.comparison.coalesce(1).write.parquet(f"{reg}/comparison")
    split.write.parquet(f"{reg}/split")
    counts = {r["split"]: r["n"] for r in split.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    summary = {"best": run.best, "train_rows": counts.get("train", 0), "test_rows": counts.get("test", 0),
               "features": run.names, "genres": run.genres, "skipped": run.skipped,
               "models": list(run.fitted)}
    spark.createDataFrame([(json.dumps(summary),)], "summary string").coalesce(1) \
        .write.text(f"{reg}/summary")


def _save_model(spark: SparkSession, name: str, m, path: str) -> None:
    if isinstance(m, (models.LinearFit, models.TreeEnsemble)):
        m.save(spark, path)
    else:
        m.write().save(path)


def load_model(spark: SparkSession, name: str, path: str):
    if name == "linear_regression":
        return models.LinearFit.load(spark, path)
    if name == "regularized_boosting":
        from xgboost.spark import SparkXGBRegressorModel
        return SparkXGBRegressorModel.load(path)
    return models.TreeEnsemble.load(spark, path)


def load_run(spark: SparkSession, data_dir: str) -> TrainingRun | None:
    """The stored training run for ``data_dir``, or None when there is none yet."""
    reg = registry_dir(spark, data_dir)
    if reg is None:
        return None
    summary = json.loads(spark.read.text(f"{reg}/summary").first()["value"])
    run = TrainingRun(summary["features"], summary["genres"], skipped=summary["skipped"], best=summary["best"],
                      path=reg)
    for name in summary["models"]:
        run.fitted[name] = load_model(spark, name, f"{reg}/models/{name}")
    run.comparison = spark.read.parquet(f"{reg}/comparison")
    return run


def current_run(spark: SparkSession, data_dir: str) -> TrainingRun:
    """The stored training run, training one first when none is stored."""
    return load_run(spark, data_dir) or train_models(spark, data_dir)


def model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, compare and save the four regressors; one row per fitted model."""
    return train_models(spark, data_dir).comparison


def leaderboard_ranks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained models ranked by cross-validated and by test R-squared, to show where the two choices differ."""
    place = F.array_position(F.array(*map(F.lit, MODEL_ORDER)), F.col("model"))  # settles equal scores
    rank = lambda score: F.row_number().over(Window.orderBy(F.desc_nulls_last(score), place)).cast("int")  # a row per model
    return current_run(spark, data_dir).comparison.select(
        "model", "r2_cv_mean", "r2_test", rank("r2_cv_mean").alias("cv_rank"), rank("r2_test").alias("test_rank"))


def _single_model_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One learner's scores: those of the run stored for the same inputs, else of a fresh fit."""
    if name not in tree_specs() and name != "linear_regression":
        log.warning("learner %s is not available; skipped", name)
        return spark.createDataFrame(
            [(name, "skipped", None, None, None, None, None)],
            "model string, status string, mae double, rmse double, r2_test double, "
            "r2_cv_mean double, r2_cv_std double")
    stored = registry_dir(spark, data_dir)
    scores = spark.read.parquet(f"{stored}/comparison").where(F.col("model") == name) if stored else None
    if scores is None or scores.isEmpty():
        scores = train_models(spark, data_dir, learners=(name,), save=False).comparison
    return scores.select("model", F.lit("fitted").alias("status"), "mae", "rmse", "r2_test",
                                 "r2_cv_mean", "r2_cv_std")


def random_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest regressor: test and cross-validated scores."""
    return _single_model_report(spark, data_dir, "random_forest")


def gradient_boosting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees regressor: test and cross-validated scores."""
    return _single_model_report(spark, data_dir, "gradient_boosting")


def regularized_boosting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularized boosting when its learner is installed, else reported as skipped."""
    return _single_model_report(spark, data_dir, "regularized_boosting")


def feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fitted tree model's feature importances, largest first, top 15."""
    run = current_run(spark, data_dir)
    rows = []
    for name, m in run.fitted.items():
        if isinstance(m, models.LinearFit):
            continue
        for rank, (feature, value) in enumerate(models.importances(m, run.names)[:TOP_IMPORTANCES], start=1):
            rows.append((name, rank, feature, value))
    return spark.createDataFrame(rows, "model string, rank int, feature string, importance double")


def model_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every trained model to storage, load it back, and compare predictions on all rows."""
    run = current_run(spark, data_dir)
    matrix = spark.read.parquet(f"{run.path}/split").drop("split")
    rank = {run.best: 1}
    for name in LOAD_ORDER:
        if name in run.fitted and name not in rank:
            rank[name] = len(rank) + 1
    parts = None
    for name, fitted in run.fitted.items():
        path = new_output_dir(spark, f"roundtrip-{name}")
        _save_model(spark, name, fitted, path)
        reloaded = load_model(spark, name, path)
        a = run.predict(name, matrix).select("movie_id", "label", "features", F.col("prediction").alias("a"))
        probe = TrainingRun(run.names, run.genres, {name: reloaded})
        b = probe.predict(name, a).withColumnRenamed("prediction", "b")
        part = b.agg(F.count(F.lit(1)).alias("n"), F.max(F.abs(F.col("a") - F.col("b"))).alias("max_abs_diff")) \
            .select(F.lit(name).alias("model"), "n", F.coalesce("max_abs_diff", F.lit(0.0)).alias("max_abs_diff"),
                    F.lit(rank[name]).cast("int").alias("load_rank"))
        parts = part if parts is None else parts.unionByName(part)
    return parts


def holdout_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best model's predictions for every test film, ranked by actual revenue; written once."""
    run = current_run(spark, data_dir)
    test = spark.read.parquet(f"{run.path}/split").where(F.col("split") == "test").drop("split")
    films = catalog_table(spark, data_dir).select("movie_id", "title", "genre", "budget_millions")
    scored = run.predict(run.best, test)
    return write_table(spark, holdout_report(scored, films), "holdout_predictions")


def holdout_report(scored: DataFrame, films: DataFrame) -> DataFrame:
    """Actual, predicted, error and accuracy per test row, with catalogue attributes.

    Both the row position (for unnamed films) and the rank by actual revenue
    come from distributed global indexes, not from a single-partition window.
    """
    positioned = models.with_global_index(scored, [F.col("movie_id"), F.col("label"), F.col("features")], "_pos")
    ranked = models.with_global_index(
        positioned, [F.col("label").desc(), F.col("movie_id").asc(), F.col("_pos").asc()], "_rank")
    attrs = films.groupBy("movie_id").agg(F.min(F.struct("title", "genre", "budget_millions")).alias("a"))
    joined = ranked.join(attrs, "movie_id", "left")
    err = F.abs(F.col("prediction") - F.col("label"))
    acc = F.when(F.col("label") > 0, F.greatest(F.lit(0.0), 1 - err / F.col("label")) * 100)
    return joined.select(
        "movie_id",
        F.coalesce(F.col("a.title"), F.concat(F.lit("Movie_"), F.col("_pos").cast("string"))).alias("title"),
        F.col("a.genre").alias("genre"), F.col("a.budget_millions").alias("budget_millions"),
        F.col("label").alias("actual"), F.col("prediction").alias("predicted"),
        err.alias("abs_error"), acc.alias("accuracy_pct"), (F.col("_rank") + 1).cast("int").alias("rank"))
