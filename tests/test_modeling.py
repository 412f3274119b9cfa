"""Features, scores and reports worked out by hand on small tables made up for the test."""

import math
import sys
from types import ModuleType

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from reelflow.operators import features, models, sentiment
from reelflow.plans import modeling
from tests.lexicon_model import score

FILMS = ("movie_id bigint, revenue_millions double, sentiment_score double, budget_millions double, release_date string, "
         "director string, lead_actor string, vote_average double, vote_count bigint, popularity double, runtime double, "
         "genres array<string>, genre string, studio_tier string")


@pytest.fixture
def films(spark):
    return spark.createDataFrame([
        (1, 100.0, 0.5, 10.0, "2001-07-04", "Ann", "Bo", 7.0, 9, 1.0, 90.0, ["Drama", "War", "Drama"], "Drama", "Major"),
        (2, 300.0, -0.5, 20.0, "2001-02-30", "Ann", "Cy", 6.0, 0, 2.0, None, [], "Unknown", "Indie"),
        (3, 50.0, 0.0, 30.0, "1999-12-01", "Unknown", "Bo", 5.0, 4, 3.0, 80.0, ["Comedy"], "Comedy", "Mid"),
        (3, 50.0, 0.0, 30.0, "1999-12-01", "Unknown", "Bo", 5.0, 4, 3.0, 80.0, ["Comedy"], "Comedy", "Mid")], FILMS)


def test_features_count_copies_and_default_impossible_dates(films):
    model = features.FeatureModel.fit(films)
    rows = {r["movie_id"]: r.asDict() for r in model.transform(films).collect()}
    assert rows[1] == {
        "movie_id": 1, "revenue_millions": 100.0, "sentiment_score": 0.5, "budget_millions": 10.0, "release_month": 7,
        "release_year": 2001, "release_quarter": 3, "is_summer_release": 1, "is_holiday_release": 0,
        "director_avg_revenue": 200.0, "director_movie_count": 2, "lead_actor_avg_revenue": pytest.approx(200 / 3),
        "vote_average": 7.0, "vote_count": 9, "popularity": 1.0, "runtime": 90.0, "num_genres": 3,
        "log_budget": pytest.approx(math.log(11)), "budget_per_vote": 1.0,
        "genre_flags": {"Comedy": 0, "Drama": 1, "War": 1}, "studio_major": 1, "studio_mid": 0}
    assert [rows[2][c] for c in ("release_month", "release_year", "release_quarter", "num_genres")] == [0, 0, 1, 0]
    assert [rows[3][c] for c in ("director_movie_count", "is_holiday_release", "studio_mid")] == [2, 1, 1]


def test_matrix_orders_features_and_drops_incomplete_rows(films):
    model = features.FeatureModel.fit(films)
    rows = sorted(features.feature_matrix(model.transform(films), model.genres).collect())
    assert [r["movie_id"] for r in rows] == [1, 3, 3]  # film 2 has no runtime
    assert rows[0]["label"] == 100.0
    assert rows[0]["features"] == pytest.approx(
        [0.5, 10, 7, 1, 0, 200, 2, 200 / 3, 7, 9, 1, 90, 3, math.log(11), 1, 0, 1, 1, 1, 0])


def test_primary_genre_columns_leave_out_the_first_level(films):
    rows, kept, dropped = features.primary_genre_onehot(films)
    assert (kept, dropped) == (["Drama", "Unknown"], "Comedy")
    got = {r["movie_id"]: r["genre_dummies"] for r in rows.collect()}
    assert got == {1: {"Drama": 1, "Unknown": 0}, 2: {"Drama": 0, "Unknown": 1}, 3: {"Drama": 0, "Unknown": 0}}


def test_scaling_takes_assumed_ranges_only_for_normalized_columns(spark):
    df = spark.createDataFrame([(0.0, 5.0), (1.0, 0.5), (None, None)], "budget_millions double, revenue_millions double")
    assert [tuple(r) for r in features.scale_params(df).collect()] == [
        ("budget_millions", True, 1.0, 300.0), ("revenue_millions", False, 0.5, 5.0)]


def test_regularized_boosting_is_fitted_where_its_package_is_installed(spark, small_dir, monkeypatch):
    assert modeling.regularized_boosting_job(spark, small_dir).first()["status"] == "skipped"
    asked = {}

    def learner(features_col, label_col, **sizes):  # stands in for the optional package
        asked.update(sizes)
        return GBTRegressor(featuresCol=features_col, labelCol=label_col, maxIter=2, maxDepth=2)

    package, part = ModuleType("xgboost"), ModuleType("xgboost.spark")
    part.SparkXGBRegressor = learner
    monkeypatch.setitem(sys.modules, "xgboost", package)
    monkeypatch.setitem(sys.modules, "xgboost.spark", part)
    monkeypatch.setattr(models, "regularized_boosting_available", lambda: True)
    row = modeling.regularized_boosting_job(spark, small_dir).first()
    assert (row["model"], row["status"]) == ("regularized_boosting", "fitted") and row["mae"] is not None
    assert (asked["n_estimators"], asked["reg_lambda"]) == (300, 1.0)


def test_a_full_size_lexicon_scores_like_a_small_one(spark):
    words = {f"wörd{i}": (i % 9 - 4) / 2 or 1.0 for i in range(7500)}
    lexicon = sentiment.Lexicon(words, {"very": 0.293}, ("not",))
    texts = ["wörd1 very wörd7499 or not wörd20!", "nothing known", "WÖRD5 but wörd6"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    got = {r["id"]: r["lx_compound"] for r in sentiment.score_text(df, "t", lexicon).collect()}
    assert got == {i: pytest.approx(score(t, words, {"very": 0.293}, {"not"})[0]) for i, t in enumerate(texts)}


def test_a_tree_fit_has_as_many_tasks_as_its_rows_call_for(spark, monkeypatch):
    rows = spark.range(1000).repartition(12)
    assert models.dealt_for_fit(rows).select(F.spark_partition_id()).distinct().count() == 1
    monkeypatch.setattr(models, "ROWS_PER_FIT_TASK", 300)
    dealt = models.dealt_for_fit(rows)
    assert dealt.select(F.spark_partition_id()).distinct().count() == 4
    assert sorted(r["id"] for r in dealt.collect()) == list(range(1000))
