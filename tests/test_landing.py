"""Inputs as they really land: many files, odd headers, mixed charsets, late and empty fetches."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reelflow.functions.lists import names, parse_records, record_schema
from reelflow.operators import synthetic
from reelflow.operators.catalog import primary_genre
from reelflow.plans import common, ingest, modeling, reviews
from reelflow.sources import csv
from reelflow.sources.schemas import TABLES
from reelflow.sources.tables import read_table, table_path

CATALOG_TABLES = ("movies", "credits", "studio_tiers", "lexicon")


def land(spark, source, folder, tables, files=1):
    for t in tables:
        read_table(spark, source, t).repartition(files).write.parquet(table_path(str(folder), t))
    return str(folder)


def test_catalogue_is_the_same_from_one_file_and_from_fifty(spark, small_dir, tmp_path):
    many = land(spark, small_dir, tmp_path, CATALOG_TABLES, files=50)
    one, fifty = (sorted(map(str, common.catalog_table(spark, d).collect())) for d in (small_dir, many))
    assert one == fifty


def test_models_keep_to_their_inputs_and_kind_of_run(spark, sf_dir, tmp_path):
    folder = land(spark, sf_dir, tmp_path, CATALOG_TABLES)
    run = modeling.train_models(spark, folder, learners=("linear_regression",))
    split = {r["movie_id"] for r in modeling.train_test_split_job(spark, folder).where("split = 'test'").collect()}
    assert {r["movie_id"] for r in modeling.holdout_predictions_job(spark, folder).collect()} == split
    modeling.train_models(spark, folder, learners=("linear_regression",), kind="batch")
    assert modeling.load_run(spark, folder).path == run.path
    mean = modeling.cross_validate_job(spark, folder).first()["r2_mean"]
    assert run.comparison.first()["r2_cv_mean"] == pytest.approx(mean)
    assert spark.read.parquet(f"{run.path}/scale_params").count() == 2
    read_table(spark, sf_dir, "movies").limit(3).write.mode("append").parquet(table_path(folder, "movies"))
    assert modeling.load_run(spark, folder) is None


def request(i, budget):
    row = dict.fromkeys(TABLES["score_requests"].fieldNames())
    return row | {"request_id": i, "received_at": dt.datetime(2024, 1, 1), "budget_millions": budget, "genre": "Drama"}


def test_corpus_headers_are_trimmed_and_lower_cased(spark, tmp_path):
    spark.createDataFrame([(1, "Fine", " Positive ")], "`Review_ID` long, `Review ` string, ` Sentiment` string").write.parquet(
        table_path(str(tmp_path), "review_corpus"))
    assert [tuple(r) for r in ingest.review_corpus_ingest_job(spark, str(tmp_path)).collect()] == [(1, "Fine", "positive", 1)]


def test_each_csv_file_is_read_in_its_own_charset(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("title\nAmélie\n".encode())
    (tmp_path / "b.csv").write_bytes("title\nAmélie\n".encode("latin-1"))
    got = csv.read_csv(spark, str(tmp_path), spark.createDataFrame([], "title string").schema)
    assert [r["title"] for r in got.collect()] == ["Amélie"] * 2


def test_text_after_a_list_makes_it_unparseable(spark):
    df = spark.createDataFrame([('[{"id":1,"name":"A"}] junk',), ('[{"id":1,"name":"A"}] ',)], "t string")
    rows = df.select(names(parse_records(F.col("t"), record_schema("name"))).alias("n"), primary_genre(F.col("t")).alias("g")).collect()
    assert [r["n"] for r in rows] == [[], ["A"]]
    assert rows[0]["g"] != "A" and rows[1]["g"] == "A"


def test_details_stay_when_their_payloads_are_gone(spark, small_dir, tmp_path):
    details = read_table(spark, small_dir, "movie_details")
    path = table_path(str(tmp_path), "movie_details")
    details.where("id % 2 = 0").write.parquet(path)
    ingest.details_ingest_job(spark, str(tmp_path)).count()
    details.where("id % 2 = 1").write.mode("overwrite").parquet(path)
    spark.catalog.refreshByPath(path)
    got = ingest.details_ingest_job(spark, str(tmp_path))
    assert got.count() == got.select("movie_id").distinct().count() == details.select("id").distinct().count()


def test_overview_text_names_the_genre(spark):
    films = spark.createDataFrame([(1, "Horror", "A house."), (2, None, "x")], "movie_id long, genre string, overview string")
    from reelflow.operators.reviews import MISSING_OVERVIEW, reviews_from_overview
    first, second = (r["review_text"] for r in reviews_from_overview(films).orderBy("movie_id").collect())
    assert "horror" in first and first.endswith("A house.") and second.endswith(MISSING_OVERVIEW)


def test_stand_in_films_follow_the_profiles_they_were_fitted_on(spark):
    films = spark.createDataFrame([("Drama", 10_000_000, 20_000_000, 6.0, 100)] * 3 + [("Action", 90_000_000, 90_000_000, 5.0, 900)],
                                  "genre string, budget long, revenue long, vote_average double, vote_count long")
    made = synthetic.synthetic_catalog(spark.range(2000).withColumnRenamed("id", "movie_id"), films)
    got = {r["genre"]: r for r in made.groupBy("genre").agg(F.count("genre").alias("n"), F.avg("budget_millions").alias("b")).collect()}
    assert got["Drama"]["n"] + got["Action"]["n"] == 2000 and 1350 < got["Drama"]["n"] < 1650
    assert got["Drama"]["b"] == pytest.approx(10) and got["Action"]["b"] == pytest.approx(90)
    assert made.corr("sentiment_score", "revenue_millions") > 0


def test_stand_in_catalogue_has_a_film_per_distinct_id(spark, small_dir):
    assert reviews.synthetic_catalog_job(spark, small_dir).count() == read_table(spark, small_dir, "movies").select("id").distinct().count()


def test_genre_ids_resolve_for_any_table_that_lists_them(spark, small_dir):
    known = spark.createDataFrame([(1, "Drama")], "genre_id int, name string")
    records = spark.createDataFrame([([1, 5, None, 1],), (None,)], "genre_ids array<int>")
    assert [tuple(r) for r in ingest.resolve_record_genres(records, known).collect()] == [
        ([1, 5, None, 1], ["Drama", "Unknown", "Unknown", "Drama"], [5, None]), ([], [], [])]
    landed = ingest.genre_id_resolve_job(spark, small_dir)
    entries = read_table(spark, small_dir, "listing_pages").select(F.explode("results").alias("e")).where("e is not null").count()
    assert landed.count() == entries + read_table(spark, small_dir, "movie_details").count()
    assert landed.where("size(genre_ids) != size(genre_names)").count() == 0


def test_leaderboard_ranks_null_scores_last_and_ties_in_model_order(spark, monkeypatch):
    rows = [("random_forest", 0.5, None), ("linear_regression", 0.5, 0.1), ("gradient_boosting", None, 0.9)]
    run = modeling.TrainingRun([], [], comparison=spark.createDataFrame(rows, "model string, r2_cv_mean double, r2_test double"))
    monkeypatch.setattr(modeling, "current_run", lambda *_: run)
    got = {r["model"]: (r["cv_rank"], r["test_rank"]) for r in modeling.leaderboard_ranks_job(spark, "").collect()}
    assert got == {"linear_regression": (1, 2), "random_forest": (2, 3), "gradient_boosting": (3, 1)}
