"""Track records as of a day and the revenue backtest."""

import datetime
import random
import statistics

import pytest
from pyspark.sql import functions as F

from reelflow.operators import track_records
from reelflow.plans import backtest
from reelflow.plans.common import catalog
from reelflow.plans.modeling import scored_catalog_table
from tests.compare import assert_matches


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_backtest_films_and_their_records(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    report = backtest.revenue_backtest_job(spark, data_dir)
    assert_matches(report.drop("predicted", "model"), backtest.TRACK_RECORDS_SQL, data_dir)
    assert report.where("predicted is not null").count() > 0.5 * report.count()


@pytest.mark.parametrize("part_rows", [10, 1000])
def test_running_medians_with_many_parts(spark, monkeypatch, part_rows):
    monkeypatch.setattr(track_records, "PART_ROWS", part_rows)
    rng = random.Random(part_rows)
    rows = [(datetime.date(2000, 1, 1) + datetime.timedelta(rng.randint(0, 60)), float(rng.choice([5, 5, 5, rng.randint(0, 99)]))) for _ in range(400)]
    films = spark.createDataFrame([*rows, (None, 1.0), (rows[0][0], None)], "release_date date, revenue_millions double")
    got = {r["release_date"]: r["past_median"] for r in track_records.medians_before(films).collect()}
    days = sorted({d for d, _ in rows})
    assert got == {day: statistics.median(v for d, v in rows if d < day) for day in days[1:]}


def test_a_films_revenue_changes_no_earlier_prediction(spark, sf_dir):
    films = backtest.dated_films(scored_catalog_table(spark, sf_dir), catalog(spark, sf_dir).columns).checkpoint()
    days = [r["release_date"] for r in films.where("is_test").orderBy("release_date").collect()]
    changed = films.where("is_test").where(F.col("release_date") >= days[len(days) // 2]).orderBy("release_date", "movie_id").first()
    richer = films.withColumn("revenue_millions", F.when(F.col("movie_id") == changed["movie_id"], 9e6).otherwise(F.col("revenue_millions")))
    before, after = ({r["movie_id"]: r for r in backtest.backtest(x).collect()} for x in (films, richer))
    for i, r in before.items():
        if str(r["release_date"]) <= changed["release_date"]:
            assert r["predicted"] == pytest.approx(after[i]["predicted"], rel=1e-9)
    assert set(before) == set(after)


def test_series_keep_films_that_also_have_an_undated_row(spark):
    from reelflow.operators.releases import film_series
    rows = [(1, "Dusk", "2001-01-01", 5, 1.0, 2.0), (1, "Dusk", "", 50, 1.0, 2.0), (2, "Dusk 2", "2003-01-01", 5, 2.0, 8.0)]
    got = film_series(spark.createDataFrame(rows, "movie_id long, title string, release_date string, vote_count long, budget_millions double, revenue_millions double"))
    assert [(r["movie_id"], r["instalment"], r["revenue_ratio"]) for r in got.orderBy("instalment").collect()] == [(1, 1, None), (2, 2, 4.0)]
