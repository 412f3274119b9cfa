"""What past films say about revenue.

How well it would have been predicted (learn from older films, predict the
newest), and what goes with it when the rest is held constant.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.dates import iso_date
from reelflow.operators import features as feat
from reelflow.operators import models, sentiment
from reelflow.operators.drivers import group_effects
from reelflow.operators.ordering import with_global_index
from reelflow.operators.releases import first_of_each
from reelflow.operators.track_records import track_records
from reelflow.plans.common import catalog, with_catalog, write_table
from reelflow.plans.ingest import reviews
from reelflow.plans.modeling import scored_catalog_table, tree_specs
from reelflow.sources.tables import read_table

log = logging.getLogger("reelflow")


@dataclass
class PastRecords:
    """Track records of each film's release day in place of those over all films."""
    records: DataFrame

    def apply(self, films: DataFrame) -> DataFrame:
        return films.join(self.records.select(
            "movie_id", F.col("director_past_films").alias("director_movie_count"), F.col("director_past_revenue").alias("director_avg_revenue"),
            F.col("actor_past_revenue").alias("lead_actor_avg_revenue")), "movie_id")


def dated_films(films: DataFrame, columns: list[str]) -> DataFrame:
    """Films with an existing release date, each once: its dated row with the most votes, then the first by ``columns``.

    ``is_test`` marks the newest fifth, by release date and then movie_id.
    """
    dated = first_of_each(films.where(iso_date(F.col("release_date")).isNotNull()), "movie_id",
                          [F.col("vote_count").desc(), *map(F.col, columns)])
    placed = with_global_index(dated, [F.col("release_date"), F.col("movie_id")], "_place")  # ISO dates sort as text
    n = dated.count()
    return placed.withColumn("is_test", F.col("_place") >= n - math.ceil(models.TEST_FRACTION * n)).drop("_place")


def backtest(films: DataFrame, learner: str = models.LinearFit.name) -> DataFrame:
    """Predictions for the films marked ``is_test``, by a model of the others; neither sees a record from the future.

    A film with an incomplete feature row has no prediction.  ``films`` are those of ``dated_films``, with sentiment scores.
    """
    spark = films.sparkSession
    films = write_table(spark, films, "dated_films")
    records = write_table(spark, track_records(films.withColumn("release_date", iso_date(F.col("release_date")))), "track_records")
    model = feat.FeatureModel(feat.fit_vocabulary(films.where("not is_test"), F.explode("genres")), PastRecords(records))
    matrix = write_table(spark, feat.feature_matrix(model.transform(films), model.genres)
                         .join(films.select("movie_id", "is_test"), "movie_id"), "backtest_matrix")
    train, test = matrix.where("not is_test"), matrix.where("is_test")
    if learner == models.LinearFit.name:
        scored = models.LinearFit.fit(train, feat.feature_names(model.genres)).transform(test)
    else:
        scored = models.tree_predict(models.fit_tree(tree_specs()[learner], train), test)
    return films.where("is_test").join(records, "movie_id").join(scored.select("movie_id", "prediction"), "movie_id", "left").select(
        "movie_id", iso_date(F.col("release_date")).alias("release_date"), "director_past_films", "director_past_revenue", "actor_past_revenue",
        F.col("revenue_millions").alias("actual"), F.col("prediction").alias("predicted"), F.lit(learner).alias("model"))


def revenue_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for the newest fifth of films; their errors are logged and stored beside them."""
    films = dated_films(scored_catalog_table(spark, data_dir), catalog(spark, data_dir).columns)
    report = write_table(spark, backtest(films), "revenue_backtest")
    errors = models.regression_metrics(report.where("predicted is not null").select(F.col("actual").alias("label"), F.col("predicted").alias("prediction")))
    log.info("backtest errors: %s", write_table(spark, errors, "revenue_backtest_errors").first())
    return report


DRIVERS = ["budget", "sentiment", "summer", "holiday", "major_studio", "mid_studio", "director_record", "actor_record"]


def film_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What may go with a film's revenue, for dated films with reviews: ``DRIVERS``, genre and log revenue.

    Track records are those of the release day, so a film's own revenue isn't among its drivers.
    """
    films = write_table(spark, dated_films(scored_catalog_table(spark, data_dir), catalog(spark, data_dir).columns), "dated_films")
    records = track_records(films.withColumn("release_date", iso_date(F.col("release_date"))))
    heard = sentiment.review_rollup(reviews(spark, data_dir), films.select("movie_id"), sentiment.Lexicon.from_table(read_table(spark, data_dir, "lexicon")))
    month = F.month(iso_date(F.col("release_date")))
    return films.select("movie_id", "genre", "release_date", "studio_tier", "budget_millions", "revenue_millions").join(records, "movie_id").join(
        heard.where("review_count > 0").select("movie_id", "lexicon_mean"), "movie_id").select(
        "movie_id", "genre", F.ln("revenue_millions").alias("log_revenue"), F.ln("budget_millions").alias("budget"), F.col("lexicon_mean").alias("sentiment"),
        month.between(5, 8).cast("int").alias("summer"), (month >= 11).cast("int").alias("holiday"),
        (F.col("studio_tier") == "Major").cast("int").alias("major_studio"), (F.col("studio_tier") == "Mid").cast("int").alias("mid_studio"),
        F.log1p("director_past_revenue").alias("director_record"), F.log1p("actor_past_revenue").alias("actor_record"))


def revenue_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How budget, sentiment, season, studio and track records each go with revenue, the others and the genre held constant."""
    return group_effects(film_drivers(spark, data_dir), DRIVERS, "log_revenue", "genre")


# Reference SQL (DuckDB) for the test films and their track records; tests compare the Spark plan with it.
TRACK_RECORDS_SQL = with_catalog(r"""
, f AS (SELECT movie_id, CAST(release_date AS DATE) AS day, director, lead_actor, revenue_millions AS r FROM catalog
        WHERE regexp_full_match(release_date, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(release_date AS DATE) IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY vote_count DESC, catalog NULLS FIRST) = 1),
t AS (SELECT *, row_number() OVER (ORDER BY day DESC, movie_id DESC) AS newest, count(*) OVER () AS n FROM f)
SELECT movie_id, day,
       (SELECT count(*) FROM f p WHERE p.day < t.day AND p.director = t.director AND t.director NOT IN ('', 'Unknown')),
       coalesce((SELECT avg(r) FROM f p WHERE p.day < t.day AND p.director = t.director AND t.director NOT IN ('', 'Unknown')),
                (SELECT median(r) FROM f p WHERE p.day < t.day)),
       coalesce((SELECT avg(r) FROM f p WHERE p.day < t.day AND p.lead_actor = t.lead_actor AND t.lead_actor NOT IN ('', 'Unknown')),
                (SELECT median(r) FROM f p WHERE p.day < t.day)),
       r
FROM t WHERE newest <= ceil(0.2 * n)
""")
