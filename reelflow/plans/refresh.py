"""The exported catalogue brought up to date with landed film details."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators.catalog import passes_money_floor
from reelflow.session import shared_dir
from reelflow.sources.tables import read_table
from reelflow.streaming.keyed import KeyedTable

log = logging.getLogger("reelflow")

# The least ``export`` of a film is its row with the most votes, then revenue, then budget; the greatest ``landed`` its newest fetch.
STATE = ("movie_id bigint, export struct<less_votes:bigint,less_revenue:bigint,less_budget:bigint,title:string,release_date:string,vote_average:double>, "
         "landed struct<fetched_at:timestamp,title:string,release_date:string,budget:bigint,revenue:bigint,vote_average:double,vote_count:bigint>")


def film_states(movies: DataFrame, details: DataFrame) -> DataFrame:
    """What each source says about each film, in the columns of ``STATE``."""
    export = F.struct((-F.col("vote_count")).alias("less_votes"), (-F.col("revenue")).alias("less_revenue"), (-F.col("budget")).alias("less_budget"),
                      "title", "release_date", "vote_average")
    landed = F.struct("fetched_at", "title", "release_date", "budget", "revenue", "vote_average", "vote_count")
    exported = movies.select(F.col("id").alias("movie_id"), export.alias("export")).groupBy("movie_id").agg(F.min("export").alias("export"))
    fetched = details.select(F.col("id").alias("movie_id"), landed.alias("landed")).groupBy("movie_id").agg(F.max("landed").alias("landed"))
    return exported.join(fetched, "movie_id", "full")


def merge_states(old: DataFrame, new: DataFrame) -> DataFrame:
    """The better export row and the newer fetch of each film, in whatever order they came."""
    return old.unionByName(new).groupBy("movie_id").agg(F.min("export").alias("export"), F.max("landed").alias("landed"))


def news(stored: DataFrame, states: DataFrame) -> DataFrame:
    """The films about which ``states`` says something that isn't stored yet."""
    old = stored.select("movie_id", F.col("export").alias("old_export"), F.col("landed").alias("old_landed"))
    better = lambda new, old, beats: F.col(new).isNotNull() & (F.col(old).isNull() | F.coalesce(beats, F.lit(False)))
    return states.join(old, "movie_id", "left").where(
        better("export", "old_export", F.col("export") < F.col("old_export")) | better("landed", "old_landed", F.col("landed") > F.col("old_landed"))).select(
        "movie_id", "export", "landed")


def refreshed_films(states: DataFrame) -> DataFrame:
    """One row per film: landed figures and texts where they say something, else the export's."""
    dollars = lambda c: F.when(F.col(f"landed.{c}") > 0, F.col(f"landed.{c}")).when(F.col(f"export.less_{c}") < 0, -F.col(f"export.less_{c}")).otherwise(0)
    text = lambda c: F.when(F.col(f"landed.{c}") != "", F.col(f"landed.{c}")).otherwise(F.col(f"export.{c}"))
    figure = lambda c, export: F.when(F.col("landed").isNotNull(), F.col(f"landed.{c}")).otherwise(export)
    usable = lambda budget, revenue: F.coalesce(passes_money_floor(budget, revenue), F.lit(False))

    def millions(c: str) -> Column:
        return (dollars(c) / 1e6).alias(f"{c}_millions")

    return states.select(
        "movie_id", text("title").alias("title"), text("release_date").alias("release_date"), millions("budget"), millions("revenue"),
        figure("vote_average", F.col("export.vote_average")).alias("vote_average"), figure("vote_count", -F.col("export.less_votes")).alias("vote_count"),
        F.col("landed.fetched_at").alias("details_at"), usable(-F.col("export.less_budget"), -F.col("export.less_revenue")).alias("was_usable"),
        usable(dollars("budget"), dollars("revenue")).alias("is_usable"))


def refresh_table(spark: SparkSession, data_dir: str) -> KeyedTable:
    """The stored state of a folder's films, kept from run to run."""
    name = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return KeyedTable(spark, f"{shared_dir(spark).rstrip('/')}/refreshed_catalog/{name}", STATE, ("movie_id",))


def catalog_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored catalogue with what has landed, rewriting only the parts with news, and log how many films became usable."""
    table = refresh_table(spark, data_dir)
    states = film_states(read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "movie_details"))
    table.merge(news(table.read(), states), table.next_batch(), merge_states)
    films = refreshed_films(table.read())
    log.info("%d films became usable", films.where("is_usable and not was_usable").count())
    return films


# Reference SQL (DuckDB) for a first run; tests compare the Spark plan with it.
CATALOG_REFRESH_SQL = """
WITH e AS (SELECT * FROM movies QUALIFY row_number() OVER (PARTITION BY id ORDER BY vote_count DESC, revenue DESC, budget DESC,
             title NULLS FIRST, release_date NULLS FIRST, vote_average NULLS FIRST) = 1),
d AS (SELECT * FROM movie_details QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
r AS (SELECT coalesce(e.id, d.id) AS movie_id, coalesce(nullif(d.title, ''), e.title) AS title,
             coalesce(nullif(d.release_date, ''), e.release_date) AS release_date,
             CASE WHEN d.budget > 0 THEN d.budget WHEN e.budget > 0 THEN e.budget ELSE 0 END AS budget,
             CASE WHEN d.revenue > 0 THEN d.revenue WHEN e.revenue > 0 THEN e.revenue ELSE 0 END AS revenue,
             CASE WHEN d.id IS NULL THEN e.vote_average ELSE d.vote_average END AS vote_average,
             CASE WHEN d.id IS NULL THEN e.vote_count ELSE d.vote_count END AS vote_count, d.fetched_at,
             coalesce(e.budget >= 10000 AND e.revenue >= 10000, false) AS was_usable
      FROM e FULL JOIN d ON e.id = d.id)
SELECT movie_id, title, release_date, budget / 1e6, revenue / 1e6, vote_average, vote_count, fetched_at, was_usable,
       budget >= 10000 AND revenue >= 10000
FROM r
"""
