"""Films among other films: the series they belong to and the week they opened in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.functions import lists
from reelflow.functions.dates import iso_date
from reelflow.functions.text import normalize_title
from reelflow.operators.catalog import GENRE_RECORDS

# Instalment numbers 2 to 20 as they end a title.
ROMAN_NUMBERS = ("ii", "iii", "iv", "v", "vi", "vii", "viii", "ix", "x", "xi", "xii", "xiii", "xiv", "xv", "xvi", "xvii",
                 "xviii", "xix", "xx")
INSTALMENT = " (" + "|".join([*map(str, range(2, 21)), *ROMAN_NUMBERS]) + ")$"


def first_of_each(films: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """The first row of each ``key`` by ``order``."""
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return films.withColumn("_place", place).where("_place = 1").drop("_place")


def series_name(title: Column) -> Column:
    """A title without its subtitle and instalment number, normalized for matching; '' for a title without words."""
    return F.regexp_replace(normalize_title(F.substring_index(title, ":", 1)), INSTALMENT, "")


def film_series(catalog: DataFrame) -> DataFrame:
    """Every film of a series of two or more, with its money against the instalment before it.

    Rows without an existing release date are left out, and a film still listed
    more than once counts by its row with the most votes.  Remakes under one
    title count as instalments.
    """
    dated = catalog.where(iso_date(F.col("release_date")).isNotNull())
    films = first_of_each(dated, "movie_id", [F.col("vote_count").desc(), *map(F.col, catalog.columns)]).select(
        "movie_id", series_name(F.col("title")).alias("series"), "title", iso_date(F.col("release_date")).alias("release_date"),
        "budget_millions", "revenue_millions").where("series != ''")
    in_order = Window.partitionBy("series").orderBy("release_date", "movie_id")
    placed = films.select(
        "movie_id", "series", F.row_number().over(in_order).alias("instalment"), "title", "release_date",
        "budget_millions", "revenue_millions",
        *[F.try_divide(F.col(f"{c}_millions"), F.lag(f"{c}_millions").over(in_order)).alias(f"{c}_ratio")
          for c in ("budget", "revenue")],
        F.lead("movie_id").over(in_order).alias("_next"))
    return placed.where("instalment > 1 or _next is not null").drop("_next")


def release_competition(movies: DataFrame) -> DataFrame:
    """What each film met in its opening week (Monday to Sunday): rivals, the strongest of them, and its revenue share.

    A film listed more than once counts by its row with the most votes; one
    without an existing release date is left out.  Revenue of 0 or less is
    unknown: it adds nothing to the week and has no share.  Weeks are
    aggregated and joined back, so a crowded week is never sorted in one task.
    """
    best_first = [F.col(c).desc() for c in ("vote_count", "revenue", "budget")] + [F.col("release_date"), F.col("genres")]
    genre = lists.first_or(lists.names(lists.parse_records(F.col("genres"), GENRE_RECORDS)), "Unknown")
    films = first_of_each(movies.select("id", "vote_count", "revenue", "budget", "release_date", "genres"), "id", best_first).select(
        F.col("id").alias("movie_id"), F.trunc(iso_date(F.col("release_date")), "week").alias("week_start"),
        genre.alias("genre"), F.when(F.col("revenue") > 0, F.col("revenue")).alias("revenue")).where("week_start is not null")
    strongest = F.max_by("movie_id", F.when(F.col("revenue").isNotNull(), F.struct("revenue", -F.col("movie_id"))))
    weeks = films.groupBy("week_start").agg(F.count("movie_id").alias("n"), F.sum("revenue").alias("week_revenue"),
                                            strongest.alias("leader"))
    # the leader's own strongest rival is the best of the others
    seconds = (films.join(weeks.select("week_start", "leader"), "week_start").where("movie_id != leader")
               .groupBy("week_start").agg(strongest.alias("second")))
    genres = films.groupBy("week_start", "genre").agg(F.count("movie_id").alias("n_genre"))
    return (films.join(weeks, "week_start").join(seconds, "week_start", "left").join(genres, ["week_start", "genre"]).select(
        "movie_id", "week_start", (F.col("n") - 1).alias("n_rivals"),
        F.when(F.col("genre") == "Unknown", F.lit(0)).otherwise(F.col("n_genre") - 1).cast("long").alias("n_genre_rivals"),
        F.when(F.col("movie_id") == F.col("leader"), F.col("second")).otherwise(F.col("leader")).alias("top_rival_id"),
        (F.col("revenue") / F.col("week_revenue")).alias("revenue_share")))
