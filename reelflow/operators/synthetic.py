"""A stand-in film catalogue of any size that follows the genre profiles of a real one.

Profiles are means and deviations per genre, fitted by one grouped aggregate.
Every value is a function of (seed, row id, field), so any partition can make
its rows on its own and the table is the same however it is split.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 42
LIFT = 0.3  # how much sentiment raises revenue and rating


def uniform(seed: int, key: Column, field: str) -> Column:
    """A uniform draw in (0, 1) from a keyed 64-bit hash."""
    h = F.xxhash64(F.lit(seed), key, F.lit(field))
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)


def normal(seed: int, key: Column, field: str) -> Column:
    u1, u2 = uniform(seed, key, field + ":1"), uniform(seed, key, field + ":2")
    return F.sqrt(-2 * F.log(u1)) * F.cos(2 * math.pi * u2)


def genre_profiles(films: DataFrame) -> DataFrame:
    """One row per genre: its share of films up to and with it, and the spread of its money, ratings and votes.

    ``films`` has genre, budget and revenue in dollars, vote_average and vote_count; films without known money don't count.
    """
    known = films.where("budget >= 10000 and revenue >= 10000")
    values = {"budget": F.log("budget"), "multiple": F.log(F.col("revenue") / F.col("budget")),
              "rating": F.nanvl("vote_average", F.lit(None)), "votes": F.log1p("vote_count")}
    rows = known.groupBy("genre").agg(F.count("genre").alias("n"), *[f(v).alias(f"{k}_{name}") for k, v in values.items()
                                                                     for name, f in (("mean", F.avg), ("sd", F.stddev_pop))])
    upto = Window.orderBy("genre")  # one row per genre
    return rows.withColumn("upto", F.sum("n").over(upto) / F.sum("n").over(Window.partitionBy())).withColumn(
        "above", F.lag("upto", 1, 0.0).over(upto))


def synthetic_catalog(ids: DataFrame, films: DataFrame, seed: int = SEED) -> DataFrame:
    """Films for the given ``movie_id`` rows, drawn from the genre profiles of ``films``.

    Genres come as often as among ``films``; revenue grows with budget and
    sentiment, rating with sentiment.
    """
    k = F.col("movie_id")
    drawn = ids.select("movie_id", uniform(seed, k, "genre").alias("u"))
    p = drawn.join(genre_profiles(films), F.expr("u >= above and u < upto"))
    draw = lambda field: F.col(f"{field}_mean") + F.col(f"{field}_sd") * normal(seed, k, field)
    mood = F.least(F.greatest(LIFT * normal(seed, k, "sentiment"), F.lit(-1.0)), F.lit(1.0))
    return p.withColumn("mood", mood).select(
        "movie_id", F.concat(F.lit("Film "), k.cast("string")).alias("title"), "genre",
        F.round(F.exp(draw("budget")) / 1e6, 2).alias("budget_millions"),
        F.round(F.exp(draw("budget") + draw("multiple")) * (1 + LIFT * F.col("mood")) / 1e6, 2).alias("revenue_millions"),
        F.round(F.least(F.greatest(draw("rating") + F.col("mood"), F.lit(0.0)), F.lit(10.0)), 1).alias("vote_average"),
        F.greatest(F.floor(F.exp(draw("votes"))), F.lit(0)).cast("bigint").alias("vote_count"),
        F.round("mood", 4).alias("sentiment_score"))
