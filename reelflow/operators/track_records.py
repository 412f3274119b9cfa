"""Track records as they stood on a film's release day, and running medians over everything released before.

A record may only tell what was known at the time: films released on the day
itself or later don't count.  People and days are aggregated before anything
is put in order, so a prolific director is at most a row per day.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.session import shared_dir

UNKNOWN = "Unknown"
PART_ROWS = 500_000  # distinct (day, value) rows whose order statistics one task answers
_CELL = 1024


def records_before(films: DataFrame, person: str) -> DataFrame:
    """Rows (``person``, release_date, past_films, past_revenue): films of each person before each of their release days, and their mean revenue.

    Nobody has a record under a missing name or 'Unknown'; the mean is null where there are no earlier films.
    """
    earlier = Window.partitionBy(person).orderBy("release_date").rowsBetween(Window.unboundedPreceding, -1)
    days = films.where(~F.col(person).isin("", UNKNOWN)).groupBy(person, "release_date").agg(
        F.count("revenue_millions").alias("n"), F.sum("revenue_millions").alias("revenue"))
    return days.select(person, "release_date", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("past_films"),
                       F.try_divide(F.sum("revenue").over(earlier), F.sum("n").over(earlier)).alias("past_revenue"))


def _counts_by_day(days: np.ndarray):
    """How many values of one part belong to days before each of ``days``."""
    def run(table: pa.Table) -> pa.Table:
        day, n = table["day"].to_numpy(), table["n"].to_numpy()
        order = np.argsort(day, kind="stable")
        before = np.r_[0, np.cumsum(n[order])][np.searchsorted(day[order], days, "left")]
        some = before > 0
        return pa.table({"part": pa.array(np.full(some.sum(), table["part"][0].as_py()), pa.int32()),
                         "day": days[some], "n": before[some]})
    return run


def _order_statistics(values: pa.Table, wanted: pa.Table) -> pa.Table:
    """The ``place``-th smallest value (from 0) before each wanted day, among those of one part.

    Days are gone through in order; counts are kept per value and per cell of neighbouring values.
    """
    order = np.argsort(values["value"].to_numpy(), kind="stable")
    value, day, n = (values[c].to_numpy()[order] for c in ("value", "day", "n"))
    by_day, held, cells = np.argsort(day, kind="stable"), np.zeros(len(value), np.int64), np.zeros(len(value) // _CELL + 1, np.int64)
    ask, found, at = np.argsort(wanted["day"].to_numpy(), kind="stable"), [], 0
    ends = np.searchsorted(day[by_day], wanted["day"].to_numpy()[ask], "left")
    for end, place in zip(ends, wanted["place"].to_numpy()[ask], strict=True):
        new, at = by_day[at:end], end
        held[new] += n[new]
        np.add.at(cells, new // _CELL, n[new])
        upto = np.cumsum(cells)
        cell = int(np.searchsorted(upto, place, "right"))
        inside = np.cumsum(held[cell * _CELL:(cell + 1) * _CELL])
        found.append(value[cell * _CELL + int(np.searchsorted(inside, place - upto[cell] + cells[cell], "right"))])
    return pa.table({"day": wanted["day"].to_numpy()[ask], "value": pa.array(found, pa.float64())})


def medians_before(films: DataFrame, column: str = "revenue_millions") -> DataFrame:
    """Rows (release_date, past_median): the exact median of ``column`` over all films released before each release day.

    Values are cut into ranges.  Each range counts what it holds before each
    day; the running totals tell which range has a day's middle values, and only
    that one looks them up.  Days come from the calendar, so their list is
    short whatever the number of films.  The first day has no median.
    """
    shared_dir(films.sparkSession)
    counts = films.select(F.unix_date("release_date").cast("long").alias("day"), F.col(column).cast("double").alias("value")).where(
        "day is not null and value is not null").groupBy("day", "value").agg(F.count("value").alias("n")).checkpoint()
    days = np.array(sorted(r["day"] for r in counts.select("day").distinct().collect()), np.int64)
    parts = max(1, math.ceil(counts.count() / PART_ROWS))
    ranges = counts.repartitionByRange(parts, "value").withColumn("part", F.spark_partition_id()).checkpoint()
    totals = ranges.groupBy("part").applyInArrow(_counts_by_day(days), "part int, day long, n long")
    day = Window.partitionBy("day")
    placed = totals.select("part", "day", "n", (F.sum("n").over(day.orderBy("part")) - F.col("n")).alias("before"), F.sum("n").over(day).alias("total"))
    middle = F.explode(F.array(F.expr("(total - 1) div 2"), F.expr("total div 2")))  # the same one twice if their number is odd
    wanted = placed.withColumn("place", middle).where("place >= before and place < before + n").select("part", "day", (F.col("place") - F.col("before")).alias("place"))
    found = ranges.groupBy("part").cogroup(wanted.groupBy("part")).applyInArrow(_order_statistics, "day long, value double")
    return found.groupBy("day").agg(F.avg("value").alias("past_median")).select(F.date_from_unix_date(F.col("day").cast("int")).alias("release_date"), "past_median")


def track_records(films: DataFrame) -> DataFrame:
    """Rows (movie_id, director_past_films, director_past_revenue, actor_past_revenue) for films with one row each and a release date.

    Without an earlier film of the person, the count is 0 and the mean gives
    way to the median revenue of all earlier films (null if there are none).
    """
    director = records_before(films, "director").select("director", "release_date", F.col("past_films").alias("d_films"), F.col("past_revenue").alias("d_revenue"))
    actor = records_before(films, "lead_actor").select("lead_actor", "release_date", F.col("past_revenue").alias("a_revenue"))
    return (films.select("movie_id", "release_date", "director", "lead_actor").join(director, ["director", "release_date"], "left")
            .join(actor, ["lead_actor", "release_date"], "left").join(medians_before(films), "release_date", "left").select(
        "movie_id", F.coalesce("d_films", F.lit(0)).cast("long").alias("director_past_films"),
        F.coalesce("d_revenue", "past_median").alias("director_past_revenue"), F.coalesce("a_revenue", "past_median").alias("actor_past_revenue")))
