"""Film catalogue: exported movies joined to credits, parsed and harmonized."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.functions import lists
from reelflow.functions.lookups import bounded_rows, literal_array
from reelflow.functions.text import ws_trim

MONEY_FLOOR_DOLLARS = 10_000

GENRE_RECORDS = lists.record_schema("id", "name")
COMPANY_RECORDS = lists.record_schema("name", "id")
CAST_RECORDS = lists.record_schema("name")
CREW_RECORDS = lists.record_schema("name", "job")


@dataclass(frozen=True)
class StudioLists:
    """Company names per tier: exact names (case-sensitive) and lower-case fragments."""
    major_exact: tuple
    mid_exact: tuple
    major_fragments: tuple
    mid_fragments: tuple

    @classmethod
    def from_table(cls, tiers: DataFrame) -> "StudioLists":
        rows = bounded_rows(tiers.select("company", "tier", "rule"))

        def pick(tier, rule):
            return tuple(sorted({r["company"] for r in rows
                                 if r["tier"] == tier and r["rule"] == rule and r["company"] is not None}))
        return cls(pick("Major", "exact"), pick("Mid", "exact"),
                   pick("Major", "fragment"), pick("Mid", "fragment"))


def studio_tier(companies: Column, studios: StudioLists) -> Column:
    """'Major' if any company equals a Major name exactly, else 'Mid' likewise, else 'Indie'."""
    major = F.arrays_overlap(companies, literal_array(studios.major_exact))
    mid = F.arrays_overlap(companies, literal_array(studios.mid_exact))
    # arrays_overlap is null when no exact match exists but the array has a null
    return (F.when(F.coalesce(major, F.lit(False)), "Major")
            .when(F.coalesce(mid, F.lit(False)), "Mid")
            .otherwise("Indie"))


def studio_flags(studio: Column, studios: StudioLists) -> tuple[Column, Column]:
    """Case-insensitive fragment match of one studio name: (major, mid) as 0/1, both possible."""
    low = F.lower(studio)

    def hit(fragments):
        if not fragments:
            return F.lit(0)
        return F.coalesce(F.exists(literal_array(fragments), lambda f: F.contains(low, f)),
                          F.lit(False)).cast("int")
    return hit(studios.major_fragments), hit(studios.mid_fragments)


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def catalog_columns(movies: DataFrame, *carried: str) -> DataFrame:
    """Per-movie parsed columns, before the join (parse once per film, not per pair), and ``carried`` ones as they are."""
    genres = lists.names(lists.parse_records(F.col("genres"), GENRE_RECORDS))
    companies = lists.names(lists.parse_records(F.col("production_companies"), COMPANY_RECORDS))
    return movies.select(
        F.col("id").alias("movie_id"), "title", "release_date",
        genres.alias("genres"), companies.alias("companies"),
        "budget", "revenue", nan_to_null(F.col("vote_average")).alias("vote_average"),
        "vote_count", nan_to_null(F.col("popularity")).alias("popularity"),
        nan_to_null(F.col("runtime")).alias("runtime"),
        F.coalesce(F.col("overview"), F.lit("")).alias("review_text"), *carried)


def passes_money_floor(budget: Column, revenue: Column, floor: int = MONEY_FLOOR_DOLLARS) -> Column:
    """Budget and revenue at least ``floor`` dollars; null fails (a filter drops null).

    Plain comparisons, so the filter reaches the Parquet scan as pushed
    range predicates.
    """
    return (budget >= floor) & (revenue >= floor)


def film_rows(movies: DataFrame, *carried: str, floor: int = MONEY_FLOOR_DOLLARS) -> DataFrame:
    """The exported films that pass the money floor, their list cells parsed."""
    return catalog_columns(movies.where(passes_money_floor(F.col("budget"), F.col("revenue"), floor)), *carried)


def people_rows(credits: DataFrame, *carried: str) -> DataFrame:
    """Director and top cast of each credits row; only the fields needed are parsed."""
    return credits.select(
        F.col("movie_id"),
        lists.first_with_job(lists.parse_records(F.col("crew"), CREW_RECORDS), "Director",
                             "Unknown").alias("director"),
        lists.top_names(lists.parse_records(F.col("cast"), CAST_RECORDS), 3).alias("top_cast"), *carried)


def join_catalog(films: DataFrame, people: DataFrame, studio_tiers: DataFrame) -> DataFrame:
    """The canonical catalogue columns of parsed films and people, followed by any further columns of ``films``.

    Inner join on the film key; repeated keys on either side multiply rows,
    exactly as a relational join does.
    """
    studios = StudioLists.from_table(studio_tiers)
    joined = films.join(people, "movie_id", "inner")
    own = ("movie_id", "title", "release_date", "genres", "companies", "budget", "revenue", "vote_average", "vote_count", "popularity",
           "runtime", "review_text")
    return joined.select(
        "movie_id", "title", "release_date", "genres",
        lists.first_or(F.col("genres"), "Unknown").alias("genre"),
        "director", "top_cast", lists.first_or(F.col("top_cast"), "Unknown").alias("lead_actor"),
        studio_tier(F.col("companies"), studios).alias("studio_tier"),
        (F.col("budget") / 1e6).alias("budget_millions"),
        (F.col("revenue") / 1e6).alias("revenue_millions"),
        "vote_average", "vote_count", "popularity", "runtime", "review_text", *[c for c in films.columns if c not in own])


def build_catalog(movies: DataFrame, credits: DataFrame, studio_tiers: DataFrame,
                  floor: int = MONEY_FLOOR_DOLLARS) -> DataFrame:
    """Join movies to credits and derive the canonical catalogue columns.

    The money floor is applied to the movies side before the join, so the
    shuffle carries only surviving films.
    """
    return join_catalog(film_rows(movies, floor=floor), people_rows(credits), studio_tiers)


def money_floor_audit(movies: DataFrame, floor: int = MONEY_FLOOR_DOLLARS) -> DataFrame:
    """One row: movies rows kept and dropped by the money floor."""
    keep = F.coalesce(passes_money_floor(F.col("budget"), F.col("revenue"), floor), F.lit(False))
    return movies.agg(F.count_if(keep).alias("kept"), F.count_if(~keep).alias("dropped"))


def harmonize_money(df: DataFrame, budget_col: str = "budget", revenue_col: str = "revenue") -> DataFrame:
    """Budget and revenue in millions, dividing a column only when it looks like whole dollars.

    Each column is divided by 1e6 as a whole if its maximum over the whole
    table exceeds 1,000,000.  The two maxima come from one aggregate and are
    joined back as a one-row broadcast, so the decision sees every row.
    """
    b = F.col(budget_col).try_cast("double")
    r = F.col(revenue_col).try_cast("double")
    typed = df.withColumn("_b", F.when(~F.isnan(b), b)).withColumn("_r", F.when(~F.isnan(r), r))
    maxima = typed.agg(F.max("_b").alias("_bmax"), F.max("_r").alias("_rmax"))
    out = typed.crossJoin(F.broadcast(maxima))
    return (out
            .withColumn("budget_millions", F.when(F.col("_bmax") > 1e6, F.col("_b") / 1e6).otherwise(F.col("_b")))
            .withColumn("revenue_millions", F.when(F.col("_rmax") > 1e6, F.col("_r") / 1e6).otherwise(F.col("_r")))
            .drop("_b", "_r", "_bmax", "_rmax"))


def primary_genre(text: Column) -> Column:
    """One genre from free-form genre text: record lists, pipe lists or plain names.

    Null, '' or '[]' (after trimming) give 'Unknown'.  Text starting with '['
    is parsed as records after every single quote becomes a double quote; the
    first record's name, or 'Unknown'.  If that parse fails, the text before
    the first '|', or failing one the first ',', trimmed.  Other text gives
    the part before the first '|', trimmed.
    """
    t = ws_trim(text)
    parsed = F.from_json(F.regexp_replace(F.when(t.endswith("]"), t), "'", '"'), GENRE_RECORDS)
    before_pipe = ws_trim(F.substring_index(t, "|", 1))
    fallback = F.when(F.contains(t, F.lit("|")), before_pipe).otherwise(
        ws_trim(F.substring_index(t, ",", 1)))
    return (F.when(t.isNull() | (t == "") | (t == "[]"), "Unknown")
            .when(F.startswith(t, F.lit("[")),
                  F.when(parsed.isNull(), fallback)
                  .otherwise(F.coalesce(F.get(parsed, 0)["name"], F.lit("Unknown"))))
            .otherwise(before_pipe))
