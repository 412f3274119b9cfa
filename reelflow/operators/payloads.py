"""Landed API payloads: film details, review pages and listing pages.

Payloads arrive as nested rows, fetched repeatedly over time.  Each job keeps
the newest fetch per natural key with a grouped ``max_by``, which Spark
aggregates partially on the map side: a page refetched thousands of times
(one blockbuster owns a large share of the review pages) is reduced to one
row per task before the shuffle, so the hot key never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.functions import lists
from reelflow.functions.lookups import bounded_rows, literal_map
from reelflow.functions.text import shorten
from reelflow.sources.loose import normalized_corpus

MAX_REVIEW_PAGES = 3
MAX_LISTING_ENTRIES = 20
TOP_DETAIL_CAST = 5
SNIPPETS_PER_FILM = 3
SNIPPET_CHARS = 200


# --------------------------------------------------------------------------- details

def flatten_details(details: DataFrame) -> DataFrame:
    """One flat row per landed details payload."""
    crew = F.col("credits.crew")
    cast = F.col("credits.cast")
    genres = F.coalesce(lists.names(F.col("genres")), F.array().cast("array<string>"))
    companies = F.coalesce(lists.names(F.col("production_companies")), F.array().cast("array<string>"))
    top_cast = F.coalesce(lists.top_names_non_null(cast, TOP_DETAIL_CAST), F.array().cast("array<string>"))
    return details.select(
        F.col("id").alias("movie_id"), "fetched_at", "title", "imdb_id", "release_date",
        genres.alias("genres"), lists.first_or(genres, "Unknown").alias("genre"),
        companies.alias("companies"), lists.first_or(companies, "Unknown").alias("studio"),
        lists.first_with_job(crew, "Director", F.lit(None).cast("string")).alias("director"),
        top_cast.alias("top_cast"), lists.first_or(top_cast, "Unknown").alias("lead_actor"),
        (F.coalesce(F.col("budget"), F.lit(0)) / 1e6).alias("budget_millions"),
        (F.coalesce(F.col("revenue"), F.lit(0)) / 1e6).alias("revenue_millions"),
        "runtime", "vote_average", "vote_count", "popularity", "poster_path")


def latest_by_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """For each key, the row with the greatest ``order`` value (rows tied on it are copies).

    A grouped ``max_by`` over a struct of the other columns: partial
    aggregation keeps one candidate per key and task before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    latest = df.groupBy(*keys).agg(F.max_by(packed, F.col(order)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def upsert_details(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge newly landed (flattened) fetches into the current-details table.

    The newest fetch per film wins, whichever side it comes from, so
    re-applying the same or older fetches leaves the table unchanged and a
    newer fetch replaces the film's whole row.
    """
    merged = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
    return latest_by_key(merged, ["movie_id"], "fetched_at")


# --------------------------------------------------------------------------- review pages

def latest_pages(pages: DataFrame, max_pages: int = MAX_REVIEW_PAGES) -> DataFrame:
    """Newest fetch of each (movie_id, page) among pages 1..``max_pages``.

    The page filter is applied first, so it reaches the Parquet scan and
    only candidate pages are aggregated.
    """
    wanted = pages.where(F.col("page").between(1, max_pages)).select(
        "movie_id", "page", "fetched_at", "total_pages", "results")
    return latest_by_key(wanted, ["movie_id", "page"], "fetched_at")


def usable_pages(latest: DataFrame, max_pages: int = MAX_REVIEW_PAGES) -> DataFrame:
    """Apply the paging stop rule to each film's newest pages.

    Page p is used when pages 1..p all exist and every earlier page q has
    q < total_pages(q).  Each film has at most ``max_pages`` rows here, so
    the window per film is tiny whatever the film's popularity.
    """
    w = Window.partitionBy("movie_id").orderBy("page")
    cont = F.when(F.col("page") < F.col("total_pages"), 1).otherwise(0)
    # consecutive from 1: page equals its rank; continuation holds for all earlier pages
    ranked = (latest.withColumn("_rank", F.row_number().over(w))
              .withColumn("_cont_before", F.coalesce(
                  F.min(cont).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1))))
    return (ranked.where((F.col("page") == F.col("_rank")) & (F.col("_cont_before") == 1))
            .drop("_rank", "_cont_before"))


def explode_reviews(pages: DataFrame) -> DataFrame:
    """One row per review on the given pages, with its 1-based position."""
    exploded = pages.select("movie_id", "page", F.posexplode("results").alias("_pos", "r"))
    rating = F.col("r.author_details.rating")
    return exploded.select(
        "movie_id", "page", (F.col("_pos") + 1).cast("int").alias("position"),
        F.coalesce(F.col("r.author"), F.lit("Anonymous")).alias("author"),
        F.col("r.content").alias("content"),
        F.when(rating != 0, rating).alias("rating"),
        F.col("r.created_at").alias("created_at"), F.col("r.url").alias("url"))


def reviews_from_pages(pages: DataFrame, max_pages: int = MAX_REVIEW_PAGES) -> DataFrame:
    """Landed review pages to one row per review, newest fetch per page, paging rule applied."""
    return explode_reviews(usable_pages(latest_pages(pages, max_pages), max_pages))


def review_snippets(reviews: DataFrame, k: int = SNIPPETS_PER_FILM, chars: int = SNIPPET_CHARS) -> DataFrame:
    """The first ``k`` reviews of every film (by page, then position) with shortened text.

    A film has at most a few pages of reviews after the paging rule, so the
    per-film window is bounded; Spark also pushes the rank limit into the
    sort (window group limit).
    """
    w = Window.partitionBy("movie_id").orderBy("page", "position")
    return (reviews.withColumn("snippet_rank", F.row_number().over(w).cast("int"))
            .where(F.col("snippet_rank") <= k)
            .select("movie_id", "snippet_rank", "author", "rating",
                    shorten(F.col("content"), chars).alias("snippet")))


# --------------------------------------------------------------------------- listings

def genre_lookup(genre_map: DataFrame) -> Column:
    """The fixed genre id -> name table as a literal map (size-checked)."""
    rows = bounded_rows(genre_map.select("genre_id", "name"))
    return literal_map({int(r["genre_id"]): r["name"] for r in rows}, "int", "string")


def resolve_genre_ids(ids: Column, lookup: Column) -> Column:
    """Genre id array to names in order; unknown ids give 'Unknown'; null gives []."""
    return F.coalesce(F.transform(ids, lambda i: F.coalesce(F.try_element_at(lookup, i), F.lit("Unknown"))),
                      F.array().cast("array<string>"))


def flatten_listings(listing_pages: DataFrame, genre_map: DataFrame,
                     max_entries: int = MAX_LISTING_ENTRIES) -> DataFrame:
    """First ``max_entries`` entries of every landed feed page, with defaults and genre names."""
    lookup = genre_lookup(genre_map)
    exploded = listing_pages.select(
        "feed", "region", "time_window", "page", "fetched_at",
        F.posexplode(F.slice("results", 1, max_entries)).alias("_pos", "e"))
    return exploded.select(
        "feed", "region", "time_window", "page", "fetched_at",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("e.id").alias("movie_id"),
        F.coalesce(F.col("e.title"), F.lit("Unknown")).alias("title"),
        F.coalesce(F.col("e.release_date"), F.lit("")).alias("release_date"),
        F.coalesce(F.col("e.overview"), F.lit("")).alias("overview"),
        F.col("e.poster_path").alias("poster_path"),
        F.coalesce(F.col("e.vote_average"), F.lit(0.0)).alias("vote_average"),
        F.coalesce(F.col("e.vote_count"), F.lit(0)).cast("bigint").alias("vote_count"),
        F.coalesce(F.col("e.popularity"), F.lit(0.0)).alias("popularity"),
        resolve_genre_ids(F.col("e.genre_ids"), lookup).alias("genre_names"))


# --------------------------------------------------------------------------- corpus

LABELS = ("positive", "negative")


def corpus_rows(corpus: DataFrame) -> DataFrame:
    """Labelled reviews: text as given, normalized label and 0/1 polarity.

    Headers are matched trimmed and lower-cased; a corpus without a
    'review' column uses its string column of greatest mean length.
    """
    c = normalized_corpus(corpus)
    label = F.lower(F.trim(F.col("sentiment")))
    label = F.when(label.isin(*LABELS), label)
    return c.select("review_id", F.col("review").alias("review_text"), label.alias("label"),
                    F.when(label == "positive", 1).when(label == "negative", 0).cast("int").alias("polarity"))
