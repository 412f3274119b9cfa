"""Ingest jobs: the catalogue, landed payloads, the review corpus and column clean-up.

Every job reads landed tables with declared schemas and, where it produces a
table other jobs build on, writes it to the shared folder and returns the
written table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.text import clean_review, normalize_title
from reelflow.operators import catalog as cat
from reelflow.operators import payloads, search, sentiment
from reelflow.operators.sentiment import Lexicon
from reelflow.plans.common import CATALOG_SQL, catalog, catalog_table, write_table
from reelflow.plans.enrichment import LEXICON_SCORES_SQL
from reelflow.session import new_output_dir, shared_dir
from reelflow.sources.loose import canonical_money
from reelflow.sources.tables import read_stored, read_table, table_path

log = logging.getLogger("reelflow")


def catalog_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the film catalogue from movies and credits, write it, and report the money floor."""
    movies = read_table(spark, data_dir, "movies")
    audit = cat.money_floor_audit(movies).first()
    log.info("money floor: kept %s movies rows, dropped %s", audit["kept"], audit["dropped"])
    return catalog_table(spark, data_dir, rebuild=True)


def money_harmonize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget and revenue in millions, each divided only if it looks like whole dollars.

    Revenue and budget are taken from their first present alias, so exports
    naming revenue ``gross`` or ``Revenue (Millions)`` harmonize the same way.
    """
    movies = canonical_money(spark.read.parquet(table_path(data_dir, "movies")))
    return cat.harmonize_money(movies.select(F.col("id").alias("movie_id"), "budget", "revenue")).select(
        "movie_id", "budget_millions", "revenue_millions")


def primary_genre_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One primary genre per movies row from its free-form genre text."""
    movies = read_table(spark, data_dir, "movies")
    return movies.select(F.col("id").alias("movie_id"), cat.primary_genre(F.col("genres")).alias("genre"))


def title_normalize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching keys for film titles."""
    movies = read_table(spark, data_dir, "movies")
    return movies.select(F.col("id").alias("movie_id"), "title",
                         normalize_title(F.col("title")).alias("norm_title"))


def text_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus reviews cleaned of markup and links, words and basic punctuation kept."""
    corpus = read_table(spark, data_dir, "review_corpus")
    return corpus.select("review_id", clean_review(F.col("review")).alias("clean_text"))


def review_corpus_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled review corpus with normalized headers and labels, written once."""
    # headers are matched as the files have them, so no declared schema here
    rows = payloads.corpus_rows(spark.read.parquet(table_path(data_dir, "review_corpus")))
    return write_table(spark, rows, "review_corpus")


def details_ingest_job(spark: SparkSession, data_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Flatten landed details payloads and upsert them into the current-details table.

    The table is the newest one logged for the folder (or ``current``); the
    result is written and logged in its turn, so films whose payloads are no
    longer landed stay.
    """
    versions = f"{shared_dir(spark).rstrip('/')}/movie_details_versions"
    if current is None and (logged := read_stored(spark, versions)) is not None:
        newest = logged.where(F.col("data_dir") == data_dir).orderBy(F.desc("written_at"), F.desc("path")).first()
        current = spark.read.parquet(newest["path"]) if newest else None
    incoming = payloads.flatten_details(read_table(spark, data_dir, "movie_details"))
    path = new_output_dir(spark, "movie_details_current")
    table = write_table(spark, payloads.upsert_details(current, incoming), "movie_details_current", path)
    (spark.createDataFrame([(data_dir, path)], "data_dir string, path string").withColumn("written_at", F.current_timestamp())
     .write.mode("append").parquet(versions))
    return table


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of the newest usable pages (lazy plan)."""
    return payloads.reviews_from_pages(read_table(spark, data_dir, "review_pages"))


def reviews_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review on each film's usable pages (at most three), written once."""
    return write_table(spark, reviews(spark, data_dir), "reviews")


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.flatten_listings(read_table(spark, data_dir, "listing_pages"),
                                     read_table(spark, data_dir, "genre_map"))


def resolve_record_genres(records: DataFrame, genre_map: DataFrame) -> DataFrame:
    """Add ``genre_names`` and ``unknown_ids`` to any table with a list of ``genre_ids`` (a null list becomes empty)."""
    lookup = payloads.genre_lookup(genre_map)
    ids = F.coalesce("genre_ids", F.array().cast("array<int>"))
    unknown = F.filter(ids, lambda i: F.try_element_at(lookup, i).isNull())
    return records.withColumns({"genre_ids": ids, "genre_names": payloads.resolve_genre_ids(ids, lookup), "unknown_ids": unknown})


def genre_id_resolve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre names of every landed listing entry and details payload, with the ids the genre list doesn't know."""
    entries = (read_table(spark, data_dir, "listing_pages").select("fetched_at", F.explode("results").alias("e")).where("e is not null")
               .select(F.lit("listing_pages").alias("source"), F.col("e.id").alias("movie_id"), "fetched_at", "e.genre_ids"))
    details = read_table(spark, data_dir, "movie_details").select(
        F.lit("movie_details").alias("source"), F.col("id").alias("movie_id"), "fetched_at", F.col("genres.id").alias("genre_ids"))
    return resolve_record_genres(entries.unionByName(details), read_table(spark, data_dir, "genre_map"))


def listings_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked feed entries with defaults and genre names, written once."""
    return write_table(spark, listings(spark, data_dir), "listings")


def review_snippets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First three reviews of every film with a shortened text."""
    return payloads.review_snippets(reviews(spark, data_dir))


def review_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film of the movies table: review count, mean sentiment, confidence, label."""
    films = read_table(spark, data_dir, "movies").select(F.col("id").alias("movie_id")).distinct()
    lex = Lexicon.from_table(read_table(spark, data_dir, "lexicon"))
    return sentiment.review_rollup(reviews(spark, data_dir), films, lex)


def title_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best match and alternatives for every title query."""
    return search.search_titles(read_table(spark, data_dir, "title_queries"),
                                read_table(spark, data_dir, "movies"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.
# ---------------------------------------------------------------------------

_WS = r"[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]"


def normalized_title_sql(x: str) -> str:
    t = f"lower(coalesce({x}, ''))"
    t = f"regexp_replace({t}, '^{_WS}+|{_WS}+$', '', 'g')"
    t = f"regexp_replace({t}, '{_WS}*\\(\\d{{4}}\\){_WS}*', '', 'g')"
    t = f"regexp_replace({t}, '[^\\p{{L}}\\p{{N}}_\\s\\p{{Z}}\\x{{0b}}\\x{{1c}}-\\x{{1f}}\\x{{85}}]', '', 'g')"
    t = f"regexp_replace({t}, '{_WS}+', ' ', 'g')"
    return f"regexp_replace({t}, '^ | $', '', 'g')"


def _clean_text_sql(x: str) -> str:
    t = f"lower(coalesce({x}, ''))"
    t = f"regexp_replace({t}, '<[^>]*>', '', 'g')"
    t = f"regexp_replace({t}, '(?:http|www)[^\\s\\p{{Z}}\\x{{0b}}\\x{{1c}}-\\x{{1f}}\\x{{85}}]*', '', 'g')"
    t = (f"regexp_replace({t}, '[^\\p{{L}}\\p{{N}}_\\s\\p{{Z}}\\x{{0b}}\\x{{1c}}-\\x{{1f}}\\x{{85}}!?.,''\\-]', "
         f"'', 'g')")
    t = f"regexp_replace({t}, '{_WS}+', ' ', 'g')"
    return f"regexp_replace({t}, '^ | $', '', 'g')"


TITLE_NORMALIZE_SQL = f"SELECT id AS movie_id, title, {normalized_title_sql('title')} AS norm_title FROM movies"

TEXT_CLEAN_SQL = f"SELECT review_id, {_clean_text_sql('review')} AS clean_text FROM review_corpus"

MONEY_HARMONIZE_SQL = """
SELECT id AS movie_id,
       CASE WHEN (SELECT max(budget) FROM movies) > 1e6 THEN budget / 1e6 ELSE CAST(budget AS DOUBLE) END,
       CASE WHEN (SELECT max(revenue) FROM movies) > 1e6 THEN revenue / 1e6 ELSE CAST(revenue AS DOUBLE) END
FROM movies
"""

_TRIMMED = f"regexp_replace(genres, '^{_WS}+|{_WS}+$', '', 'g')"
_PIPE_HEAD = f"regexp_replace(split_part(g, '|', 1), '^{_WS}+|{_WS}+$', '', 'g')"
_COMMA_HEAD = f"regexp_replace(split_part(g, ',', 1), '^{_WS}+|{_WS}+$', '', 'g')"

PRIMARY_GENRE_SQL = f"""
SELECT movie_id,
  CASE WHEN g IS NULL OR g = '' OR g = '[]' THEN 'Unknown'
       WHEN starts_with(g, '[') THEN
         CASE WHEN json_valid(replace(g, '''', '"')) THEN
                coalesce(try(from_json(replace(g, '''', '"'), '[{{"name":"VARCHAR"}}]'))[1].name, 'Unknown')
              WHEN contains(g, '|') THEN {_PIPE_HEAD}
              ELSE {_COMMA_HEAD} END
       ELSE {_PIPE_HEAD} END AS genre
FROM (SELECT id AS movie_id, {_TRIMMED} AS g FROM movies)
"""

REVIEW_CORPUS_INGEST_SQL = """
SELECT review_id, review AS review_text,
       CASE WHEN lower(trim(sentiment)) IN ('positive', 'negative') THEN lower(trim(sentiment)) END,
       CAST(CASE lower(trim(sentiment)) WHEN 'positive' THEN 1 WHEN 'negative' THEN 0 END AS INTEGER)
FROM review_corpus
"""

DETAILS_INGEST_SQL = """
SELECT id AS movie_id, fetched_at, title, imdb_id, release_date,
       coalesce(list_filter(list_transform(genres, lambda g: g.name), lambda n: n IS NOT NULL), []) AS genres,
       coalesce(list_filter(list_transform(genres, lambda g: g.name), lambda n: n IS NOT NULL)[1], 'Unknown'),
       coalesce(list_filter(list_transform(production_companies, lambda g: g.name),
                            lambda n: n IS NOT NULL), []),
       coalesce(list_filter(list_transform(production_companies, lambda g: g.name),
                            lambda n: n IS NOT NULL)[1], 'Unknown'),
       list_filter(credits.crew, lambda c: c.job = 'Director')[1].name,
       coalesce(list_filter(list_transform(credits."cast"[1:5], lambda c: c.name), lambda n: n IS NOT NULL), []),
       coalesce(list_filter(list_transform(credits."cast"[1:5], lambda c: c.name),
                            lambda n: n IS NOT NULL)[1], 'Unknown'),
       coalesce(budget, 0) / 1e6, coalesce(revenue, 0) / 1e6, runtime, vote_average, vote_count, popularity,
       poster_path
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM movie_details)
WHERE rn = 1
"""

_REVIEWS_CTE = """
lp AS (SELECT movie_id, page, arg_max(total_pages, fetched_at) AS tp, arg_max(results, fetched_at) AS res
       FROM review_pages WHERE page BETWEEN 1 AND 3 GROUP BY movie_id, page),
used AS (
  SELECT l.* FROM lp l
  WHERE l.page = 1
     OR (l.page = 2 AND EXISTS (SELECT 1 FROM lp a WHERE a.movie_id = l.movie_id AND a.page = 1 AND 1 < a.tp))
     OR (l.page = 3 AND EXISTS (SELECT 1 FROM lp a WHERE a.movie_id = l.movie_id AND a.page = 1 AND 1 < a.tp)
                    AND EXISTS (SELECT 1 FROM lp b WHERE b.movie_id = l.movie_id AND b.page = 2 AND 2 < b.tp))),
rv AS (
  SELECT movie_id, page, CAST(pos AS INTEGER) AS position, coalesce(r.author, 'Anonymous') AS author,
         r.content AS content,
         CASE WHEN r.author_details.rating <> 0 THEN r.author_details.rating END AS rating,
         r.created_at AS created_at, r.url AS url
  FROM (SELECT movie_id, page, unnest(res) AS r, generate_subscripts(res, 1) AS pos FROM used))
"""

REVIEWS_INGEST_SQL = f"WITH {_REVIEWS_CTE} SELECT * FROM rv"

REVIEW_SNIPPETS_SQL = f"""
WITH {_REVIEWS_CTE}
SELECT movie_id, snippet_rank, author, rating,
       CASE WHEN length(content) <= 200 THEN content ELSE substr(content, 1, 200) || '...' END
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY page, position) AS INTEGER)
                AS snippet_rank FROM rv)
WHERE snippet_rank <= 3
"""

LISTINGS_INGEST_SQL = """
WITH gm AS (SELECT map(list(genre_id), list(name)) AS m FROM genre_map)
SELECT feed, region, time_window, page, fetched_at, CAST(pos AS INTEGER), e.id, coalesce(e.title, 'Unknown'),
       coalesce(e.release_date, ''), coalesce(e.overview, ''), e.poster_path, coalesce(e.vote_average, 0),
       coalesce(e.vote_count, 0), coalesce(e.popularity, 0),
       coalesce(list_transform(e.genre_ids, lambda i: coalesce(m[i], 'Unknown')), [])
FROM (SELECT *, unnest(results[1:20]) AS e, generate_subscripts(results[1:20], 1) AS pos FROM listing_pages), gm
"""

TITLE_SEARCH_SQL = f"""
WITH films AS (
  SELECT id AS movie_id, arg_max(title, vote_count) AS title, arg_max(release_date, vote_count) AS rd,
         arg_max(CASE WHEN isnan(popularity) THEN NULL ELSE popularity END, vote_count) AS pop
  FROM movies GROUP BY id),
f AS (SELECT *, {normalized_title_sql('title')} AS norm FROM films),
fw AS (SELECT *, list_filter(string_split(norm, ' '), lambda w: w <> '') AS words FROM f),
q AS (SELECT *, {normalized_title_sql('query')} AS qnorm FROM title_queries),
qw AS (SELECT *, list_filter(string_split(qnorm, ' '), lambda w: w <> '') AS qwords FROM q),
m AS (
  SELECT qw.query_id, fw.movie_id, fw.title,
         row_number() OVER (PARTITION BY qw.query_id ORDER BY (fw.norm = qw.qnorm) DESC, fw.pop DESC NULLS LAST,
                            fw.movie_id) AS rank
  FROM qw JOIN fw ON len(qw.qwords) > 0 AND list_has_all(fw.words, qw.qwords)
   AND (qw.year IS NULL OR (regexp_matches(fw.rd, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
                            AND year(try_strptime(fw.rd, '%Y-%m-%d')) = qw.year)))
SELECT query_id, CAST(rank AS INTEGER), movie_id, title FROM m WHERE rank <= 10
"""


def review_rollup_sql(lexicon_scores_sql: str) -> str:
    return f"""
WITH {_REVIEWS_CTE},
films AS (SELECT DISTINCT id AS movie_id FROM movies),
r AS (SELECT rv.* FROM rv JOIN films USING (movie_id)),
kept AS (SELECT movie_id, substr(content, 1, 2000) AS t FROM r WHERE length(content) >= 10),
docs AS (SELECT DISTINCT t AS rid, t AS text FROM kept),
{lexicon_scores_sql},
agg AS (SELECT k.movie_id, count(*) AS n, avg(s.compound) AS m FROM kept k JOIN lx_scores s ON s.rid = k.t
        GROUP BY k.movie_id)
SELECT f.movie_id, CAST(coalesce(a.n, 0) AS INTEGER),
       coalesce(a.m, 0.0),
       CASE WHEN coalesce(a.n, 0) >= 20 THEN 1.0 WHEN a.n >= 10 THEN 0.8 WHEN a.n >= 5 THEN 0.6
            WHEN a.n >= 2 THEN 0.4 WHEN a.n >= 1 THEN 0.2 ELSE 0.0 END,
       CASE WHEN NOT EXISTS (SELECT 1 FROM r WHERE r.movie_id = f.movie_id) THEN 'No Reviews'
            WHEN coalesce(a.m, 0) > 0.1 THEN 'Positive' WHEN coalesce(a.m, 0) < -0.1 THEN 'Negative'
            ELSE 'Mixed' END
FROM films f LEFT JOIN agg a USING (movie_id)
"""

REVIEW_ROLLUP_SQL = review_rollup_sql(LEXICON_SCORES_SQL)


# --------------------------------------------------------------------------- exports and loose tables

def csv_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalogue (lists joined by '|') as header CSV and read it back with declared types."""
    from reelflow.sources import csv
    flat = catalog(spark, data_dir)
    for c, t in flat.dtypes:
        if t.startswith("array"):
            flat = flat.withColumn(c, F.array_join(c, "|"))
    path = new_output_dir(spark, "catalog_csv")
    csv.write_csv(flat, path)
    return csv.read_csv(spark, path, flat.schema)


# Header aliases of loosely named film tables and the canonical column each maps to.
HEADER_ALIASES = {
    "Title": "title", "title": "title",
    "Genre": "genre", "genres": "genre",
    "Description": "review_text", "description": "review_text",
    "Revenue (Millions)": "revenue_millions", "revenue": "revenue_millions",
    "Budget": "budget_millions", "budget": "budget_millions",
    "Runtime (Minutes)": "runtime_minutes", "runtime": "runtime_minutes",
    "Rating": "rating", "imdb_score": "rating",
}


def load_loose_table(df: DataFrame) -> DataFrame:
    """Rename aliased headers, keep the first listed genre, put money in millions, drop rows lacking it."""
    renamed, seen = [], set()
    for c in df.columns:
        target = HEADER_ALIASES.get(c, c)
        renamed.append(F.col(f"`{c}`").alias(target if target not in seen else c))
        seen.add(target)
    out = df.select(*renamed)
    if "genre" in out.columns:
        g = cat.primary_genre(F.col("genre"))
        first = F.trim(F.substring_index(g, ",", 1))
        out = out.withColumn("genre", F.when(F.col("genre").isNull(), "Unknown").otherwise(first))
    money = [c for c in ("budget_millions", "revenue_millions") if c in out.columns]
    if len(money) == 2:
        out = cat.harmonize_money(out, "budget_millions", "revenue_millions")
    return out.dropna(subset=money) if money else out


def imdb_table_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movies export loaded as a loosely named film table."""
    return load_loose_table(read_table(spark, data_dir, "movies"))

CSV_ROUNDTRIP_SQL = CATALOG_SQL.replace(
    "SELECT m.id AS movie_id, m.title, m.release_date,", "SELECT * REPLACE (array_to_string(genres, '|') AS genres, "
    "array_to_string(top_cast, '|') AS top_cast) FROM (SELECT m.id AS movie_id, m.title, m.release_date,", 1
) + ")"
