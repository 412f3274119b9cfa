"""Declared schemas of the landed tables.

Reading with a declared schema avoids an inference pass over the data and
pins the types every job relies on; nested payloads get their full structure.
"""

from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


MOVIES = _s(("id", LongType()), ("title", StringType()), ("original_title", StringType()),
            ("original_language", StringType()), ("budget", LongType()), ("revenue", LongType()),
            ("popularity", DoubleType()), ("runtime", DoubleType()), ("vote_average", DoubleType()),
            ("vote_count", LongType()), ("release_date", StringType()), ("status", StringType()),
            ("overview", StringType()), ("tagline", StringType()), ("homepage", StringType()),
            ("genres", StringType()), ("keywords", StringType()),
            ("production_companies", StringType()), ("production_countries", StringType()),
            ("spoken_languages", StringType()))

CREDITS = _s(("movie_id", LongType()), ("title", StringType()), ("cast", StringType()),
             ("crew", StringType()))

_ID_NAME_INT = _s(("id", IntegerType()), ("name", StringType()))
_ID_NAME_LONG = _s(("id", LongType()), ("name", StringType()))

MOVIE_DETAILS = _s(
    ("id", LongType()), ("fetched_at", TimestampType()), ("imdb_id", StringType()),
    ("title", StringType()), ("original_title", StringType()), ("overview", StringType()),
    ("tagline", StringType()), ("status", StringType()), ("release_date", StringType()),
    ("budget", LongType()), ("revenue", LongType()), ("runtime", LongType()),
    ("vote_average", DoubleType()), ("vote_count", LongType()), ("popularity", DoubleType()),
    ("poster_path", StringType()), ("backdrop_path", StringType()), ("homepage", StringType()),
    ("genres", ArrayType(_ID_NAME_INT)), ("production_companies", ArrayType(_ID_NAME_LONG)),
    ("credits", _s(("cast", ArrayType(_s(("name", StringType()), ("character", StringType()),
                                          ("profile_path", StringType())))),
                   ("crew", ArrayType(_s(("name", StringType()), ("job", StringType())))))))

REVIEW = _s(("author", StringType()), ("content", StringType()), ("created_at", StringType()),
            ("url", StringType()),
            ("author_details", _s(("name", StringType()), ("username", StringType()),
                                  ("avatar_path", StringType()), ("rating", DoubleType()))))

REVIEW_PAGES = _s(("movie_id", LongType()), ("page", IntegerType()), ("total_pages", IntegerType()),
                  ("fetched_at", TimestampType()), ("results", ArrayType(REVIEW)))

LISTING_ENTRY = _s(("id", LongType()), ("title", StringType()), ("release_date", StringType()),
                   ("overview", StringType()), ("poster_path", StringType()),
                   ("vote_average", DoubleType()), ("vote_count", LongType()),
                   ("popularity", DoubleType()), ("genre_ids", ArrayType(IntegerType())))

LISTING_PAGES = _s(("feed", StringType()), ("region", StringType()), ("time_window", StringType()),
                   ("page", IntegerType()), ("total_pages", IntegerType()),
                   ("fetched_at", TimestampType()), ("results", ArrayType(LISTING_ENTRY)))

REVIEW_CORPUS = _s(("review_id", LongType()), ("review", StringType()), ("sentiment", StringType()))

SCORE_REQUESTS = _s(("request_id", LongType()), ("received_at", TimestampType()),
                    ("budget_millions", DoubleType()), ("genre", StringType()),
                    ("sentiment", DoubleType()), ("vote_average", DoubleType()),
                    ("vote_count", LongType()), ("runtime", IntegerType()),
                    ("popularity", DoubleType()), ("release_date", StringType()),
                    ("genres", ArrayType(StringType())), ("studio", StringType()))

SCENARIOS = _s(("scenario_id", LongType()), ("kind", StringType()), ("genre", StringType()),
               ("budget_millions", DoubleType()), ("target_multiple", DoubleType()))

TITLE_QUERIES = _s(("query_id", LongType()), ("query", StringType()), ("year", IntegerType()),
                   ("asked_at", TimestampType()))

GENRE_MAP = _s(("genre_id", IntegerType()), ("name", StringType()))

LEXICON = _s(("token", StringType()), ("valence", DoubleType()), ("kind", StringType()))

STUDIO_TIERS = _s(("company", StringType()), ("tier", StringType()), ("rule", StringType()))

TABLES = {
    "movies": MOVIES, "credits": CREDITS, "movie_details": MOVIE_DETAILS,
    "review_pages": REVIEW_PAGES, "listing_pages": LISTING_PAGES,
    "review_corpus": REVIEW_CORPUS, "score_requests": SCORE_REQUESTS, "scenarios": SCENARIOS,
    "title_queries": TITLE_QUERIES, "genre_map": GENRE_MAP, "lexicon": LEXICON,
    "studio_tiers": STUDIO_TIERS,
}
