"""Review-text jobs: dealt corpus reviews, overview templates, model sentiment, review themes, synthetic films."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import catalog as cat
from reelflow.operators import classifier, reviews, synthetic, themes
from reelflow.plans.common import catalog_table, parse_records_sql, registered_table, write_table
from reelflow.plans.enrichment import ENRICHED_INPUTS, enriched_table
from reelflow.sources.tables import read_table


def films_with_rating(catalog_df: DataFrame) -> DataFrame:
    """Distinct catalogue films with their rating (the largest when copies differ)."""
    return catalog_df.groupBy("movie_id").agg(F.max("vote_average").alias("rating"))


def review_attach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal labelled corpus reviews to catalogue films and write the catalogue with review text."""
    cat_df = catalog_table(spark, data_dir)
    dealt = write_table(spark, reviews.attach_reviews(films_with_rating(cat_df),
                                                      read_table(spark, data_dir, "review_corpus")),
                        "attached_reviews")
    write_table(spark, cat_df.drop("review_text").join(dealt.drop("n_positive", "n_negative"), "movie_id"),
                "catalog_with_reviews")
    return dealt


def review_from_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's overview behind a template sentence for its genre (placeholder when missing)."""
    movies = read_table(spark, data_dir, "movies")
    films = movies.select(F.col("id").alias("movie_id"), cat.primary_genre(F.col("genres")).alias("genre"),
                          "overview")
    return reviews.reviews_from_overview(films)


MODEL_SCORED_INPUTS = ENRICHED_INPUTS + ("review_corpus",)


def scored_by_model(spark: SparkSession, data_dir: str, rebuild: bool = False) -> DataFrame:
    """The enriched catalogue with classifier scores, stored once per version of its inputs."""
    def build():
        model = classifier.train_classifier(read_table(spark, data_dir, "review_corpus"))
        return classifier.model_scores(enriched_table(spark, data_dir), "clean_text", model)
    return registered_table(spark, data_dir, "model_scored_catalog", MODEL_SCORED_INPUTS, build, rebuild)


def model_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue film's review text scored by the corpus-trained classifier (trained afresh)."""
    return scored_by_model(spark, data_dir, rebuild=True).select("movie_id", "title", "genre", "model_score")


def engine_agreement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far lexicon and classifier sentiment agree over the catalogue."""
    return classifier.engine_agreement(scored_by_model(spark, data_dir))


def genre_engine_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean lexicon and classifier sentiment per genre."""
    return classifier.genre_engine_means(scored_by_model(spark, data_dir))


def synthetic_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stand-in catalogue with as many films as the movies table has distinct ids."""
    movies = read_table(spark, data_dir, "movies")
    n = movies.select("id").distinct().count()
    ids = spark.range(n).select((F.col("id") + 1).alias("movie_id"))
    films = movies.select(cat.primary_genre(F.col("genres")).alias("genre"), "budget", "revenue", "vote_average", "vote_count")
    return synthetic.synthetic_catalog(ids, films)


def review_themes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of praise and complaint per genre, over every landed review."""
    genre = F.coalesce(F.get("genres", F.lit(0)), F.lit("Unknown"))
    films = cat.catalog_columns(read_table(spark, data_dir, "movies")).select("movie_id", "vote_count", genre.alias("genre")).groupBy("movie_id").agg(
        F.min_by("genre", F.struct(-F.col("vote_count"), "genre")).alias("genre"))
    return themes.review_themes(themes.rated_reviews(read_table(spark, data_dir, "review_pages")), films)


REVIEW_THEMES_SQL = f"""
WITH films AS (
  SELECT movie_id, arg_min(genre, (-vote_count, genre)) AS genre FROM (
    SELECT id AS movie_id, vote_count, coalesce(list_filter(list_transform({parse_records_sql('genres', '[{"name":"VARCHAR"}]')},
           lambda r: r.name), lambda n: n IS NOT NULL)[1], 'Unknown') AS genre FROM movies) GROUP BY movie_id),
entries AS (
  SELECT DISTINCT movie_id, r.author, r.created_at, r.content, r.author_details.rating AS rating
  FROM (SELECT movie_id, unnest(results) AS r FROM review_pages)),
said AS (
  SELECT genre, rating >= 7 AS good,
         list_distinct(regexp_extract_all(lower(regexp_replace(content, '<[^>]*>', ' ', 'g')), '{themes.WORD.replace("'", "''")}')) AS words
  FROM entries JOIN films USING (movie_id) WHERE NOT isnan(rating) AND (rating >= 7 OR (rating > 0 AND rating < 5))),
sizes AS (SELECT genre, count(*) FILTER (good) AS g, count(*) FILTER (NOT good) AS b FROM said WHERE len(words) > 0 GROUP BY genre),
counts AS (
  SELECT genre, word, count(*) FILTER (good) AS good_reviews, count(*) FILTER (NOT good) AS bad_reviews
  FROM (SELECT genre, good, unnest(words) AS word FROM said) GROUP BY genre, word),
shares AS (SELECT *, (good_reviews + bad_reviews) / (g + b) AS p FROM counts JOIN sizes USING (genre) WHERE g > 0 AND b > 0),
scored AS (SELECT *, CASE WHEN p = 1 THEN 0 ELSE (good_reviews / g - bad_reviews / b) / sqrt(p * (1 - p) * (1 / g + 1 / b)) END AS z FROM shares),
sides AS (SELECT *, CASE WHEN z > 0 THEN 'praise' ELSE 'complaint' END AS side FROM scored WHERE z <> 0)
SELECT genre, side, row_number() OVER (PARTITION BY genre, side ORDER BY abs(z) DESC, word) AS rank, word, good_reviews, bad_reviews, z
FROM sides QUALIFY rank <= 20
"""
