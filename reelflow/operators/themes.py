"""What audiences praise and what they complain about: the words that set a genre's good reviews apart from its bad ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.session import shared_dir

GOOD_RATING = 7.0  # from here on a review is good
BAD_RATING = 5.0  # below, it is bad; ratings of 0 are missing ones
TOP_WORDS = 20
WORD = r"\p{L}[\p{L}\p{M}]*(?:'[\p{L}\p{M}]+)*"


def distinct_words(content: Column) -> Column:
    """Lower-cased words of a review, each once: letters with their marks and inner apostrophes; tags count as spaces."""
    text = F.lower(F.regexp_replace(content, "<[^>]*>", " "))
    return F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))


def rated_reviews(pages: DataFrame) -> DataFrame:
    """Good and bad reviews of all landed pages; equal ones landed again are one."""
    entries = pages.select("movie_id", F.explode("results").alias("r")).select(
        "movie_id", "r.author", "r.created_at", "r.content", F.col("r.author_details.rating").alias("rating"))
    good = (F.col("rating") >= GOOD_RATING) & ~F.isnan("rating")
    bad = (F.col("rating") > 0) & (F.col("rating") < BAD_RATING)
    return entries.where(good | bad).dropDuplicates().select("movie_id", "content", (F.col("rating") >= GOOD_RATING).alias("good"))


def review_themes(reviews: DataFrame, genres: DataFrame, top: int = TOP_WORDS) -> DataFrame:
    """The ``top`` words of praise and of complaint per genre, by the z score of the difference between two shares.

    ``reviews`` has (movie_id, content, good), ``genres`` has (movie_id, genre).
    Reviews without words or of films without a genre row don't count; a genre
    without good or without bad reviews gives no rows.  Words are counted per
    film before genres join, so a film with most of the reviews is no hot key.
    """
    shared_dir(reviews.sparkSession)
    said = reviews.select("movie_id", "good", distinct_words(F.col("content")).alias("words")).where(F.size("words") > 0)
    # the empty word stands for the review itself
    per_film = said.select("movie_id", "good", F.explode(F.array_append("words", F.lit(""))).alias("word")).groupBy("movie_id", "word").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    counts = per_film.join(genres, "movie_id").groupBy("genre", "word").agg(
        F.sum("good").alias("good_reviews"), F.sum("bad").alias("bad_reviews")).checkpoint(eager=True)
    sizes = counts.where("word = '' and good_reviews > 0 and bad_reviews > 0").select(
        "genre", F.col("good_reviews").alias("all_good"), F.col("bad_reviews").alias("all_bad"))
    share = (F.col("good_reviews") + F.col("bad_reviews")) / (F.col("all_good") + F.col("all_bad"))
    spread = F.sqrt(share * (1 - share) * (1 / F.col("all_good") + 1 / F.col("all_bad")))
    apart = F.col("good_reviews") / F.col("all_good") - F.col("bad_reviews") / F.col("all_bad")
    scored = counts.where("word != ''").join(sizes, "genre").withColumn("z", F.when(spread > 0, apart / spread).otherwise(0.0)).where("z != 0")
    scored = scored.withColumn("side", F.when(F.col("z") > 0, "praise").otherwise("complaint"))
    order = Window.partitionBy("genre", "side").orderBy(F.abs("z").desc(), "word")
    return scored.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= top).select(
        "genre", "side", "rank", "word", "good_reviews", "bad_reviews", "z")
