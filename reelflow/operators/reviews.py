"""Review text for catalogue films: dealt corpus reviews or overview templates.

Dealing reviews without reuse is a running sum: films in id order take
consecutive slots from the front of each labelled pool.  The slots a film
takes are its exclusive prefix sum of quotas plus 0..quota-1; exploding them
and equi-joining to the pools ranked by a seeded hash deals every review to
at most one film, with no sequential loop and no group larger than a film's
quota.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.operators.ordering import with_exclusive_prefix_sums, with_global_index
from reelflow.operators.payloads import corpus_rows

REVIEWS_PER_FILM = 3
REVIEW_CHARS = 300
TEXT_CHARS = 1500
SEPARATOR = " | "
SEED = 42
# Text a film gets when no review is left for it.
PLACEHOLDER = "Nobody has reviewed this film yet."
CORPUS_SOURCE = "imdb_50k"
OVERVIEW_SOURCE = "overview_generated"
MIN_OVERVIEW_CHARS = 5
MISSING_OVERVIEW = "its plot has not been described."

# What a film's overview is put behind: one reading each of liked, mixed and plain, with the genre's name.
OPENINGS = ("Viewers who enjoy {genre} will be glad they came: {overview}",
            "Opinions on this {genre} title are split: {overview}",
            "What to expect from this {genre} title: {overview}")
ANY_GENRE = "feature"


def quotas(rating: Column, n: int = REVIEWS_PER_FILM) -> tuple[Column, Column]:
    """(positive, negative) reviews wanted for a film of this rating."""
    pos = F.when(rating >= 7, n).when((rating >= 5) | rating.isNull(), max(1, n - 1)).otherwise(0)
    return pos, F.lit(n) - pos


def ranked_pool(corpus: DataFrame, label: str, seed: int = SEED) -> DataFrame:
    """Distinct review ids of one label in a seeded hash order, with 0-based slot numbers."""
    rows = corpus_rows(corpus).where(F.col("label") == label)
    distinct = rows.groupBy("review_id").agg(F.first("review_text").alias("review_text"))
    h = F.xxhash64(F.lit(seed), F.col("review_id"))
    return (with_global_index(distinct, [h, F.col("review_id")], "slot")
            .select(F.lit(label).alias("label"), "slot", "review_id", "review_text"))


def attach_reviews(films: DataFrame, corpus: DataFrame, n: int = REVIEWS_PER_FILM) -> DataFrame:
    """Deal labelled reviews to films (distinct movie_id, rating) in id order, without reuse."""
    pos_pool = ranked_pool(corpus, "positive")
    neg_pool = ranked_pool(corpus, "negative")
    sizes = {r["label"]: r["n"] for r in pos_pool.unionByName(neg_pool).groupBy("label")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    want_pos, want_neg = quotas(F.col("rating"), n)
    wanted = films.select("movie_id", want_pos.alias("q_pos"), want_neg.alias("q_neg"))
    dealt = with_exclusive_prefix_sums(wanted, [F.col("movie_id")], ["q_pos", "q_neg"])

    def taken(label, q, before):
        size = sizes.get(label, 0)
        return F.greatest(F.least(F.col(q), F.lit(size) - F.col(before)), F.lit(0))

    dealt = (dealt.withColumn("n_positive", taken("positive", "q_pos", "q_pos_before").cast("int"))
             .withColumn("n_negative", taken("negative", "q_neg", "q_neg_before").cast("int")))
    slots = (dealt.select("movie_id", F.lit("positive").alias("label"), F.lit(0).alias("side"),
                          F.col("q_pos_before").alias("start"), F.col("n_positive").alias("k"))
             .unionByName(dealt.select("movie_id", F.lit("negative").alias("label"), F.lit(1).alias("side"),
                                       F.col("q_neg_before").alias("start"), F.col("n_negative").alias("k")))
             .where(F.col("k") > 0)
             .select("movie_id", "label", "side",
                     F.explode(F.sequence(F.col("start"), F.col("start") + F.col("k") - 1)).alias("slot")))
    pool = pos_pool.unionByName(neg_pool)
    texts = (slots.join(pool, ["label", "slot"])
             .groupBy("movie_id")
             .agg(F.sort_array(F.collect_list(F.struct("side", "slot", F.substring("review_text", 1, REVIEW_CHARS)
                                                       .alias("t")))).alias("parts")))
    joined_text = F.substring(F.array_join(F.col("parts.t"), SEPARATOR), 1, TEXT_CHARS)
    return (dealt.join(texts, "movie_id", "left")
            .select("movie_id", "n_positive", "n_negative",
                    F.coalesce(joined_text, F.lit(PLACEHOLDER)).alias("review_text"),
                    F.lit(CORPUS_SOURCE).alias("review_source")))


def reviews_from_overview(films: DataFrame, seed: int = SEED) -> DataFrame:
    """Prefix each film's overview with one of three sentences that name its genre.

    The sentence is chosen by a seeded hash of the film key, so a film always gets the same one.
    """
    ov, genre = F.col("overview"), F.lower(F.col("genre"))
    text = F.when(ov.isNull() | (F.length(ov) < MIN_OVERVIEW_CHARS), F.lit(MISSING_OVERVIEW)).otherwise(ov)
    named = F.when(genre.isNull() | (genre == "unknown"), F.lit(ANY_GENRE)).otherwise(genre)
    opening = F.get(F.array(*map(F.lit, OPENINGS)), F.pmod(F.xxhash64(F.lit(seed), F.col("movie_id")), F.lit(len(OPENINGS))).cast("int"))
    return films.select("movie_id", "genre",
                        F.replace(F.replace(opening, F.lit("{genre}"), named), F.lit("{overview}"), text).alias("review_text"),
                        F.lit(OVERVIEW_SOURCE).alias("review_source"))
