"""Model features for films: calendar, track records, genre and studio indicators.

Vocabularies (genre names) are fitted from the data, checked for size and kept
as literal arrays, so encoding a row is a JVM expression with no join.  Track
records are grouped aggregates joined back on the person's name; the join is
a shuffle join (people tables grow with the catalogue), and adaptive execution
splits the few prolific directors and actors that own hundreds of films.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.functions.dates import calendar_columns
from reelflow.functions.lookups import bounded_rows, literal_array

NUMERIC_FEATURES = ("sentiment_score", "budget_millions", "release_month", "is_summer_release",
                    "is_holiday_release", "director_avg_revenue", "director_movie_count",
                    "lead_actor_avg_revenue", "vote_average", "vote_count", "popularity", "runtime",
                    "num_genres", "log_budget", "budget_per_vote")
STUDIO_FEATURES = ("studio_major", "studio_mid")
MAX_VOCABULARY = 10_000

FEATURE_COLUMNS = ["movie_id", "revenue_millions", "sentiment_score", "budget_millions", "release_month",
                   "release_year", "release_quarter", "is_summer_release", "is_holiday_release",
                   "director_avg_revenue", "director_movie_count", "lead_actor_avg_revenue",
                   "vote_average", "vote_count", "popularity", "runtime", "num_genres", "log_budget",
                   "budget_per_vote", "genre_flags", "studio_major", "studio_mid"]


def fit_vocabulary(df: DataFrame, values: Column, limit: int = MAX_VOCABULARY) -> list[str]:
    """Sorted distinct non-null values (binary order), size-checked before collecting."""
    rows = bounded_rows(df.select(values.alias("v")).where(F.col("v").isNotNull()).distinct(), limit)
    return sorted((r["v"] for r in rows), key=lambda s: s.encode("utf-8"))


def flags(vocabulary: list[str], present: callable) -> Column:
    """map<string,int>: 1 where ``present(name)`` holds, else 0, for every vocabulary name."""
    names = literal_array(vocabulary)
    return F.map_from_arrays(names, F.transform(names, lambda g: F.coalesce(present(g), F.lit(False)).cast("int")))


@dataclass
class TrackRecords:
    """Per-person revenue lookups fitted on a set of films."""
    director: DataFrame
    lead_actor: DataFrame

    @classmethod
    def fit(cls, films: DataFrame) -> "TrackRecords":
        d = films.groupBy("director").agg(F.avg("revenue_millions").alias("director_avg_revenue"),
                                          F.count(F.lit(1)).alias("director_movie_count"))
        a = films.groupBy("lead_actor").agg(F.avg("revenue_millions").alias("lead_actor_avg_revenue"))
        return cls(d, a)

    def apply(self, films: DataFrame) -> DataFrame:
        return films.join(self.director, "director", "left").join(self.lead_actor, "lead_actor", "left")


@dataclass
class FeatureModel:
    """The fitted parts of feature engineering: genre vocabulary and track records."""
    genres: list[str]
    records: TrackRecords

    @classmethod
    def fit(cls, films: DataFrame) -> "FeatureModel":
        return cls(fit_vocabulary(films, F.explode("genres")), TrackRecords.fit(films))

    def save(self, path: str) -> None:
        spark = self.records.director.sparkSession
        spark.createDataFrame([(g,) for g in self.genres], "genre string").coalesce(1) \
            .write.parquet(f"{path}/genre_vocabulary")
        self.records.director.write.parquet(f"{path}/director_records")
        self.records.lead_actor.write.parquet(f"{path}/lead_actor_records")

    @classmethod
    def load(cls, spark, path: str) -> "FeatureModel":
        vocab = [r["genre"] for r in bounded_rows(spark.read.parquet(f"{path}/genre_vocabulary"))]
        return cls(sorted(vocab, key=lambda s: s.encode("utf-8")),
                   TrackRecords(spark.read.parquet(f"{path}/director_records"),
                                spark.read.parquet(f"{path}/lead_actor_records")))

    def transform(self, enriched_films: DataFrame) -> DataFrame:
        """Feature columns for each film row (see ``FEATURE_COLUMNS``)."""
        cal = calendar_columns(F.col("release_date"))
        with_records = self.records.apply(enriched_films)
        genre_flags = flags(self.genres, lambda g: F.array_contains(F.col("genres"), g))
        return with_records.select(
            "movie_id", "revenue_millions", "sentiment_score", "budget_millions",
            *[cal[c].alias(c) for c in ("release_month", "release_year", "release_quarter",
                                        "is_summer_release", "is_holiday_release")],
            "director_avg_revenue", "director_movie_count", "lead_actor_avg_revenue",
            "vote_average", "vote_count", "popularity", "runtime",
            F.size("genres").cast("int").alias("num_genres"),
            F.log1p("budget_millions").alias("log_budget"),
            F.try_divide(F.col("budget_millions"), F.col("vote_count") + 1).alias("budget_per_vote"),
            genre_flags.alias("genre_flags"),
            (F.col("studio_tier") == "Major").cast("int").alias("studio_major"),
            (F.col("studio_tier") == "Mid").cast("int").alias("studio_mid"))


def feature_names(genres: list[str]) -> list[str]:
    """Ordered names of the model's feature vector."""
    return list(NUMERIC_FEATURES) + [f"genre_{g}" for g in genres] + list(STUDIO_FEATURES)


def feature_matrix(features: DataFrame, genres: list[str]) -> DataFrame:
    """movie_id, ordered ``features`` array<double> and ``label``; incomplete rows dropped."""
    parts = ([F.col(c).cast("double") for c in NUMERIC_FEATURES]
             + [F.col("genre_flags")[g].cast("double") for g in genres]
             + [F.col(c).cast("double") for c in STUDIO_FEATURES])
    arr = F.array(*parts)
    nan_free = F.forall(arr, lambda x: x.isNotNull() & ~F.isnan(x))
    return (features.select("movie_id", arr.alias("features"),
                            F.col("revenue_millions").cast("double").alias("label"))
            .where(F.col("label").isNotNull() & ~F.isnan("label") & nan_free))


def primary_genre_onehot(df: DataFrame, genre_col: str = "genre") -> tuple[DataFrame, list[str], str | None]:
    """Primary-genre dummies dropping the first level (binary order); returns (rows, levels, dropped)."""
    vocab = fit_vocabulary(df, F.col(genre_col))
    dropped, kept = (vocab[0], vocab[1:]) if vocab else (None, [])
    dummies = flags(kept, lambda g: F.col(genre_col) == g)
    return (df.select("movie_id", genre_col, dummies.alias("genre_dummies"),
                      F.lit(dropped).cast("string").alias("dropped_level")), kept, dropped)


# assumed ranges of a column that arrives already normalized to [0, 1]
ASSUMED_RANGES = {"budget_millions": (1.0, 300.0), "revenue_millions": (0.1, 1000.0)}


def scale_params(df: DataFrame, columns=("budget_millions", "revenue_millions")) -> DataFrame:
    """Per column: whether every value lies in [0, 1], and the min and max to scale by."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi")]
    bounds = df.agg(*aggs)
    rows = []
    for c in columns:
        lo, hi = F.col(f"{c}__lo"), F.col(f"{c}__hi")
        normalized = F.coalesce((lo >= 0) & (hi <= 1), F.lit(False))
        a_lo, a_hi = ASSUMED_RANGES.get(c, (0.0, 1.0))
        rows.append(F.struct(F.lit(c).alias("variable"), normalized.alias("normalized"),
                             F.when(normalized, F.lit(a_lo)).otherwise(lo).cast("double").alias("min"),
                             F.when(normalized, F.lit(a_hi)).otherwise(hi).cast("double").alias("max")))
    return bounds.select(F.inline(F.array(*rows)))

