"""The whole batch flow in one job: catalogue, review text, sentiment, features, models, outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import features as feat
from reelflow.operators import reviews
from reelflow.operators.sentiment import Lexicon
from reelflow.plans.common import catalog_table, enrich, write_table
from reelflow.plans.enrichment import ENRICHED_COLUMNS
from reelflow.plans.modeling import FeatureSet, holdout_report, train_models
from reelflow.plans.reviews import films_with_rating
from reelflow.sources.tables import read_table


def attach_review_text(spark: SparkSession, data_dir: str, catalog_df: DataFrame) -> DataFrame:
    """The catalogue with dealt corpus reviews as review text (overview templates without a corpus)."""
    corpus = read_table(spark, data_dir, "review_corpus")
    if corpus.limit(1).count() > 0:
        texts = reviews.attach_reviews(films_with_rating(catalog_df), corpus)
    else:
        films = catalog_df.select("movie_id", "genre", F.col("review_text").alias("overview")).dropDuplicates(
            ["movie_id"])
        texts = reviews.reviews_from_overview(films)
    return catalog_df.drop("review_text").join(texts.select("movie_id", "review_text", "review_source"),
                                               "movie_id")


def batch_revenue_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every batch step; list the tables written with row counts, the best model and skipped learners."""
    cat_df = catalog_table(spark, data_dir)
    with_text = write_table(spark, attach_review_text(spark, data_dir, cat_df), "catalog_with_reviews")
    lex = Lexicon.from_table(read_table(spark, data_dir, "lexicon"))
    scored = write_table(spark, enrich(with_text, lex), "scored_catalog_run")
    model = feat.FeatureModel.fit(scored)
    table = write_table(spark, model.transform(scored).select(*feat.FEATURE_COLUMNS), "features_run")
    fs = FeatureSet(model, table, feat.feature_names(model.genres))
    run = train_models(spark, data_dir, features=fs, kind="batch")
    test = spark.read.parquet(f"{run.path}/split").where(F.col("split") == "test").drop("split")
    predictions = write_table(spark, holdout_report(run.predict(run.best, test),
                                                    cat_df.select("movie_id", "title", "genre", "budget_millions")),
                              "predictions_run")
    enriched_out = write_table(spark, scored.select(*ENRICHED_COLUMNS, "review_source"), "enriched_run")
    steps = [("catalog", cat_df), ("catalog_with_reviews", with_text), ("enriched_catalog", enriched_out),
             ("features", table), ("model_comparison", run.comparison), ("predictions", predictions)]
    rows = [(i + 1, name, df.count()) for i, (name, df) in enumerate(steps)]
    skipped = ",".join(run.skipped)
    return spark.createDataFrame([(i, n, c, run.best, skipped) for i, n, c in rows],
                                 "step int, output string, rows bigint, best_model string, skipped string")
