"""Model-based sentiment: a text classifier scored on review text, and its agreement with the lexicon.

The classifier is a Spark ML pipeline (tokens, hashed term frequencies,
inverse document frequency, logistic regression) trained on the labelled
review corpus, so training and scoring are distributed and grow with the
corpus.  A score is the predicted label's probability, signed by the label,
on the text's first 1,500 characters (training reads whole texts); blank
text scores 0.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.functions.text import strip_tags
from reelflow.operators.payloads import corpus_rows

SCORED_CHARS = 1500
HASH_FEATURES = 1 << 18


def train_classifier(corpus: DataFrame) -> PipelineModel:
    """Fit the text classifier on labelled corpus reviews (tags removed, whole texts)."""
    rows = corpus_rows(corpus).where(F.col("polarity").isNotNull()).select(
        strip_tags(F.col("review_text")).alias("text"),
        F.col("polarity").cast("double").alias("label"))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}']+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=HASH_FEATURES),
        IDF(inputCol="tf", outputCol="tfidf"),
        LogisticRegression(featuresCol="tfidf", labelCol="label", maxIter=50, regParam=0.01)])
    return pipeline.fit(rows)


def model_scores(df: DataFrame, text_col: str, model: PipelineModel, out: str = "model_score") -> DataFrame:
    """Add ``out``: +p if the text reads positive, -p if negative, 0 for blank text."""
    text = F.substring(F.coalesce(F.col(text_col), F.lit("")), 1, SCORED_CHARS)
    staged = df.withColumn("text", text)
    scored = model.transform(staged)
    p_pos = vector_to_array("probability")[1]
    signed = F.when(F.trim(F.col("text")) == "", 0.0).when(p_pos >= 0.5, p_pos).otherwise(-(1 - p_pos))
    return scored.withColumn(out, signed).drop("text", "tokens", "tf", "tfidf", "rawPrediction",
                                                "probability", "prediction")


def engine_agreement(df: DataFrame, a: str = "sentiment_score", b: str = "model_score") -> DataFrame:
    """Sign agreement share, disagreements, Pearson r, and both means and sample deviations."""
    same = F.signum(F.col(a)) == F.signum(F.col(b))
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
    g = df.agg(F.count(F.when(both, 1)).alias("n"), F.count_if(both & same).alias("agree"),
               F.count_if(both & ~same).alias("disagreements"), F.covar_samp(x, y).alias("cov"),
               F.stddev_samp(x).alias("sx"), F.stddev_samp(y).alias("sy"),
               F.avg(a).alias("lexicon_mean"), F.avg(b).alias("model_mean"),
               F.stddev_samp(a).alias("lexicon_std"), F.stddev_samp(b).alias("model_std"))
    ok = (F.col("sx") > 0) & (F.col("sy") > 0)
    return g.select("n", F.when(F.col("n") > 0, F.col("agree") / F.col("n")).alias("sign_agreement"),
                    "disagreements", F.when(ok, F.col("cov") / (F.col("sx") * F.col("sy"))).alias("pearson_r"),
                    "lexicon_mean", "model_mean", "lexicon_std", "model_std")


def genre_engine_means(df: DataFrame, a: str = "sentiment_score", b: str = "model_score") -> DataFrame:
    """Mean lexicon and model sentiment per genre, ascending by the lexicon mean."""
    g = df.groupBy("genre").agg(F.avg(a).alias("lexicon_mean"), F.avg(b).alias("model_mean"),
                                F.count(F.lit(1)).alias("n"))
    # one row per genre: ranking the small aggregate in one partition is cheap
    w = Window.orderBy(F.col("lexicon_mean").asc_nulls_last(), F.col("genre"))
    return g.withColumn("rank", F.row_number().over(w).cast("int"))
