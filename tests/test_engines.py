"""Agreement of two sentiment scores, by hand."""

import pytest

from reelflow.operators import classifier


def test_agreement_and_genre_means(spark):
    rows = [("Drama", 0.5, 0.9), ("Drama", -0.5, 0.7), ("Crime", 0.0, 0.0), ("Crime", -1.0, -0.6), ("Crime", None, 0.5)]
    df = spark.createDataFrame(rows, "genre string, sentiment_score double, model_score double")
    got = classifier.engine_agreement(df).first()
    assert (got["n"], got["sign_agreement"], got["disagreements"]) == (4, 0.75, 1)
    assert got["lexicon_mean"] == pytest.approx(-0.25) and got["model_mean"] == pytest.approx(0.3)
    assert got["pearson_r"] == pytest.approx(0.95 / (1.25 * 1.41) ** 0.5)
    means = [(r["rank"], r["genre"], r["n"]) for r in classifier.genre_engine_means(df).orderBy("rank").collect()]
    assert means == [(1, "Crime", 3), (2, "Drama", 2)]
