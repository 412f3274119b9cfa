"""Rule boundaries, text-normalizer laws and model round trips on rows built here."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelflow.functions.text import clean_review, normalize_title
from reelflow.operators import models
from reelflow.operators.models import TreeSpec
from reelflow.operators.releases import series_name

# made-up titles and review fragments with accents, no-break spaces, year suffixes, tags and links
ODD_TEXT = ["  The Matrix (1999) ", "AMÉLIE", "Crouching Tiger,  Hidden Dragon!", None, "",
            "Se7en (1995)(1995)", "<b>Great</b> film http://x.y/z www.site.com ok?!", "naïve—café's \t tab",
            "漢字 タイトル (2001)", "don't-stop", "(2020)", "a b"]


@pytest.mark.parametrize("fn", [normalize_title, clean_review], ids=["normalize_title", "clean_review"])
def test_normalizers_are_idempotent_and_ignore_case(spark, fn):
    df = spark.createDataFrame([(t,) for t in ODD_TEXT], "t string")
    once = df.select(fn(F.col("t")).alias("a"), fn(F.upper(F.col("t"))).alias("u"))
    twice = once.select("a", "u", fn(F.col("a")).alias("aa"))
    for r in twice.collect():
        assert r["a"] == r["aa"]
        assert r["a"] == r["u"]


def test_normalize_title_examples(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXT[:4]], "t string")
    got = [r[0] for r in df.select(normalize_title(F.col("t"))).collect()]
    assert got == ["the matrix", "amélie", "crouching tiger hidden dragon", ""]


def test_series_names_ignore_subtitles_numbers_and_years(spark):
    titles = {"Rising Mirror": "rising mirror", " RISING MIRROR II (1999)": "rising mirror", "Rising Mirror 20: Dawn": "rising mirror",
              "Rising Mirror 21": "rising mirror 21", "Rising Mirror I": "rising mirror i", "IV": "iv", "12": "12", ": Dawn": ""}
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    assert {r[0]: r[1] for r in df.select("title", series_name(F.col("title"))).collect()} == titles


SMALL_FOREST = TreeSpec("random_forest", "forest", 20, 4, 1)
SMALL_BOOSTING = TreeSpec("gradient_boosting", "boosting", 20, 3, 1, 1.0, 0.1)


def test_linear_model_round_trip(spark):
    df = spark.createDataFrame([(i, [float(i), float(i % 3)], 2.0 * i + 1) for i in range(20)],
                               "movie_id bigint, features array<double>, label double")
    fit = models.LinearFit.fit(df, ["x", "m"])
    assert fit.coefficients[0] == pytest.approx(2.0) and fit.intercept == pytest.approx(1.0)
    path = os.path.join(tempfile.mkdtemp(prefix="lin-", dir=os.environ.get("TMPDIR", "/tmp")), "m")
    fit.save(spark, path)
    again = models.LinearFit.load(spark, path)
    assert again == fit


def test_feature_model_round_trip(spark, small_dir):
    from reelflow.operators.features import FEATURE_COLUMNS, FeatureModel
    from reelflow.plans import modeling
    from tests.compare import rows_equal
    films = modeling.scored_catalog_table(spark, small_dir)
    model = FeatureModel.fit(films)
    path = os.path.join(tempfile.mkdtemp(prefix="features-", dir=os.environ.get("TMPDIR", "/tmp")), "fm")
    model.save(path)
    again = FeatureModel.load(spark, path)
    assert again.genres == model.genres
    a = [tuple(r) for r in model.transform(films).select(*FEATURE_COLUMNS).collect()]
    b = [tuple(r) for r in again.transform(films).select(*FEATURE_COLUMNS).collect()]
    ok, msg = rows_equal(a, b)
    assert ok, msg


def test_normalizer_laws_on_random_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("abcXYZ éÉñß09 _-'!?.,()<>/:  \t\n") + ["http", "www", "(1999)"])
    texts = st.lists(st.lists(alphabet, max_size=12).map("".join), min_size=1, max_size=25)

    @settings(max_examples=5, deadline=None)
    @given(texts)
    def check(batch):
        df = spark.createDataFrame([(t,) for t in batch], "t string")
        out = df.select(normalize_title(F.col("t")).alias("a")).select("a", normalize_title(F.col("a")).alias("aa"))
        for r in out.collect():
            assert r["a"] == r["aa"]
            assert r["a"] == r["a"].strip() and "  " not in r["a"]

    check()


def test_numbers_as_plain_shortest_text(spark):
    from reelflow.operators.stats import double_text
    values = [150.0, 7.3, 0.0005, -0.0123, 4290.78142, 0.1, None, 1e-05, 2.5e-06, 123456789.123, 1e7, -2.5e20]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(double_text(F.col("v"))).collect()]
    assert got == ["150.0", "7.3", "0.0005", "-0.0123", "4290.78142", "0.1", None, "0.00001", "0.0000025",
                   "123456789.123", "10000000.0", "-250000000000000000000.0"]
