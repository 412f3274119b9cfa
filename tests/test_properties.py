"""Properties of the jobs without a SQL statement: brute-force checks on rows built here."""

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelflow.operators import models, reviews, sentiment
from reelflow.operators.ordering import with_exclusive_prefix_sums
from reelflow.operators.sentiment import Lexicon
from reelflow.sources import csv
from reelflow.sources.tables import read_table
from tests.compare import rows_equal
from tests.lexicon_model import lexicon_dicts, score


def test_lexicon_rules_against_plain_python(spark, small_dir):
    lex_df = read_table(spark, small_dir, "lexicon")
    lex = Lexicon.from_table(lex_df)
    words, boosters, negators = lexicon_dicts([tuple(r) for r in lex_df.collect()])
    texts = ["", None, "good", "GOOD movie", "not good", "very good!!!", "good but bad", "bad but VERY good!!!!!!",
             "!!! ??? ...", "It was not very good, but the ending was amazing!", ":) lol", "hardly boring",
             "never really dull at all", "Good good good", "no, not bad", "the best... but"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    got = {r["id"]: (r["lx_compound"], r["lx_pos_share"], r["lx_neg_share"], r["lx_neu_share"])
           for r in sentiment.score_text(df, "t", lex).collect()}
    for i, t in enumerate(texts):
        want = score(t, words, boosters, negators)
        assert got[i] == pytest.approx(want, abs=1e-9), t


def _matrix(spark, n, parts):
    rows = [(i % 37, [float(i % 5), float((i * 7) % 11), 1.0 if i % 3 == 0 else 0.0], float(i % 13)) for i in range(n)]
    return spark.createDataFrame(rows, "movie_id bigint, features array<double>, label double").repartition(parts)


def test_split_is_exact_disjoint_and_partition_free(spark):
    a = models.split_train_test(_matrix(spark, 203, 7)).collect()
    b = models.split_train_test(_matrix(spark, 203, 2)).collect()
    assert len(a) == 203
    assert sum(r["split"] == "test" for r in a) == math.ceil(0.2 * 203)
    def key(r):
        return r["movie_id"], tuple(r["features"]), r["label"], r["split"]
    assert sorted(map(key, a)) == sorted(map(key, b))


def test_folds_are_contiguous_and_balanced(spark):
    folded = models.contiguous_folds(_matrix(spark, 103, 5)).collect()
    sizes = {}
    for r in folded:
        sizes[r["fold"]] = sizes.get(r["fold"], 0) + 1
    assert [sizes[f] for f in range(1, 6)] == [21, 21, 21, 20, 20]
    ordered = sorted(folded, key=lambda r: (r["movie_id"], r["label"], tuple(r["features"])))
    assert [r["fold"] for r in ordered] == sorted(r["fold"] for r in ordered)


def test_least_squares_matches_numpy_with_collinear_columns(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(60, 3))
    x = np.column_stack([x, x[:, 0] + x[:, 1]])  # an exactly collinear column
    y = 3 + x @ np.array([1.0, -2.0, 0.5, 0.0]) + rng.normal(scale=0.1, size=60)
    df = spark.createDataFrame([(i, [float(v) for v in x[i]], float(y[i])) for i in range(60)],
                               "movie_id bigint, features array<double>, label double").repartition(4)
    fit = models.LinearFit.fit(df, ["a", "b", "c", "d"])
    got = {r["movie_id"]: r["prediction"] for r in fit.transform(df).collect()}
    design = np.column_stack([np.ones(60), x])
    want = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.allclose([got[i] for i in range(60)], want, atol=1e-6)
    resid = y - np.array([got[i] for i in range(60)])
    assert abs(resid.sum()) < 1e-6 and np.allclose(x.T @ resid, 0, atol=1e-6)


def test_prefix_sums_against_brute_force(spark):
    rows = [(i, (i * 7) % 4, (i * 3) % 5) for i in range(50)]
    df = spark.createDataFrame(rows, "k bigint, a int, b int").repartition(6)
    out = {r["k"]: (r["a_before"], r["b_before"])
           for r in with_exclusive_prefix_sums(df, [F.col("k")], ["a", "b"]).collect()}
    run_a = run_b = 0
    for k, a, b in rows:
        assert out[k] == (run_a, run_b)
        run_a += a
        run_b += b


def test_review_dealing_never_reuses_a_review(spark):
    # made-up corpus and films for the test
    corpus = spark.createDataFrame(
        [(i, f"review {i}", "positive" if i % 3 else "negative") for i in range(10)] + [(3, "review 3", "negative")],
        "review_id bigint, review string, sentiment string")
    films = spark.createDataFrame([(i, r) for i, r in enumerate([8.0, 6.0, None, 2.0, 9.0, 7.5])],
                                  "movie_id bigint, rating double")
    out = reviews.attach_reviews(films, corpus).orderBy("movie_id").collect()
    texts = [t for r in out for t in r["review_text"].split(" | ") if t != reviews.PLACEHOLDER]
    assert len(texts) == len(set(texts))
    assert sum(r["n_positive"] for r in out) == 6 and sum(r["n_negative"] for r in out) == 4
    assert out[0]["n_positive"] == 3 and out[0]["n_negative"] == 0
    assert out[5]["review_text"] == reviews.PLACEHOLDER or out[5]["n_positive"] + out[5]["n_negative"] > 0


def test_csv_round_trip_keeps_odd_text(spark):
    # made-up text with quotes, separators, line breaks, no-break spaces and accents
    rows = [(1, 'say "hi", then\nleave', "  padded  "), (2, "", None), (3, "café crème", "a|b"),
            (4, None, "")]
    df = spark.createDataFrame(rows, "id bigint, a string, b string")
    path = tempfile.mkdtemp(prefix="csv-", dir=os.environ.get("TMPDIR", "/tmp"))
    csv.write_csv(df, path + "/out")
    back = csv.read_csv(spark, path + "/out", df.schema).collect()
    ok, msg = rows_equal([tuple(r) for r in back], rows)
    assert ok, msg


def test_csv_falls_back_to_latin1(spark):
    folder = tempfile.mkdtemp(prefix="latin-", dir=os.environ.get("TMPDIR", "/tmp"))
    with open(os.path.join(folder, "part.csv"), "wb") as fh:
        fh.write("id,title\n1,Amélie\n".encode("latin-1"))
    back = csv.read_csv(spark, folder, spark.createDataFrame([], "id bigint, title string").schema).collect()
    assert [tuple(r) for r in back] == [(1, "Amélie")]


def test_exact_percentiles_equal_the_built_in_aggregate(spark):
    from reelflow.operators.ordering import exact_percentiles
    # one hot group holding most rows, small groups, ties, nulls and NaN
    rows = [("hot", float(i % 97) * 1.5) for i in range(500)] + [("a", 1.0), ("a", 3.0), ("b", 2.0),
                                                                  ("b", None), ("c", float("nan")), ("c", 4.0),
                                                                  ("d", 5.0), ("d", 5.0), ("d", 7.0), ("e", -3e9),
                                                                  ("e", -1e-9), ("e", 0.0), ("e", 2e12), ("n", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p95": 0.95}
    built_in = df.where("v is not null and not isnan(v)").groupBy("g").agg(
        *[F.percentile("v", p).alias(name) for name, p in probs.items()])
    got = exact_percentiles(df, ["g"], F.col("v"), probs)
    ok, msg = rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in built_in.collect()])
    assert ok, msg
    whole = exact_percentiles(df, [], F.col("v"), probs).collect()
    want = np.percentile([v for _, v in rows if v is not None and not math.isnan(v)], [10, 25, 50, 95])
    assert np.allclose([whole[0][k] for k in probs], want)


def test_details_upsert_is_idempotent_and_never_reverts(spark, sf_dir):
    from reelflow.operators import payloads
    landed = payloads.flatten_details(read_table(spark, sf_dir, "movie_details"))
    current = payloads.upsert_details(None, landed)
    again = payloads.upsert_details(current, landed)
    older = landed.join(current.select("movie_id", F.col("fetched_at").alias("_newest")), "movie_id") \
        .where(F.col("fetched_at") < F.col("_newest")).drop("_newest")
    reverted = payloads.upsert_details(current, older)
    want = [tuple(r) for r in current.collect()]
    for df in (again, reverted):
        ok, msg = rows_equal([tuple(r) for r in df.collect()], want)
        assert ok, msg
    assert current.count() == current.select("movie_id").distinct().count()


def _land_in_two_parts(spark, sf_dir, table, order_col):
    """Copy a table into a new landing folder as two files: newest rows first, older rows later."""
    rows = read_table(spark, sf_dir, table)
    landing = tempfile.mkdtemp(prefix="landing-", dir=os.environ.get("TMPDIR", "/tmp"))
    target = os.path.join(landing, f"{table}.parquet")
    split = rows.withColumn("_b", F.ntile(2).over(Window.orderBy(F.col(order_col).desc())))
    return landing, target, split
