"""Rule-based lexicon sentiment (after Hutto and Gilbert's VADER, ICWSM 2014).

Each text is scored inside its own row: the lexicon is a vocabulary of checked
size, so it becomes a literal hash table read by higher-order array functions
in the JVM.  There is no explode, join or shuffle, and a text of any
length is scored whole.  Intermediate arrays are separate projected columns,
so per-token lookups of neighbouring tokens stay O(1) instead of re-deriving
the token array inside every lambda call.

Rules, per token (white-space separated, stripped of leading and trailing
punctuation unless it is all punctuation, looked up lower-cased):

* a 'word' token has its valence v;
* an all-capitals word in text that is not all capitals gains ``CAPS`` in |v|;
* each booster among the 3 preceding tokens adds its valence times
  1, 0.95, 0.9 (by distance) to |v|;
* a negator among those 3 preceding tokens multiplies v by ``NEGATE`` once;
* with a 'but' token, v before the first 'but' is halved and v after it is
  multiplied by 1.5.

The sum s of v gains ``BANG`` in |s| per '!' (at most 4) when s is not 0;
compound = s / sqrt(s^2 + ``ALPHA``).  Shares weigh positive words v + 1,
negative words |v| + 1 and every other token 1; the '!' amount joins the
larger of the positive and negative sides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.functions.lookups import bounded_rows, hashed_lookup, literal_array
from reelflow.functions.text import WS_CLASS

# Published VADER constants: all-caps increment, negation scalar, '!' increment
# (capped at 4 marks), normalization alpha, booster damping by distance 1..3.
CAPS = 0.733
NEGATE = -0.74
BANG = 0.292
MAX_BANGS = 4
ALPHA = 15.0
BOOSTER_DAMPING = (1.0, 0.95, 0.9)

PUNCT_EDGES = r"^\p{Punct}+|\p{Punct}+$"

# Sentiment bands, right-closed, in rank order: (label, upper edge).
BANDS = (("Very Negative", -0.5), ("Negative", -0.05), ("Neutral", 0.05),
         ("Positive", 0.5), ("Very Positive", None))


@dataclass(frozen=True)
class Lexicon:
    words: dict
    boosters: dict
    negators: tuple

    @classmethod
    def from_table(cls, lexicon: DataFrame) -> "Lexicon":
        rows = bounded_rows(lexicon.select("token", "valence", "kind"))
        words = {r["token"].lower(): float(r["valence"]) for r in rows
                 if r["kind"] == "word" and r["valence"] is not None}
        boosters = {r["token"].lower(): float(r["valence"]) for r in rows
                    if r["kind"] == "booster" and r["valence"] is not None}
        negators = tuple(sorted({r["token"].lower() for r in rows if r["kind"] == "negator"}))
        return cls(words, boosters, negators)


def _tmp(prefix: str, name: str) -> str:
    return f"_{prefix}_{name}"


def score_text(df: DataFrame, text_col: str, lexicon: Lexicon, prefix: str = "lx",
               with_shares: bool = True) -> DataFrame:
    """Add ``compound`` (and ``pos_share``, ``neg_share``, ``neu_share``) for ``text_col``.

    Null text scores like ''.  Output columns are named ``{prefix}_compound``
    and so on; rounding: compound to 4 places, shares to 3.
    """
    def t(name):
        return _tmp(prefix, name)
    word_valence, booster_valence = hashed_lookup(lexicon.words), hashed_lookup(lexicon.boosters)
    negators = literal_array(lexicon.negators)
    text = F.coalesce(F.col(text_col), F.lit(""))

    bangs = F.least(F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit(""))), F.lit(MAX_BANGS))
    # dependent steps are separate projections (each array is built once);
    # independent columns of a step are added together
    out = df.withColumns({
        t("toks"): F.filter(F.split(text, WS_CLASS + "+"), lambda x: x != ""),
        t("has_lower"): text != F.upper(text),
        t("ep"): bangs * BANG})
    out = out.withColumn(t("strip"), F.transform(F.col(t("toks")), lambda x: F.when(
        F.regexp_replace(x, PUNCT_EDGES, "") == "", x).otherwise(F.regexp_replace(x, PUNCT_EDGES, ""))))
    out = out.withColumn(t("low"), F.transform(F.col(t("strip")), lambda x: F.lower(x)))
    out = out.withColumns({t("but"): F.array_position(F.col(t("low")), "but"),
                           t("v0"): F.transform(F.col(t("low")), word_valence)})

    low, strip = F.col(t("low")), F.col(t("strip"))

    def valence(v0, i):
        tok = F.get(strip, i)
        all_caps = (tok == F.upper(tok)) & (tok != F.lower(tok)) & F.col(t("has_lower"))
        v1 = F.when(all_caps, F.when(v0 > 0, v0 + CAPS).otherwise(v0 - CAPS)).otherwise(v0)
        boost = F.lit(0.0)
        for d, damp in enumerate(BOOSTER_DAMPING, start=1):
            boost = boost + F.coalesce(booster_valence(F.get(low, i - d)), F.lit(0.0)) * damp
        v2 = F.when(v1 < 0, v1 - boost).otherwise(v1 + boost)
        negated = F.lit(False)
        for d in range(1, len(BOOSTER_DAMPING) + 1):
            negated = negated | F.coalesce(F.array_contains(negators, F.get(low, i - d)), F.lit(False))
        v3 = F.when(negated, v2 * NEGATE).otherwise(v2)
        but = F.col(t("but"))
        return (F.when(v0.isNull(), v0).when(but == 0, v3).when(i + 1 < but, v3 * 0.5)
                .when(i + 1 > but, v3 * 1.5).otherwise(v3))

    out = out.withColumn(t("v"), F.transform(t("v0"), valence))
    v = F.col(t("v"))
    sums = {t("s"): F.aggregate(v, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))}
    if with_shares:
        sums[t("pos")] = F.aggregate(v, F.lit(0.0), lambda acc, x: acc + F.when(x > 0, x + 1).otherwise(F.lit(0.0)))
        sums[t("neg")] = F.aggregate(v, F.lit(0.0), lambda acc, x: acc + F.when(x < 0, -x + 1).otherwise(F.lit(0.0)))
        sums[t("neu")] = F.size(F.filter(v, lambda x: x.isNull() | (x == 0))).cast("double")
    out = out.withColumns(sums)
    s, ep = F.col(t("s")), F.col(t("ep"))
    s2 = F.when(s > 0, s + ep).when(s < 0, s - ep).otherwise(F.lit(0.0))
    results = {f"{prefix}_compound": F.bround(s2 / F.sqrt(s2 * s2 + ALPHA), 4)}
    if with_shares:
        p, n, u = F.col(t("pos")), F.col(t("neg")), F.col(t("neu"))
        p2 = F.when(p > n, p + ep).otherwise(p)
        n2 = F.when(n > p, n + ep).otherwise(n)
        total = p2 + n2 + u
        results[f"{prefix}_pos_share"] = F.when(total > 0, F.bround(p2 / total, 3)).otherwise(0.0)
        results[f"{prefix}_neg_share"] = F.when(total > 0, F.bround(n2 / total, 3)).otherwise(0.0)
        results[f"{prefix}_neu_share"] = F.when(total > 0, F.bround(u / total, 3)).otherwise(1.0)
    out = out.withColumns(results)
    return out.drop(*[c for c in out.columns if c.startswith(f"_{prefix}_")])


def category(score: Column) -> Column:
    """Right-closed sentiment band of a score."""
    expr = None
    for label, edge in BANDS:
        if edge is None:
            expr = expr.otherwise(label)
        elif expr is None:
            expr = F.when(score <= edge, label)
        else:
            expr = expr.when(score <= edge, label)
    return expr


def category_rank(score: Column) -> Column:
    expr = None
    for rank, (_, edge) in enumerate(BANDS, start=1):
        if edge is None:
            expr = expr.otherwise(rank)
        elif expr is None:
            expr = F.when(score <= edge, rank)
        else:
            expr = expr.when(score <= edge, rank)
    return expr.cast("int")


def band_table(spark) -> DataFrame:
    """The five bands with their ranks, as a tiny table for left joins."""
    return spark.createDataFrame([(label, i) for i, (label, _) in enumerate(BANDS, start=1)],
                                 "sentiment_category string, category_rank int")


# --------------------------------------------------------------------------- per-film roll-up

MIN_REVIEW_CHARS = 10
ROLLUP_SCORED_CHARS = 2000
# (minimum kept reviews, confidence), strongest first
CONFIDENCE_STEPS = ((20, 1.0), (10, 0.8), (5, 0.6), (2, 0.4), (1, 0.2))
LABEL_MARGIN = 0.1


def confidence(count: Column) -> Column:
    expr = None
    for minimum, value in CONFIDENCE_STEPS:
        expr = F.when(count >= minimum, value) if expr is None else expr.when(count >= minimum, value)
    return expr.otherwise(0.0)


def review_rollup(reviews: DataFrame, film_ids: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per film: kept review count, mean lexicon score, confidence and label.

    A review is kept when its content has at least ``MIN_REVIEW_CHARS``
    characters; its first ``ROLLUP_SCORED_CHARS`` are scored as given.  Films
    with no reviews at all are labelled 'No Reviews'.  The per-film aggregate
    runs after a partial aggregation, so a film with many reviews costs one
    buffer per task.
    """
    kept = F.coalesce(F.length("content") >= MIN_REVIEW_CHARS, F.lit(False))
    texts = reviews.join(film_ids, "movie_id", "left_semi").select(
        "movie_id", F.when(kept, F.substring("content", 1, ROLLUP_SCORED_CHARS)).alias("_text"))
    per_film = score_text(texts, "_text", lexicon, prefix="rr", with_shares=False).groupBy("movie_id").agg(
        F.count("_text").alias("review_count"),
        F.avg(F.when(F.col("_text").isNotNull(), F.col("rr_compound"))).alias("lexicon_mean"))
    out = film_ids.join(per_film, "movie_id", "left")
    n = F.coalesce(F.col("review_count"), F.lit(0))
    mean = F.coalesce(F.col("lexicon_mean"), F.lit(0.0))
    label = (F.when(F.col("review_count").isNull(), "No Reviews")
             .when(mean > LABEL_MARGIN, "Positive").when(mean < -LABEL_MARGIN, "Negative")
             .otherwise("Mixed"))
    return out.select("movie_id", n.cast("int").alias("review_count"), mean.alias("lexicon_mean"),
                      confidence(n).alias("confidence"), label.alias("sentiment_label"))
