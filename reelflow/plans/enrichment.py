"""Sentiment enrichment of the catalogue and the exploratory statistics over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.text import strip_tags
from reelflow.operators import sentiment, stats
from reelflow.operators.sentiment import Lexicon
from reelflow.plans.common import catalog, catalog_table, enrich, registered_table, scored_films, with_catalog
from reelflow.sources.tables import read_table

ENRICHED_COLUMNS = ["movie_id", "title", "genre", "director", "lead_actor", "studio_tier",
                    "budget_millions", "revenue_millions", "vote_average", "clean_text",
                    "sentiment_score", "pos_share", "neg_share", "neu_share",
                    "sentiment_category", "category_rank"]


def enriched_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched catalogue as a lazy plan (all catalogue columns plus scores)."""
    return enrich(catalog(spark, data_dir), Lexicon.from_table(read_table(spark, data_dir, "lexicon")))


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched catalogue as a lazy plan with its published columns."""
    return enriched_catalog(spark, data_dir).select(*ENRICHED_COLUMNS)


ENRICHED_INPUTS = ("movies", "credits", "studio_tiers", "lexicon")


def enriched_table(spark: SparkSession, data_dir: str, rebuild: bool = False) -> DataFrame:
    """The enriched catalogue as a stored table, written once per version of its inputs.

    Statistics read the stored table instead of parsing and scoring every
    film again, those that read it twice (bounds, then bins; quartiles,
    then whiskers) scan Parquet twice instead of recomputing, and a lost
    executor re-reads stored data instead of recomputing the lineage.
    """
    return registered_table(spark, data_dir, "enriched_catalog", ENRICHED_INPUTS,
                            lambda: scored_films(spark, data_dir).select(*ENRICHED_COLUMNS), rebuild)


def sentiment_enrich_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and band every catalogue film's review text; write the enriched catalogue."""
    return enriched_table(spark, data_dir, rebuild=True)


def lexicon_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every corpus review (tags deleted) with the lexicon: compound and shares."""
    lex = Lexicon.from_table(read_table(spark, data_dir, "lexicon"))
    corpus = read_table(spark, data_dir, "review_corpus").withColumn("_text", strip_tags(F.col("review")))
    return sentiment.score_text(corpus, "_text", lex, prefix="lx").select(
        "review_id", F.col("lx_compound").alias("compound"), F.col("lx_pos_share").alias("pos_share"),
        F.col("lx_neg_share").alias("neg_share"), F.col("lx_neu_share").alias("neu_share"))


def table_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the enriched catalogue."""
    return stats.table_profile(enriched_table(spark, data_dir))


def catalog_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the enriched catalogue."""
    return stats.catalog_kpis(enriched_table(spark, data_dir))


def catalog_kpis_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures with sketch-estimated distinct genre and director counts."""
    return stats.catalog_kpis(enriched_table(spark, data_dir), approx=True)


def value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked counts by genre, studio tier and director."""
    return stats.value_counts(catalog(spark, data_dir))


def genre_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean revenue per primary genre, highest first."""
    return stats.genre_revenue(catalog(spark, data_dir))


def genre_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment mean, deviation and count per genre (5+ films)."""
    return stats.genre_sentiment(enriched_table(spark, data_dir))


def genre_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded per-genre sentiment and revenue summary."""
    return stats.genre_summary(enriched_table(spark, data_dir))


def histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment (30 bins) and revenue (40 bins) histograms."""
    e = enriched_table(spark, data_dir)
    return stats.histogram(e, "sentiment_score", 30).unionByName(stats.histogram(e, "revenue_millions", 40))


def density_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of film sentiment on a 200-point grid."""
    return stats.density_curve(enriched_table(spark, data_dir), "sentiment_score", 200)


def genre_boxplot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue box-plot figures per genre."""
    return stats.genre_boxplot(catalog_table(spark, data_dir))


def correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among sentiment, revenue, budget and rating."""
    return stats.correlation_matrix(enriched_table(spark, data_dir),
                                    ["sentiment_score", "revenue_millions", "budget_millions", "vote_average"])


def trend_line_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares revenue lines on sentiment and on budget, 100 points each."""
    e = enriched_table(spark, data_dir)
    return (stats.trend_line(e, "sentiment_score", "revenue_millions")
            .unionByName(stats.trend_line(e, "budget_millions", "revenue_millions")))


def category_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films per sentiment band, empty bands included."""
    return stats.category_counts(enriched_table(spark, data_dir))


def sentiment_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and clearly-positive/negative shares of film sentiment."""
    return stats.sentiment_shares(enriched_table(spark, data_dir))


def distinct_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct genres and titles for selection menus."""
    return stats.distinct_values(catalog(spark, data_dir))


def scatter_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget-vs-revenue scatter points with the break-even diagonal."""
    return stats.scatter_points(enriched_table(spark, data_dir))


def chosen_titles(catalog_df: DataFrame, k: int = 3) -> list:
    """A default selection for the comparison views: the ``k`` top-grossing titles."""
    rows = (catalog_df.where(F.col("title").isNotNull())
            .groupBy("title").agg(F.max("revenue_millions").alias("r"))
            .orderBy(F.col("r").desc(), F.col("title")).limit(k).collect())
    return [r["title"] for r in rows]


def title_compare_job(spark: SparkSession, data_dir: str, titles=None) -> DataFrame:
    """Side-by-side attributes of chosen films (default: the three top-grossing titles)."""
    e = enriched_table(spark, data_dir)
    return stats.title_compare(e, titles or chosen_titles(e))


def minmax_profile_job(spark: SparkSession, data_dir: str, titles=None) -> DataFrame:
    """Chosen films scaled by the whole catalogue's ranges (default: three top-grossing titles)."""
    e = enriched_table(spark, data_dir)
    return stats.minmax_profile(e, titles or chosen_titles(e))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  The lexicon rules are restated relationally: one
# row per token with its position, self-joined to its three predecessors and
# to the lexicon, then summed per text.  Tests compare the Spark jobs, which
# score each text inside its row, with these statements.
# ---------------------------------------------------------------------------

_WS = r"[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]"
_EDGE_PUNCT = r"^[[:punct:]]+|[[:punct:]]+$"

LEXICON_SCORES_SQL = r"""
lx_words AS (SELECT lower(token) AS token, valence FROM lexicon WHERE kind = 'word' AND valence IS NOT NULL),
lx_boost AS (SELECT lower(token) AS token, valence FROM lexicon WHERE kind = 'booster' AND valence IS NOT NULL),
lx_neg AS (SELECT DISTINCT lower(token) AS token FROM lexicon WHERE kind = 'negator'),
lx_docs AS (
  SELECT rid, text, list_filter(regexp_split_to_array(text, '__WS__+'), lambda x: x <> '') AS toks,
         text <> upper(text) AS has_lower,
         least(length(text) - length(replace(text, '!', '')), 4) * 0.292 AS ep
  FROM docs),
lx_raw AS (SELECT rid, unnest(toks) AS raw, generate_subscripts(toks, 1) AS i FROM lx_docs),
lx_tok AS (
  SELECT rid, i, s AS strip, lower(s) AS low FROM (
    SELECT rid, i, CASE WHEN regexp_replace(raw, '__P__', '', 'g') = '' THEN raw
                        ELSE regexp_replace(raw, '__P__', '', 'g') END AS s FROM lx_raw)),
lx_but AS (SELECT rid, min(i) AS bi FROM lx_tok WHERE low = 'but' GROUP BY rid),
lx_v0 AS (
  SELECT t.rid, t.i, w.valence AS v0,
         (t.strip = upper(t.strip) AND t.strip <> lower(t.strip) AND d.has_lower) AS caps,
         coalesce(b1.valence, 0) * 1.0 + coalesce(b2.valence, 0) * 0.95 + coalesce(b3.valence, 0) * 0.9 AS boost,
         (n1.token IS NOT NULL OR n2.token IS NOT NULL OR n3.token IS NOT NULL) AS negated,
         bt.bi
  FROM lx_tok t
  JOIN lx_docs d ON d.rid = t.rid
  LEFT JOIN lx_words w ON w.token = t.low
  LEFT JOIN lx_tok p1 ON p1.rid = t.rid AND p1.i = t.i - 1
  LEFT JOIN lx_tok p2 ON p2.rid = t.rid AND p2.i = t.i - 2
  LEFT JOIN lx_tok p3 ON p3.rid = t.rid AND p3.i = t.i - 3
  LEFT JOIN lx_boost b1 ON b1.token = p1.low
  LEFT JOIN lx_boost b2 ON b2.token = p2.low
  LEFT JOIN lx_boost b3 ON b3.token = p3.low
  LEFT JOIN lx_neg n1 ON n1.token = p1.low
  LEFT JOIN lx_neg n2 ON n2.token = p2.low
  LEFT JOIN lx_neg n3 ON n3.token = p3.low
  LEFT JOIN lx_but bt ON bt.rid = t.rid),
lx_v AS (
  SELECT rid, i, CASE WHEN bi IS NULL THEN v3 WHEN i < bi THEN v3 * 0.5 WHEN i > bi THEN v3 * 1.5 ELSE v3 END AS v
  FROM (SELECT *, CASE WHEN negated THEN v2 * -0.74 ELSE v2 END AS v3
        FROM (SELECT *, CASE WHEN v1 < 0 THEN v1 - boost ELSE v1 + boost END AS v2
              FROM (SELECT *, CASE WHEN caps THEN (CASE WHEN v0 > 0 THEN v0 + 0.733 ELSE v0 - 0.733 END)
                                   ELSE v0 END AS v1 FROM lx_v0)))),
lx_sum AS (
  SELECT rid, coalesce(sum(v), 0) AS s,
         coalesce(sum(CASE WHEN v > 0 THEN v + 1 ELSE 0 END), 0) AS pos,
         coalesce(sum(CASE WHEN v < 0 THEN -v + 1 ELSE 0 END), 0) AS neg,
         count(*) FILTER (WHERE v IS NULL OR v = 0) AS neu
  FROM lx_v GROUP BY rid),
lx_parts AS (
  SELECT d.rid, d.ep, coalesce(s.s, 0) AS s, coalesce(s.pos, 0) AS pos, coalesce(s.neg, 0) AS neg,
         coalesce(s.neu, 0) AS neu
  FROM lx_docs d LEFT JOIN lx_sum s ON s.rid = d.rid),
lx_scores AS (
  SELECT rid, round(s2 / sqrt(s2 * s2 + 15), 4) AS compound,
         CASE WHEN tot > 0 THEN round(p2 / tot, 3) ELSE 0.0 END AS pos_share,
         CASE WHEN tot > 0 THEN round(n2 / tot, 3) ELSE 0.0 END AS neg_share,
         CASE WHEN tot > 0 THEN round(neu / tot, 3) ELSE 1.0 END AS neu_share
  FROM (SELECT *, p2 + n2 + neu AS tot FROM (
          SELECT rid, neu,
                 CASE WHEN s > 0 THEN s + ep WHEN s < 0 THEN s - ep ELSE 0.0 END AS s2,
                 CASE WHEN pos > neg THEN pos + ep ELSE pos END AS p2,
                 CASE WHEN neg > pos THEN neg + ep ELSE neg END AS n2
          FROM lx_parts)))
""".replace("__WS__", _WS).replace("__P__", _EDGE_PUNCT)

LEXICON_SENTIMENT_SQL = f"""
WITH docs AS (SELECT DISTINCT regexp_replace(review, '<[^>]*>', '', 'g') AS rid,
                              regexp_replace(review, '<[^>]*>', '', 'g') AS text FROM review_corpus),
{LEXICON_SCORES_SQL}
SELECT r.review_id, s.compound, s.pos_share, s.neg_share, s.neu_share
FROM review_corpus r JOIN lx_scores s ON s.rid = regexp_replace(r.review, '<[^>]*>', '', 'g')
"""

_ENRICHED_CTES = f"""
, ct AS (SELECT *, lower(regexp_replace(review_text, '<[^>]*>', '', 'g')) AS clean_text FROM catalog),
docs AS (SELECT DISTINCT clean_text AS rid, clean_text AS text FROM ct),
{LEXICON_SCORES_SQL},
enriched AS (
  SELECT ct.movie_id, ct.title, ct.genre, ct.director, ct.lead_actor, ct.studio_tier, ct.budget_millions,
         ct.revenue_millions, ct.vote_average, ct.clean_text, s.compound AS sentiment_score,
         s.pos_share, s.neg_share, s.neu_share,
         CASE WHEN s.compound <= -0.5 THEN 'Very Negative' WHEN s.compound <= -0.05 THEN 'Negative'
              WHEN s.compound <= 0.05 THEN 'Neutral' WHEN s.compound <= 0.5 THEN 'Positive'
              ELSE 'Very Positive' END AS sentiment_category,
         CAST(CASE WHEN s.compound <= -0.5 THEN 1 WHEN s.compound <= -0.05 THEN 2
              WHEN s.compound <= 0.05 THEN 3 WHEN s.compound <= 0.5 THEN 4 ELSE 5 END AS INTEGER) AS category_rank
  FROM ct JOIN lx_scores s ON s.rid = ct.clean_text)
"""


def with_enriched(sql: str) -> str:
    """Prefix a query over ``enriched`` (and ``catalog``) with their reference SQL."""
    return with_catalog(_ENRICHED_CTES + sql)


SENTIMENT_ENRICH_SQL = with_enriched("SELECT * FROM enriched")

CATALOG_KPIS_SQL = with_enriched("""
SELECT count(*) AS n_films, count(DISTINCT genre) AS n_genres, count(DISTINCT director) AS n_directors,
       avg(revenue_millions) AS mean_revenue, avg(sentiment_score) AS mean_sentiment,
       min(budget_millions), max(budget_millions), min(revenue_millions), max(revenue_millions),
       min(sentiment_score), max(sentiment_score)
FROM enriched
""")

GENRE_SENTIMENT_SQL = with_enriched("""
SELECT *, CAST(row_number() OVER (ORDER BY mean_sentiment, genre) AS INTEGER) AS rank FROM (
  SELECT genre, avg(sentiment_score) AS mean_sentiment, stddev_samp(sentiment_score) AS std_sentiment,
         count(*) AS n
  FROM enriched GROUP BY genre HAVING count(*) >= 5)
""")

GENRE_SUMMARY_SQL = with_enriched("""
SELECT genre, round(m, 2), round(sd, 2), round(lo, 2), round(hi, 2), n, round(rm, 2), round(rmed, 2),
       round(rsd, 2), round(mb, 2), CAST(row_number() OVER (ORDER BY m DESC, genre) AS INTEGER)
FROM (SELECT genre, avg(sentiment_score) AS m, stddev_samp(sentiment_score) AS sd,
             min(sentiment_score) AS lo, max(sentiment_score) AS hi, count(*) AS n,
             avg(revenue_millions) AS rm, quantile_cont(revenue_millions, 0.5) AS rmed,
             stddev_samp(revenue_millions) AS rsd, avg(budget_millions) AS mb
      FROM enriched GROUP BY genre)
""")


def _histogram_sql(column: str, bins: int) -> str:
    return f"""
SELECT '{column}' AS variable, CAST(b.k AS INTEGER) AS bin,
       CASE WHEN lo = hi THEN lo ELSE lo + (b.k - 1) * (hi - lo) / {bins} END AS lower,
       CASE WHEN lo = hi THEN lo ELSE lo + b.k * (hi - lo) / {bins} END AS upper,
       (SELECT count(*) FROM enriched e WHERE e.{column} IS NOT NULL AND
          (CASE WHEN lo = hi THEN 1
                ELSE least(CAST(floor((e.{column} - lo) / ((hi - lo) / {bins})) AS INTEGER) + 1, {bins}) END) = b.k) AS n
FROM (SELECT min({column}) AS lo, max({column}) AS hi FROM enriched) m,
     range(1, {bins} + 1) b(k)
WHERE lo IS NOT NULL"""


HISTOGRAM_SQL = with_enriched(_histogram_sql("sentiment_score", 30) + "\nUNION ALL" +
                              _histogram_sql("revenue_millions", 40))

DENSITY_CURVE_SQL = with_enriched("""
, v AS (SELECT sentiment_score AS v FROM enriched WHERE sentiment_score IS NOT NULL),
st AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM v),
g AS (SELECT CAST(p.i AS INTEGER) AS point, lo + p.i * (hi - lo) / 199 AS x, n, sd * pow(n, -0.2) AS h
      FROM st, range(0, 200) p(i) WHERE n >= 2 AND sd > 0)
SELECT point, x, sum(exp(-pow((x - v) / h, 2) / 2) / sqrt(2 * pi())) / (n * h) AS density
FROM g, v GROUP BY point, x, n, h
""")

_CORR_VARS = ("sentiment_score", "revenue_millions", "budget_millions", "vote_average")


def _corr_sql() -> str:
    parts = []
    for a in _CORR_VARS:
        for b in _CORR_VARS:
            diag = "1.0" if a == b else "greatest(-1.0, least(1.0, c / (sx * sy)))"
            parts.append(f"""
SELECT '{a}' AS a, '{b}' AS b, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN {diag} END AS r, n
FROM (SELECT count(*) AS n, covar_samp(x, y) AS c, stddev_samp(x) AS sx, stddev_samp(y) AS sy
      FROM (SELECT CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM enriched
            WHERE {a} IS NOT NULL AND {b} IS NOT NULL))""")
    return "\nUNION ALL".join(parts)


CORRELATION_MATRIX_SQL = with_enriched(_corr_sql())


def _trend_sql(x: str) -> str:
    return f"""
SELECT '{x}' AS x_var, CAST(p.i AS INTEGER) AS point, lo + p.i * (hi - lo) / 99 AS x,
       intercept + slope * (lo + p.i * (hi - lo) / 99) AS y_fit, slope, intercept
FROM (SELECT count(*) AS n, regr_slope(revenue_millions, {x}) AS slope,
             regr_intercept(revenue_millions, {x}) AS intercept, min({x}) AS lo, max({x}) AS hi
      FROM enriched WHERE {x} IS NOT NULL AND revenue_millions IS NOT NULL) f, range(0, 100) p(i)
WHERE n >= 2 AND hi > lo"""


TREND_LINE_SQL = with_enriched(_trend_sql("sentiment_score") + "\nUNION ALL" + _trend_sql("budget_millions"))

CATEGORY_COUNTS_SQL = with_enriched("""
SELECT b.c AS sentiment_category, CAST(b.r AS INTEGER) AS category_rank,
       (SELECT count(*) FROM enriched e WHERE e.sentiment_category = b.c) AS n
FROM (VALUES ('Very Negative', 1), ('Negative', 2), ('Neutral', 3), ('Positive', 4), ('Very Positive', 5)) b(c, r)
""")

SENTIMENT_SHARES_SQL = with_enriched("""
SELECT count(*) AS n, avg(sentiment_score), quantile_cont(sentiment_score, 0.5),
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE sentiment_score > 0.05) / count(*) END,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE sentiment_score < -0.05) / count(*) END
FROM enriched
""")

SCATTER_POINTS_SQL = with_enriched("""
, pts AS (SELECT * FROM enriched WHERE budget_millions IS NOT NULL AND revenue_millions IS NOT NULL)
SELECT movie_id, title, genre, budget_millions, revenue_millions, sentiment_score,
       revenue_millions > budget_millions,
       (SELECT least(min(budget_millions), min(revenue_millions)) FROM pts),
       (SELECT greatest(max(budget_millions), max(revenue_millions)) FROM pts)
FROM pts
""")

_CHOSEN_TITLES_SQL = """
, chosen AS (SELECT title FROM (SELECT title, max(revenue_millions) AS r FROM enriched
                                WHERE title IS NOT NULL GROUP BY title
                                ORDER BY r DESC, title LIMIT 3))
"""

MINMAX_PROFILE_SQL = with_enriched(_CHOSEN_TITLES_SQL + """
, bounds AS (SELECT min(budget_millions) AS lb, max(budget_millions) AS hb, min(revenue_millions) AS lr,
                    max(revenue_millions) AS hr, min(sentiment_score) AS ls, max(sentiment_score) AS hs,
                    min(vote_average) AS lv, max(vote_average) AS hv FROM enriched)
SELECT e.movie_id, e.title, u.variable,
       CASE WHEN u.val IS NULL THEN NULL WHEN u.hi = u.lo THEN 0.5 ELSE (u.val - u.lo) / (u.hi - u.lo) END
FROM enriched e, bounds,
     LATERAL (VALUES ('budget_millions', e.budget_millions, lb, hb),
                     ('revenue_millions', e.revenue_millions, lr, hr),
                     ('sentiment_score', e.sentiment_score, ls, hs),
                     ('vote_average', e.vote_average, lv, hv)) u(variable, val, lo, hi)
WHERE e.title IN (SELECT title FROM chosen)
""")

TABLE_PROFILE_COLUMNS = (("movie_id", "bigint"), ("title", "string"), ("genre", "string"),
                         ("director", "string"), ("lead_actor", "string"), ("studio_tier", "string"),
                         ("budget_millions", "double"), ("revenue_millions", "double"),
                         ("vote_average", "double"), ("clean_text", "string"),
                         ("sentiment_score", "double"), ("pos_share", "double"),
                         ("neg_share", "double"), ("neu_share", "double"),
                         ("sentiment_category", "string"), ("category_rank", "int"))


def _profile_sql() -> str:
    parts = []
    for pos, (name, dtype) in enumerate(TABLE_PROFILE_COLUMNS, start=1):
        if dtype == "string":
            parts.append(f"""
SELECT '{name}', {pos}, '{dtype}', count(*) FILTER (WHERE {name} IS NULL), count({name}),
       NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE
FROM enriched""")
        else:
            x = f"(CASE WHEN isnan(CAST({name} AS DOUBLE)) THEN NULL ELSE CAST({name} AS DOUBLE) END)"
            parts.append(f"""
SELECT '{name}', {pos}, '{dtype}', count(*) FILTER (WHERE {x} IS NULL), count({x}),
       avg({x}), stddev_samp({x}), min({x}), quantile_cont({x}, 0.25), quantile_cont({x}, 0.5),
       quantile_cont({x}, 0.75), max({x})
FROM enriched""")
    return "\nUNION ALL".join(parts)


TABLE_PROFILE_SQL = with_enriched(_profile_sql())

VALUE_COUNTS_SQL = with_catalog("""
, c AS (SELECT 'genre' AS dimension, genre AS value, count(*) AS n FROM catalog GROUP BY genre
        UNION ALL SELECT 'studio_tier', studio_tier, count(*) FROM catalog GROUP BY studio_tier
        UNION ALL SELECT 'director', director, count(*) FROM catalog GROUP BY director)
SELECT dimension, value, n,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY n DESC, value) AS INTEGER) AS rank
FROM c WHERE value IS NOT NULL
""")

GENRE_REVENUE_SQL = with_catalog("""
SELECT genre, avg(revenue_millions) AS mean_revenue, count(*) AS n,
       CAST(row_number() OVER (ORDER BY avg(revenue_millions) DESC NULLS LAST, genre) AS INTEGER) AS rank
FROM catalog GROUP BY genre
""")

GENRE_BOXPLOT_SQL = with_catalog("""
, v AS (SELECT genre, revenue_millions AS v FROM catalog WHERE revenue_millions IS NOT NULL),
q AS (SELECT genre, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY genre),
w AS (SELECT q.genre, min(v.v) FILTER (WHERE v.v >= q1 - 1.5 * (q3 - q1)) AS lo,
             max(v.v) FILTER (WHERE v.v <= q3 + 1.5 * (q3 - q1)) AS hi
      FROM q JOIN v ON v.genre = q.genre GROUP BY q.genre)
SELECT q.genre, q.n, q1, median, q3, w.lo, w.hi,
       (SELECT count(*) FROM v WHERE v.genre = q.genre AND (v.v < w.lo OR v.v > w.hi)) AS n_outliers,
       CAST(row_number() OVER (ORDER BY median DESC, q.genre) AS INTEGER) AS rank
FROM q JOIN w ON w.genre = q.genre
""")

DISTINCT_VALUES_SQL = with_catalog("""
SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY value) AS INTEGER) AS position
FROM (SELECT DISTINCT 'genre' AS kind, genre AS value FROM catalog WHERE genre IS NOT NULL
      UNION SELECT DISTINCT 'title', title FROM catalog WHERE title IS NOT NULL)
""")
