"""Reject documents whose text statistics are outliers for their language and source.

Statistics of each whole text form a vector.  Per language and source, the
minimum-covariance-determinant estimate describes the vectors of ordinary
documents: the mean and covariance of the three quarters of documents that lie
closest together, so a source full of junk doesn't shift what counts as
ordinary.  Each source's estimate is blended with its language's, which counts
for more the fewer documents the source has.  A document far from the blend by
Mahalanobis distance is rejected.
Everything runs as DataFrame expressions and grouped aggregates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.tables import read_corpus
from reelflow.plans.common import write_table

BLANKS = " \t\n\x0b\x0c\r"
BLANK, SYMBOL = r"[\x20\x09-\x0D]", r"[#*$%&|<>]"
WINDOW = 5
SALTS = 32
SPREAD = 1000  # documents from which a group is spread over the salts

# The vector: smoothed so that a handful of words can't look extreme, square roots to steady the
# spread of shares.  Each has the least standard deviation it is judged by, since most ordinary
# documents share the value 0 in some of them.
VECTOR = {
    "word_length": ("(word_chars + 100) / (n_words + 20)", 0.25),
    "symbols": ("sqrt(n_symbols / (n_words + 20))", 0.06),
    "repeated_lines": ("sqrt(n_dup_lines / (n_lines + 5))", 0.12),
    "repeated_words": ("sqrt(n_repeat_words / (n_words + 20))", 0.12),
}
DIMS = range(len(VECTOR))
CORE = 0.75  # share of a group's documents that the estimate rests on
STEPS = 4


def _repeated_words(windows: Column) -> Column:
    """Words that lie in windows found twice or more, from the windows' hashes in order.

    Sorting hashes with their positions brings equal windows together; each
    repeated window then covers the words up to the next one, at most all its own.
    """
    let = lambda value, then: F.get(F.transform(F.array(value), then), F.lit(0))
    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(rows: Column) -> Column:
        twice = F.filter(rows, lambda x, k: F.coalesce(x["h"] == F.get(rows, k - 1)["h"], F.lit(False))
                         | F.coalesce(x["h"] == F.get(rows, k + 1)["h"], F.lit(False)))
        places = F.sort_array(F.transform(twice, lambda x: x["i"]))
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - i, F.lit(WINDOW)))),
            F.lit(0), lambda total, x: total + x))

    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), let(ranked, covered)).otherwise(0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Statistics of whole texts: rows (doc_id, lang, source, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words).

    Words are runs of characters other than space and \\t\\n\\v\\f\\r.  A null text
    has no words; a null language or source is an empty one.
    """
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), blank("lang").alias("lang"), blank("source").alias("source"),
                       blank("text").alias("text"))
    body = F.btrim("text", F.lit(BLANKS))
    rows = rows.select("doc_id", "lang", "source", "text",
                       F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, BLANK + "+")).alias("words"),
                       F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "").alias("lines"))
    rows = rows.select("*", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    window = F.transform("hashes", lambda h, i: F.xxhash64(h, *[F.get("hashes", i + k) for k in range(1, WINDOW)]))
    rows = rows.select("*", F.slice(window, 1, F.greatest(F.size("words") - WINDOW + 1, F.lit(0))).alias("windows"))
    count = lambda c, name: c.cast("long").alias(name)
    return rows.select(
        "doc_id", "lang", "source", count(F.size("words"), "n_words"),
        count(F.char_length(F.array_join("words", "")), "word_chars"),
        count(F.regexp_count("text", F.lit(SYMBOL)), "n_symbols"), count(F.size("lines"), "n_lines"),
        count(F.size("lines") - F.size(F.array_distinct("lines")), "n_dup_lines"),
        count(_repeated_words(F.col("windows")), "n_repeat_words"))


def chi_square_tail(x: float) -> float:
    """Chance that a chi-square value with as many degrees as the vector has entries (an even number) exceeds ``x``."""
    return math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(len(VECTOR) // 2))


def chi_square_cut(tail: float) -> float:
    low, high = 0.0, 1000.0
    for _ in range(60):
        low, high = ((low + high) / 2, high) if chi_square_tail((low + high) / 2) > tail else (low, (low + high) / 2)
    return high


def _shape(groups: DataFrame) -> DataFrame:
    """Add the Cholesky factor l<i><j> of each group's covariance c<i><j>, spread floors included."""
    floors = [floor for _, floor in VECTOR.values()]
    for i in DIMS:
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") + (floors[i] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            groups = groups.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}"))
    return groups.drop(*[f"c{i}{j}" for i in DIMS for j in range(i + 1)])


def _salted(groups: DataFrame) -> DataFrame:
    """Repeat groups of many documents (``n``) per salt, so that a source with most rows is many join keys."""
    return groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.when(F.col("n") >= SPREAD, SALTS - 1).otherwise(0))))


def _with_salt(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add to each row the salt under which ``_salted`` has its group."""
    large = _salted(sizes.where(F.col("n") >= SPREAD))
    return (rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")).join(large, ["lang", "place", "salt"], "left")
            .withColumn("salt", F.when(F.col("n").isNotNull(), F.col("salt")).otherwise(0)).drop("n"))


def _distances(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each row's squared Mahalanobis distance from its group."""
    rows = rows.join(_salted(groups), ["lang", "place", "salt"], "left")
    for i in DIMS:
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * F.col(f"z{j}")
        rows = rows.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    return rows.withColumn("distance", sum((F.col(f"z{i}") * F.col(f"z{i}") for i in DIMS), F.lit(0.0))).drop(
        *[f"z{i}" for i in DIMS], *[c for c in groups.columns if c not in ("lang", "place")])


def ordinary_vectors(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates per (lang, place): ``n`` documents, means m<i> and covariances c<i><j>.

    Starts from medians and quartile ranges; each step takes the ``CORE`` share
    of documents nearest to the estimate and estimates anew from those, which
    never enlarges the covariance's determinant.
    """
    quartiles = rows.groupBy("lang", "place").agg(F.count("x0").alias("n"), *[F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in DIMS])
    spread = lambda i: F.pow((F.get(f"q{i}", F.lit(2)) - F.get(f"q{i}", F.lit(0))) / 1.349, F.lit(2.0))
    groups = quartiles.select("lang", "place", "n", *[F.get(f"q{i}", F.lit(1)).alias(f"m{i}") for i in DIMS],
                              *[(spread(i) if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i in DIMS for j in range(i + 1)])
    # covariances of the nearest documents are too small by a known factor
    cut = chi_square_cut(1 - CORE)
    inside = 1 - chi_square_tail(cut) - math.exp(-cut / 2) * (cut / 2) ** (len(VECTOR) // 2) / math.factorial(len(VECTOR) // 2)
    for _ in range(STEPS):
        near = _distances(rows, _shape(groups).checkpoint())
        limits = near.groupBy("lang", "place").agg(F.count("x0").alias("n"), F.percentile_approx("distance", CORE, 1000).alias("m_limit"))
        core = near.join(_salted(limits), ["lang", "place", "salt"]).where("distance <= m_limit")
        groups = core.groupBy("lang", "place").agg(
            F.max("n").alias("n"), *[F.avg(f"x{i}").alias(f"m{i}") for i in DIMS],
            *[(F.covar_pop(f"x{i}", f"x{j}") * (CORE / inside)).alias(f"c{i}{j}") for i in DIMS for j in range(i + 1)])
    return groups.checkpoint()


def blend_with_language(sources: DataFrame, languages: DataFrame, borrowed: int) -> DataFrame:
    """Each source's estimate as if ``borrowed`` ordinary documents of its language were added to its own.

    The distance between the two means adds to the covariance, as it does when documents are pooled.
    """
    pairs = [(i, j) for i in DIMS for j in range(i + 1)]
    moments = [f"m{i}" for i in DIMS] + [f"c{i}{j}" for i, j in pairs]
    both = sources.join(F.broadcast(languages.select("lang", *[F.col(c).alias(f"all_{c}") for c in moments])), "lang")
    own = F.col("n") / (F.col("n") + borrowed)
    mean = lambda c: own * F.col(c) + (1 - own) * F.col(f"all_{c}")
    apart = lambda i: F.col(f"m{i}") - F.col(f"all_m{i}")
    return both.select("lang", "place", "n", *[mean(f"m{i}").alias(f"m{i}") for i in DIMS],
                       *[(mean(f"c{i}{j}") + own * (1 - own) * apart(i) * apart(j)).alias(f"c{i}{j}") for i, j in pairs])


def judge_documents(docs: DataFrame, tail: float = 1e-7, borrowed: int = 200) -> DataFrame:
    """One row per document: its statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts of under 10 words or with over a fifth of
    their words in repeated windows.  The others are kept unless their vector
    is farther from the ordinary vectors of their language and source than a
    normal vector is with chance ``tail``.  Every source is estimated, however
    small; its language's estimate counts as ``borrowed`` more documents.
    Null texts fail; repeated rows are judged alike; other columns are left out.
    """
    spark = docs.sparkSession
    stats = write_table(spark, text_statistics(docs), "text_statistics")
    stats = stats.withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
    rows = stats.withColumn("place", F.concat(F.lit("source "), "source")).withColumns(
        {f"x{i}": F.expr(f"cast({e} as double)") for i, (e, _) in enumerate(VECTOR.values())})
    good = rows.where("not base_failed").select("doc_id", "lang", "place", *[f"x{i}" for i in DIMS])
    good = good.union(good.withColumn("place", F.lit("")))  # each document also counts for its whole language
    sizes = good.groupBy("lang", "place").agg(F.count("x0").alias("n")).checkpoint()
    groups = ordinary_vectors(_with_salt(good, sizes))
    groups = _shape(blend_with_language(groups.where("place != ''"), groups.where("place = ''"), borrowed)).checkpoint()
    ordinary = F.coalesce(F.col("distance") <= chi_square_cut(tail), F.lit(True))
    return _distances(_with_salt(rows, sizes), groups).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ordinary).alias("kept"), "distance")


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict for every document."""
    return judge_documents(read_corpus(spark, data_dir))
