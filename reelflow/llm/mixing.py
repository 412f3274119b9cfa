"""Mix sources to target weights by temperature, and lay the mixture out in order.

A source's weight is its share of all tokens raised to an exponent between 1
(as found) and 0 (all sources alike).  The exponent is bisected: low enough to
reach a target entropy, but not so low that the smallest source would be
repeated too often.  Each source then goes through its documents pass by pass,
every pass in a new permutation of blocks and of the documents inside them,
until its part of the token budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.llm.tables import read_corpus

TOKEN_BYTES = 4  # a token is taken as four bytes of text where no count is given
BLOCK_DOCS = 1000
SALTS = 32
TRIALS = 32  # exponents tried at once; each round narrows the interval by as much


def _bisect(stock: DataFrame, enough: Column) -> float:
    """The largest exponent in [0, 1] for which ``enough`` holds; it holds below some exponent and not above.

    ``enough`` is judged on one row per exponent t: ``norm`` (sum of p**t),
    ``logs`` (sum of p**t * ln p), ``n`` sources, ``most`` and ``least`` (largest and smallest share p).
    """
    low, high = 0.0, 1.0
    for _ in range(4):
        trials = [low + (high - low) * k / TRIALS for k in range(TRIALS + 1)]
        power = F.pow("share", F.col("t"))
        judged = (stock.select("share", F.explode(F.array(*map(F.lit, trials))).alias("t")).groupBy("t")
                  .agg(F.sum(power).alias("norm"), F.sum(power * F.log("share")).alias("logs"), F.count("share").alias("n"),
                       F.max("share").alias("most"), F.min("share").alias("least")))
        good = [r["t"] for r in judged.where(enough).select("t").collect()]
        low = max(good, default=low)
        high = min([t for t in trials if t > low], default=high)
    return low


def source_weights(sizes: DataFrame, entropy: float, max_repeats: float, budget: int | None) -> DataFrame:
    """Rows (source, n, have, want): documents and tokens each source has, and the tokens the mixture takes of it.

    Without a budget, the mixture is the smallest that uses every document at least once.
    """
    stock = sizes.groupBy("source").agg(F.count("source").alias("n"), F.sum("tokens").alias("have")).checkpoint()
    total = stock.agg(F.sum("have")).first()[0] or 1
    stock = stock.withColumn("share", F.col("have") / total)
    flat = _bisect(stock, (F.log("norm") - F.col("t") * F.col("logs") / F.col("norm")) >= entropy * F.log("n") - 1e-12)
    # the smallest source is repeated (most / least) ** (1 - t) times as often as the largest
    steep = 1 - _bisect(stock, F.pow(F.col("most") / F.col("least"), F.col("t")) <= max_repeats + 1e-12)
    exponent = max(flat, steep)
    weight = F.pow("share", F.lit(exponent))
    ends = stock.agg(F.sum(weight).alias("norm"), F.max(F.col("share") / weight).alias("need")).first()
    scale = budget / ends["norm"] if budget is not None and ends["norm"] else (ends["need"] or 0) * total
    return stock.select("source", "n", "have", (weight * scale).alias("want"))


def mixture(docs: DataFrame, entropy: float = 0.95, max_repeats: float = 2.0, budget: int | None = None,
            tokens: Column | None = None) -> DataFrame:
    """Rows (doc_id, source, pass, block, position): every use of a document in the mixture.

    Sorting by ``position`` (0 up to 1) gives the training order; any stretch
    of it holds the sources in their weights.  ``entropy`` is the target as a
    share of the largest possible one, ``max_repeats`` bounds how much more
    often the smallest source is repeated than the largest and wins over the
    entropy.  ``tokens`` counts a document's tokens (default: bytes / 4, at
    least 1, so empty and null texts take part).  A null source is a source of
    its own, returned as an empty string; repeated rows are used each; an
    empty table gives an empty mixture.  Other columns are left out.
    """
    size = F.ceil(F.octet_length("text") / TOKEN_BYTES) if tokens is None else tokens
    sizes = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
                        F.greatest(F.coalesce(size, F.lit(1)), F.lit(1)).cast("long").alias("tokens"))
    plan = source_weights(sizes, entropy, max_repeats, budget)
    plan = plan.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    uses = (sizes.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")).join(plan, ["source", "salt"])
            .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit("block")), F.ceil(F.col("n") / BLOCK_DOCS)))
            .withColumn("pass", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("want") / F.col("have")) - 1, F.lit(0)).cast("int")))))
    blocks = uses.groupBy("source", "pass", "block").agg(F.sum("tokens").alias("held"))
    earlier = Window.partitionBy("source", "pass").orderBy(F.xxhash64("pass", "source", "block"), "block")
    blocks = blocks.select("source", "pass", "block", (F.sum("held").over(earlier) - F.col("held")).alias("before"))
    inside = Window.partitionBy("source", "pass", "block").orderBy(F.xxhash64("pass", "doc_id"), "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    used = F.col("pass") * F.col("have") + F.col("before") + F.col("upto") - F.col("tokens")
    # whole tokens against a rounded number: half a token of leeway, whatever the source's size; its first document always counts
    return (uses.withColumn("upto", F.sum("tokens").over(inside)).join(blocks, ["source", "pass", "block"])
            .where(used < F.greatest(F.col("want") - 0.5, F.lit(0.5))).withColumn("position", used / F.col("want"))
            .select("doc_id", "source", "pass", "block", "position"))


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixture of all documents, one row per use."""
    return mixture(read_corpus(spark, data_dir))
