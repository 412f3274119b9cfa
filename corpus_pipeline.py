"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes (spark, docs, data_dir) and works on everything the stage
before it kept.  ``run`` writes each stage's result to the shared folder and
reads it back, so a lost executor never costs more than one stage's work.

All stages but the last return the columns of their input.  Rows are told
apart by ``doc_id``; rows without one leave at the first stage, and repeated
rows are treated alike.  A null or empty text has no words, so the quality
rules reject it; a text that loses all its lines later stays as an empty one.
An empty table passes through all stages.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm import bpe, line_dedup, mixing, near_duplicates, quality
from reelflow.llm.tables import read_corpus, tokenizer_file
from reelflow.plans.common import write_table

FILE_BYTES = 32 << 20  # of text in a file of the mixture, about


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or are outliers for their language and source."""
    kept = quality.judge_documents(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that many documents share, keeping each in one document; ``n_chars`` follows the text."""
    pruned = line_dedup.drop_common_lines(docs).dropDuplicates(["doc_id"]).select("doc_id", F.col("text").alias("_pruned"))
    new = {"text": F.col("_pruned")} | ({"n_chars": F.char_length("_pruned").cast(docs.schema["n_chars"].dataType)}
                                        if "n_chars" in docs.columns else {})
    return docs.drop("text").join(pruned, "doc_id").withColumns(new).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    first = near_duplicates.near_duplicate_classes(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat the documents of small sources until sources have their target weights; each document stays at least once.

    Rows lie in training order, from file to file and within each, so any
    stretch of a file holds the sources in their weights.
    """
    sizes = docs.select("doc_id", "source", F.ceil(F.octet_length("text") / mixing.TOKEN_BYTES).alias("_tokens"))  # the texts needn't be shuffled for it
    uses = mixing.mixture(sizes.dropDuplicates(["doc_id"]), tokens=F.col("_tokens")).select("doc_id", F.col("position").alias("_position"))
    files = max(1, math.ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / FILE_BYTES))
    placed = docs.join(uses, "doc_id").repartitionByRange(files, "_position", "doc_id").sortWithinPartitions("_position", "doc_id")
    return placed.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, in the order of the rows: (doc_id, n_tokens, token_ids)."""
    return bpe.encode(docs, tokenizer_file(bpe.RANK_FILE))


STAGES = [
    ("quality", keep_good),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents of a folder through all stages."""
    docs = read_corpus(spark, data_dir)
    for name, stage in STAGES:
        docs = write_table(spark, stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
