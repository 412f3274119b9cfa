"""Reading corpus tables and cutting them into blocks of bounded size."""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.sources.tables import table_path

BLOCK_BYTES = 8 << 20


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's vocabulary file in ``folder`` (default: the folder ``TOKENIZER_DIR`` names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_blocks(docs: DataFrame, key: str = "doc_id", text: str = "text",
                block_bytes: int = BLOCK_BYTES) -> tuple[Column, int]:
    """A column that deals rows to blocks of about ``block_bytes`` of text, and the number of blocks.

    Blocks follow a hash of the key, so every pass over the same rows deals
    them alike and no block depends on how hot a source or passage is.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = max(1, math.ceil(total / block_bytes))
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int"), n
