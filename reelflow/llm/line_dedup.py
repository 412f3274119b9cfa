"""Drop lines that many documents repeat, keeping each in one document.

Documents are dealt to blocks.  A first pass counts, per distinct line, the
documents holding it in each block and in all, and sends every block the
counts of its own lines.  A block indexes them by a minimal perfect hash over
compact fingerprint, count and keeper arrays; its documents probe the arrays
to learn which of their lines are common.  However common a line is, a block
receives it once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.llm.perfect_hash import PerfectHash
from reelflow.llm.tables import BLOCK_BYTES, read_corpus, text_blocks

BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: str, min_chars: int) -> int | None:
    """64-bit hash of a line without outer blanks and with A-Z lower-cased; None for a short line."""
    stripped = line.strip(BLANKS)
    return xxhash.xxh3_64_intdigest(stripped.encode().lower()) if len(stripped) >= min_chars else None


class LineIndex:
    """Perfect-hash index over lines: a 4-byte fingerprint, the number of documents and the one that keeps the line."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, keepers: np.ndarray):
        self.hash = PerfectHash(keys)
        at = self.hash.index(keys)
        self.fingerprints, self.counts, self.keepers = np.empty(len(keys), np.uint32), np.empty(len(keys), np.int64), np.empty(len(keys), np.int64)
        self.fingerprints[at], self.counts[at], self.keepers[at] = keys >> np.uint64(32), counts, keepers

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many documents hold each line, none for a line not indexed, and the id of the one that keeps it."""
        if not len(self.counts):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        at = self.hash.index(keys)
        known = (at >= 0) & (self.fingerprints[at] == keys >> np.uint64(32))
        return np.where(known, self.counts[at], 0), self.keepers[at]


def line_counts(docs: DataFrame, min_chars: int) -> DataFrame:
    """Rows (block, line, n_docs, keeper): the documents that hold a line, in all blocks, once for each block that has it."""
    def lines(batches):
        for batch in batches:
            ids, keys, blocks = [], [], []
            for block, doc, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                found = {line_key(x, min_chars) for x in (text or "").split("\n")} - {None}
                keys += found
                ids += [doc] * len(found)
                blocks += [block] * len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(blocks, pa.int32()), pa.array(np.array(keys, np.uint64).view(np.int64)),
                 pa.array(ids, pa.int64())], ["block", "line", "doc_id"])

    held = (docs.select("block", "doc_id", "text").mapInArrow(lines, "block int, line long, doc_id long")
            .groupBy("line", "block").agg(F.count("doc_id").alias("n"), F.max("doc_id").alias("last")))
    line = Window.partitionBy("line")
    return held.select("block", "line", F.sum("n").over(line).alias("n_docs"), F.max("last").over(line).alias("keeper"))


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``text`` without its common lines, ``n_lines`` before, ``n_dropped``.

    A line's key is the line without outer blanks, A-Z lower-cased.  A key of
    at least ``min_chars`` characters in at least ``min_docs`` documents stays
    only in the largest doc_id that holds it, with all its lines there.  The
    other lines stay as they are.  A null or empty text is one empty line.
    Rows without a doc_id aren't counted and lose all common lines; repeated
    rows count each time and keep or lose a line alike.  Other columns are
    left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    block, _ = text_blocks(docs, block_bytes=block_bytes)
    dealt = docs.withColumn("block", block)

    def prune(texts: pa.Table, lines_held: pa.Table) -> pa.Table:
        index = LineIndex(lines_held["line"].to_numpy().view(np.uint64), lines_held["n_docs"].to_numpy(),
                          lines_held["keeper"].fill_null(-1).to_numpy())
        ids = texts["doc_id"].to_pylist()
        kept, n_lines, n_dropped = [], [], []
        for doc, text in zip(ids, texts["text"], strict=True):
            lines = (text.as_py() or "").split("\n")
            keyed = [(i, key) for i, x in enumerate(lines) if (key := line_key(x, min_chars)) is not None]
            n_lines.append(len(lines))
            if keyed:
                counts, keeper = index.look_up(np.array([k for _, k in keyed], np.uint64))
                gone = {i for (i, _), hit in zip(keyed, (counts >= min_docs) & (keeper != (-1 if doc is None else doc)), strict=True)
                        if hit}
                if gone:
                    lines = [x for i, x in enumerate(lines) if i not in gone]
            n_dropped.append(n_lines[-1] - len(lines))
            kept.append("\n".join(lines))
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "text": pa.array(kept, pa.string()),
                         "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())})

    return (dealt.groupBy("block").cogroup(line_counts(dealt, min_chars).groupBy("block"))
            .applyInArrow(prune, "doc_id long, text string, n_lines long, n_dropped long"))


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts before and dropped, and a digest of the text left, for every document."""
    return drop_common_lines(read_corpus(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
