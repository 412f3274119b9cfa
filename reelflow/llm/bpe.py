"""Byte-level BPE encoding and decoding of whole texts with the tiktoken library.

The encoder reads a local rank file.  Long texts are cut first, only where
the split pattern is sure to end one match and start another, so the ids
equal those of the uncut text while no call sees an unbounded string.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from reelflow.llm.tables import read_corpus, tokenizer_file

# The pattern the rank files were built with: contractions, letters, digits, other symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CUT_CHARS = 1 << 16
LONG_RUN = 1 << 12

# A match never continues from a visible character into white space, so a cut between them is safe.
_SAFE_CUT = re.compile(r"\S(?=[ \t\r\n])")
# \x1c-\x1f are white space to Python's patterns but not to the tokenizer's.
_LONG_RUNS = re.compile(r"[^\S\x1c-\x1f]{%d,}" % LONG_RUN)


@lru_cache(maxsize=4)
def encoding(rank_file: str):
    import tiktoken

    with open(rank_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_parts(text: str, cut_chars: int = CUT_CHARS) -> Iterator[tuple[str, bool]]:
    """Cut a long text at safe boundaries; yields (part, whether the part is exactly one match).

    A very long run of white space is one match of the pattern, less its last
    character when a visible one follows.  It is encoded as one piece, because
    the library's matcher runs out of stack on such runs.
    """
    at = 0
    for run in [*_LONG_RUNS.finditer(text), None]:
        end = run.start() if run else len(text)
        while end - at > cut_chars and (cut := _SAFE_CUT.search(text, at + cut_chars - 1, end)):
            yield text[at:cut.end()], False
            at = cut.end()
        if end > at:
            yield text[at:end], False
        if run:
            at = run.end() if run.end() == len(text) else run.end() - 1
            yield text[run.start():at], True


def encode_text(enc, text: str, cut_chars: int = CUT_CHARS) -> np.ndarray:
    """Token ids of a text as little-endian unsigned 32-bit integers."""
    if len(text) <= min(cut_chars, LONG_RUN):
        return np.array(enc.encode_ordinary(text), dtype="<u4")
    parts = [enc._core_bpe.encode_single_piece(part.encode()) if whole else enc.encode_ordinary(part)
             for part, whole in safe_parts(text, cut_chars)]
    return np.concatenate([np.array(p, dtype="<u4") for p in parts])


def encode(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_tokens`` and ``token_ids`` (binary, four bytes an id, little-endian).

    A null text counts as an empty one and has no tokens.  Other input
    columns are left out, so their names cannot clash with the new ones.
    """
    def run(batches):
        enc = encoding(rank_file)
        for batch in batches:
            ids = [encode_text(enc, t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([x.tobytes() for x in ids], pa.binary())], ["doc_id", "n_tokens", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col(text).cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, token_ids binary")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``: the raw bytes the ids of ``token_ids`` stand for (not always valid UTF-8 for cut id lists)."""
    def run(batches):
        enc = encoding(rank_file)
        for batch in batches:
            raw = [enc.decode_bytes(np.frombuffer(x.as_py() or b"", "<u4").tolist()) for x in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(raw, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", BinaryType())]))


def encoding_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token counts with digests of the ids and of the bytes they decode to, one row per document."""
    return decode(encode(docs, rank_file), rank_file).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encoding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again and return counts and digests to compare corpora by."""
    return encoding_digests(read_corpus(spark, data_dir), tokenizer_file(RANK_FILE))
