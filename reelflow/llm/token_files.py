"""Token ids of a corpus in ORC files: compact, readable stripe by stripe, and searchable by document id.

Documents are written in the order of their ids, so files, stripes and row
groups cover ranges of ids, and their minima, maxima and Bloom filters tell a
reader which to skip.  ORC packs the ids themselves by run-length encoding.

Texts are encoded by the tokenizers library.  Its pattern starts a new match at
a space before a visible character, so texts are cut there, and each worker
encodes every distinct word once.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.tables import read_corpus
from reelflow.llm.tables import tokenizer_file as tokenizer_path
from reelflow.llm.words import row_slices, string_hashes, text_buffers
from reelflow.operators.ordering import with_exclusive_prefix_sums
from reelflow.plans.common import write_table
from reelflow.session import new_output_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
FILE_BYTES = 64 << 20  # of text in a file, about
STRIPE_BYTES = 16 << 20
INDEXED_DOCS = 1000  # documents to a row group, the smallest range that a reader can skip
KEPT_WORDS = 4_000_000  # distinct words a worker remembers before it starts anew, at about 30 bytes each
SLICE_BYTES = 4 << 20

# Here a space doesn't start a match: it lies between two white characters, or between one and the end.
_UNCUT = r"[\s\x0B\x85\pZ] (?:[\s\x0B\x85\pZ]|$)"


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words met before by their hashes; a word begins with its space."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        added = self.tokenizer.get_added_tokens_decoder()
        size = max([self.tokenizer.get_vocab_size() - 1, *added]) + 1
        # in this vocabulary, one character stands for each byte of a token
        self.widths = np.array([len(added[i].content.encode()) if i in added else len(self.tokenizer.id_to_token(i) or "") for i in range(size)])
        self.forget()

    def forget(self) -> None:
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # of known words, by hash, and their places in ``starts``
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's end."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.int32), np.cumsum([len(x) for x in found], dtype=np.int64)

    def _learn(self, words: list[str], hashes: np.ndarray) -> None:
        """Encode new words, given without their space; those that begin and end visibly go through the tokenizer as one text."""
        solid = np.array([bool(w) and not (w[0].isspace() or w[-1].isspace()) for w in words])
        joined, single = list(compress(words, solid)), list(compress(words, ~solid))
        ids, _ = self._encode([" " + " ".join(joined)] if joined else [])
        ends = np.searchsorted(np.cumsum(self.widths[ids]), np.cumsum([len(w.encode()) + 1 for w in joined], dtype=np.int64)) + 1
        more_ids, more_ends = self._encode([" " + w for w in single])
        new = np.concatenate([hashes[solid], hashes[~solid]])
        order = np.argsort(new)
        at = np.searchsorted(self.hashes, new[order])
        self.hashes = np.insert(self.hashes, at, new[order])
        self.places = np.insert(self.places, at, (len(self.starts) - 1 + order).astype(np.int32))
        self.starts = np.concatenate([self.starts, len(self.ids) + ends, len(self.ids) + len(ids) + more_ends])
        self.ids = np.concatenate([self.ids, ids, more_ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if len(self.hashes) > KEPT_WORDS:
            self.forget()
        uncut = pc.match_substring_regex(texts, _UNCUT)
        split = pc.split_pattern(pc.if_else(uncut, "", texts), " ")
        words, per_text = split.flatten(), split.value_lengths().to_numpy()
        first = np.cumsum(per_text) - per_text  # a text's first word has no space before it; an uncut text counts as one
        heads, head_ends = self._encode(pc.if_else(uncut, texts, words.take(pa.array(first))).to_pylist())
        later = np.ones(len(words), bool)
        later[first] = False
        coded = words.filter(pa.array(later)).dictionary_encode()
        hashes = string_hashes(coded.dictionary)
        known = np.append(self.hashes, np.uint64(0))[np.searchsorted(self.hashes, hashes)] == hashes
        if not known.all():
            self._learn(coded.dictionary.filter(pa.array(~known)).to_pylist(), hashes[~known])
        code = self.places[np.searchsorted(self.hashes, hashes)][coded.indices.to_numpy()]
        starts, ends = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        starts[later], ends[later] = self.starts[code], self.starts[code + 1]
        starts[first], ends[first] = len(self.ids) + np.r_[0, head_ends[:-1]], len(self.ids) + head_ends
        lengths = ends - starts
        upto = np.cumsum(lengths)
        at = np.repeat(starts - (upto - lengths), lengths) + np.arange(int(lengths.sum()))
        return np.concatenate([self.ids, heads])[at], np.diff(np.r_[0, upto][np.r_[0, np.cumsum(per_text)]])


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> None:
    """Write the ids of every text, followed by ``end_id``, to ORC files in the new folder ``folder``.

    Rows (doc_id, token_ids) lie in ascending doc_id order, within files and
    from file to file.  A null text is an empty one and has the end id only.
    Special tokens' strings inside a text are treated as the tokenizer file says.
    Repeated rows are written each, rows without a doc_id first; other columns are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def run(batches):
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).fill_null("")
            _, offsets = text_buffers(texts)
            for a, b in row_slices(offsets, SLICE_BYTES):
                tokens, counts = encoder.encode(texts.slice(a, b - a))
                ends = np.cumsum(counts)
                lists = pa.ListArray.from_arrays(np.r_[0, ends + np.arange(1, b - a + 1)].astype(np.int32), np.insert(tokens, ends, end_id))
                yield pa.RecordBatch.from_arrays([ids.slice(a, b - a), lists], ["doc_id", "token_ids"])

    (docs.repartitionByRange(max(1, math.ceil(size / FILE_BYTES)), "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, "doc_id long, token_ids array<int>").write.mode("errorifexists")
     .option("compression", "none")  # the ids are packed as it is
     .option("orc.stripe.size", STRIPE_BYTES).option("orc.row.index.stride", INDEXED_DOCS)
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01).orc(folder))


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Rows (doc_id, token_ids) of all documents, or of a few given ones, for which most stripes aren't even read."""
    rows = spark.read.schema("doc_id long, token_ids array<int>").orc(folder)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(doc_ids))


def token_positions(files: DataFrame) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids_crc32): where each document begins in the stream of all ids, its length and checksum.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            values, ends = np.ascontiguousarray(lists.flatten(), "<u4"), np.cumsum(lists.value_lengths())
            sums = [zlib.crc32(values[a:b]) for a, b in zip(np.r_[0, ends[:-1]], ends, strict=True)] if len(lists) else []
            yield pa.RecordBatch.from_arrays([batch.column(0), lists.value_lengths().cast(pa.int64()), pa.array(sums, pa.int64())],
                                             ["doc_id", "n_tokens", "ids_crc32"])

    sizes = files.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, n_tokens long, ids_crc32 long")
    sizes = write_table(files.sparkSession, sizes, "token_sizes")  # sorting reads its input twice, and the files should be read once
    order = [F.asc_nulls_first("doc_id"), F.col("n_tokens"), F.col("ids_crc32")]
    return with_exclusive_prefix_sums(sizes, order, ["n_tokens"]).select("doc_id", F.col("n_tokens_before").alias("start"), "n_tokens", "ids_crc32")


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents, read the files back and return each document's place in them."""
    folder = new_output_dir(spark, "token_files")
    write_token_files(read_corpus(spark, data_dir), tokenizer_path(TOKENIZER_FILE), folder)
    return token_positions(read_token_files(spark, folder))
