"""Remove long word passages that occur more than once in a corpus, by recompression.

Recompression names runs and pairs of neighbouring symbols round after round.
A name is a hash of what it stands for, so all tasks name equal text alike,
and whether two neighbours are joined depends on the two alone.  Equal
passages therefore get the same symbols inside; only the symbols near their
ends can differ.  The rounds used here leave, in every passage of ``window``
words, a symbol that begins at the same place wherever the passage occurs.

So the search runs in two steps.  First, the words from each symbol's start
on are named, and names found twice reveal possible repeats.  Then only
windows around those are hashed whole and compared exactly.  Both comparisons
send sorted hashes of a block of documents to buckets, each hash once per
block, and get one bit per hash back, so a passage copied everywhere weighs no
more than one found in every block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.perfect_hash import mix
from reelflow.llm.tables import BLOCK_BYTES, read_corpus, text_blocks
from reelflow.llm.words import Spans, hashed_words, rows_of

_LEFT, _RIGHT = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


def rounds(window: int) -> tuple[list[int], int]:
    """The longest symbol (in words) each round may make, and the words lost at a passage's end over all rounds.

    A round can change the outermost symbol of a passage, since its neighbour
    outside may differ, so it costs at most the length of the longest symbol
    so far.  Rounds go on while the loss stays under two fifths of the window.
    """
    most, limits, lost = max(2, window // 7), [], 0
    longest = 2  # a run of two equal words, the first round
    while lost + longest <= 0.4 * window:
        lost += longest
        limits.append(longest if not limits else min(2 * longest, most))
        longest = limits[-1]
    return limits, lost


def symbol_starts(words: np.ndarray, rows: np.ndarray, limits: list[int]) -> np.ndarray:
    """Where the symbols left after all rounds begin; ``rows`` tells the texts apart."""
    symbols, starts = words, np.arange(len(words))
    sizes = np.ones(len(words), np.int32)
    for step, limit in enumerate(limits):
        if len(symbols) < 2:
            break
        near = rows[starts[1:]] == rows[starts[:-1]]
        if step == 0:
            equal = np.r_[False, near & (symbols[1:] == symbols[:-1]), False]
            joined = equal[1:-1] & ~equal[:-2] & ~equal[2:]  # runs of exactly two; longer ones stay single words
        else:
            right = mix(symbols, step) >> np.uint64(63) == 1
            joined = near & ~right[:-1] & right[1:] & (sizes[:-1] + sizes[1:] <= limit)
        at = np.flatnonzero(joined)
        symbols, sizes = symbols.copy(), sizes.copy()
        symbols[at] = mix(symbols[at] * _LEFT + symbols[at + 1] * _RIGHT, step)
        sizes[at] += sizes[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, sizes, starts = symbols[keep], sizes[keep], starts[keep]
    return starts


class Dealt:
    """Distinct hashes of a block, dealt to buckets; each bucket answers one bit per hash."""

    def __init__(self, hashes: np.ndarray, buckets: int, dtype=np.uint64):
        distinct, self.inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        bucket = (distinct % np.uint64(buckets)).astype(np.int64)
        self.order = np.argsort(bucket, kind="stable")
        self.bounds = np.searchsorted(bucket[self.order], np.arange(buckets + 1))
        self.values = (distinct >> np.uint64(64 - 8 * np.dtype(dtype).itemsize)).astype(dtype)[self.order]
        self.repeated = counts > 1

    def parcels(self, block: int) -> pa.Table:
        full = np.flatnonzero(np.diff(self.bounds))
        return pa.table({"bucket": pa.array(full, pa.int32()), "block": pa.array(np.full(len(full), block), pa.int32()),
                         "hashes": pa.array([self.values[self.bounds[b]:self.bounds[b + 1]].tobytes() for b in full],
                                            pa.binary())})

    def shared(self, answers: pa.Table) -> np.ndarray:
        """For each hash given: whether it occurs again, in this block or in another one."""
        for bucket, bits in zip(answers["bucket"].to_pylist(), answers["bits"].to_pylist(), strict=True):
            own = self.order[self.bounds[bucket]:self.bounds[bucket + 1]]
            self.repeated[own] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=len(own)).astype(bool)
        return self.repeated[self.inverse]


def shared_hashes(parcels: DataFrame, dtype, step: str) -> DataFrame:
    """Answer rows (block, step, bucket, bits): which of a block's hashes other blocks sent too."""
    def compare(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(x.as_py(), dtype) for x in table["hashes"]]
        values = np.concatenate(sent)
        order = np.argsort(values, kind="stable")
        same = np.r_[False, values[order][1:] == values[order][:-1], False]
        again = np.zeros(len(values), bool)
        again[order] = same[1:] | same[:-1]
        bits = [np.packbits(x).tobytes() for x in np.split(again, np.cumsum([len(x) for x in sent])[:-1])]
        out = pa.table({"block": table["block"], "step": pa.array([step] * len(bits), pa.string()),
                        "bucket": table["bucket"], "bits": pa.array(bits, pa.binary())})
        return out.filter(pa.array([any(x) for x in bits]))

    return parcels.groupBy("bucket").applyInArrow(compare, "block int, step string, bucket int, bits binary")


class Block:
    """The words of a block's documents and the two questions asked about them."""

    def __init__(self, texts: pa.Table, window: int, buckets: int):
        self.texts, self.window, self.buckets = texts, window, buckets
        self.words, self.first = hashed_words(texts["text"])
        self.rows = rows_of(self.first)
        self.left = self.first[1:][self.rows] - np.arange(len(self.words))  # words from here to the text's end
        self.spans = Spans(self.words)

    def _named(self, starts: np.ndarray, length: int) -> np.ndarray:
        return self.spans.hashes(starts, starts + length)

    def anchors(self) -> Dealt:
        limits, lost = rounds(self.window)
        starts = symbol_starts(self.words, self.rows, limits)
        self.anchor_starts = starts[self.left[starts] >= self.window - lost]
        return Dealt(self._named(self.anchor_starts, self.window - lost), self.buckets, np.uint32)

    def windows(self, answers: pa.Table) -> Dealt:
        """Windows that hold a revealed anchor where the rounds guarantee one."""
        limits, lost = rounds(self.window)
        anchors = self.anchors()
        revealed = self.anchor_starts[anchors.shared(answers)]
        marked = np.zeros(len(self.words), bool)
        for back in range(max(0, lost + 1 - max([1, *limits])), lost + 1):
            start = revealed[revealed >= back] - back
            marked[start] = True
        # a window must lie in one text
        self.window_starts = np.flatnonzero(marked & (self.left >= self.window))
        return Dealt(self._named(self.window_starts, self.window), self.buckets)

    def covered(self, windows: Dealt, answers: pa.Table) -> np.ndarray:
        """Words inside a window that occurs again."""
        starts = self.window_starts[windows.shared(answers)]
        change = np.zeros(len(self.words) + 1, np.int64)
        change[starts] += 1
        change[starts + self.window] -= 1
        return np.cumsum(change[:-1]) > 0 if len(starts) else np.zeros(len(self.words), bool)


def drop_long_repeats(docs: DataFrame, window: int = 35, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``text`` without repeated passages, ``n_words`` before, ``n_removed``.

    A word goes if it lies in ``window`` consecutive words of its document
    that also begin anywhere else, in the same document or another; all
    occurrences go, and windows are judged on the text as given.  The words
    kept are joined by one space.  A null text has no words.  Repeated rows
    count as documents of their own.  Other columns are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    block, n = text_blocks(docs, block_bytes=block_bytes)
    dealt = docs.withColumn("block", block)
    parcel, answer = "bucket int, block int, hashes binary", ("step", "bucket", "bits")

    def name_anchors(texts: pa.Table) -> pa.Table:
        return Block(texts, window, n).anchors().parcels(texts["block"][0].as_py())

    def name_windows(texts: pa.Table, answers: pa.Table) -> pa.Table:
        return Block(texts, window, n).windows(answers).parcels(texts["block"][0].as_py())

    def prune(texts: pa.Table, answers: pa.Table) -> pa.Table:
        held = Block(texts, window, n)
        of = lambda step: answers.filter(pc.equal(answers["step"], step))
        gone = held.covered(held.windows(of("anchors")), of("windows"))
        kept, removed = [], []
        for text, a, b in zip(held.texts["text"], held.first[:-1], held.first[1:], strict=True):
            words, drop = (text.as_py() or "").encode().split(), gone[a:b]
            removed.append(int(drop.sum()))
            kept.append(b" ".join(w for w, d in zip(words, drop.tolist(), strict=True) if not d)
                        if removed[-1] else b" ".join(words))
        return pa.table({"doc_id": held.texts["doc_id"], "text": pa.array(kept, pa.binary()).cast(pa.string()),
                         "n_words": pa.array(np.diff(held.first)), "n_removed": pa.array(removed, pa.int64())})

    blocks = dealt.groupBy("block")
    anchors = shared_hashes(blocks.applyInArrow(name_anchors, parcel), np.uint32, "anchors")
    windows = shared_hashes(blocks.cogroup(anchors.groupBy("block")).applyInArrow(name_windows, parcel), np.uint64, "windows")
    return blocks.cogroup(anchors.unionByName(windows).groupBy("block")).applyInArrow(
        prune, "doc_id long, text string, n_words long, n_removed long")


def long_repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts before and removed, and a digest of the text left, for every document."""
    return drop_long_repeats(read_corpus(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
