"""Exact token counts of every prefix of a text, by dynamic programming over its characters.

A BPE tokenization is right exactly when each pair of neighbouring tokens is,
that is, when encoding the pair's text gives the pair back.  So the last token
of a prefix is the one vocabulary piece that ends there and agrees with the
last token of what comes before it, and the prefix has one token more.  The
pieces of this vocabulary never run from a word into the next space, so the
recursion runs once per distinct word and documents add the results up.

The counts answer truncation and budget questions ("how much of this text
fits in 4,096 tokens?") without encoding anything again.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.tables import read_corpus, tokenizer_file
from reelflow.llm.words import Spans, row_slices, text_buffers

MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SPACE = "▁"  # how the vocabulary writes a space
KEPT_WORDS = 500_000  # distinct words a task remembers before it starts anew
KEPT_CHARS = 64 << 20  # and their characters
SLICE_CHARS = 1 << 16
LONG_WORD = 64  # longer words are walked one by one, shorter ones side by side
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
_MARK = np.uint64(0x9E3779B97F4A7C15)


def _characters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and where each word begins."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    return points, np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))])


class PrefixCounter:
    """Token counts of all prefixes of words under a sentencepiece BPE model with byte fallback."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = self.model.get_piece_size()
        text_ids = [i for i in range(n) if not (self.model.is_byte(i) or self.model.is_control(i)
                                                or self.model.is_unknown(i) or self.model.is_unused(i))]
        self.pieces = {i: self.model.id_to_piece(i) for i in text_ids}
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces.values()):
            raise ValueError("a piece runs from a word into the next space, so words can't be counted apart")
        self.size = n
        self.longest = max(map(len, self.pieces.values()))
        points, starts = _characters(list(self.pieces.values()))
        hashes = Spans(points * _MARK).hashes(starts[:-1], starts[1:])
        order = np.argsort(hashes)
        self.piece_hashes, self.piece_ids = hashes[order], np.array(text_ids)[order]
        self.may_be_piece = np.zeros(1 << 20, bool)  # by a hash's top bits; spares most look-ups
        self.may_be_piece[hashes >> np.uint64(44)] = True
        self.forget()
        self.pairs = np.array([-1], np.int64)  # pairs judged so far, sorted, and whether they stay apart
        self.apart = np.zeros(1, bool)

    def _ids(self, token: int) -> list[int]:
        """A token's ids; tokens from ``size`` on are characters outside the vocabulary, written as bytes."""
        return [token] if token < self.size else [self.model.piece_to_id(f"<0x{b:02X}>")
                                                  for b in chr(token - self.size).encode("utf-8", "replace")]

    def _stays(self, pair: int) -> bool:
        a, b = pair >> 32, pair & 0xFFFFFFFF
        text = lambda t: self.pieces[t] if t < self.size else chr(t - self.size)
        # a line break never merges, so it shields the pair from the space put before every text
        return self.model.encode("\n" + text(a) + text(b))[2:] == self._ids(a) + self._ids(b)

    def _judge(self, pairs: np.ndarray) -> np.ndarray:
        """Whether each (left, right) token pair, packed in one integer, is what its own text encodes to; new pairs are remembered."""
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        new = np.unique(pairs[self.pairs[at] != pairs])
        if len(new):
            good = list(map(self._stays, new.tolist()))
            where = np.searchsorted(self.pairs, new)
            self.pairs, self.apart = np.insert(self.pairs, where, new), np.insert(self.apart, where, good)
            at = np.searchsorted(self.pairs, pairs)
        return self.apart[at]

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.fits: dict[int, bool] = {}  # pairs met in long words, and whether they stay apart
        self.known_steps, self.known_starts = np.zeros(0, np.int16), np.zeros(1, np.int64)

    def look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Steps of all words kept, and where each of ``words`` begins and ends among them; words met before are reused."""
        if len(self.known) > KEPT_WORDS or len(self.known_steps) > KEPT_CHARS or len(self.fits) > KEPT_WORDS:
            self.forget()
        new = [w for w in words if w not in self.known]
        steps, starts = self.steps([SPACE + w for w in new])
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.known_starts = np.concatenate([self.known_starts, starts[1:] + len(self.known_steps)])
        self.known_steps = np.concatenate([self.known_steps, steps])
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        return self.known_steps, self.known_starts[at], self.known_starts[at + 1]

    def _tokens(self, spans: Spans, points: np.ndarray, stops: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The token written with the ``size`` characters before each stop, or -1; every single character has one."""
        hashes = spans.hashes(stops - size, stops)
        token = np.full(len(hashes), -1, np.int64)
        maybe = np.flatnonzero(self.may_be_piece[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.piece_hashes, hashes[maybe]), len(self.piece_hashes) - 1)
        token[maybe] = np.where(self.piece_hashes[at] == hashes[maybe], self.piece_ids[at], -1)
        unknown = (size == 1) & (token < 0)
        token[unknown] = self.size + points[stops[unknown] - 1]
        return token

    def _cost(self, token: np.ndarray) -> np.ndarray:
        """Ids that a token stands for: one, or one a byte for a character outside the vocabulary."""
        point = token - self.size
        return 1 + (point >= 0x80) + (point >= 0x800) + (point >= 0x10000)

    def _walk(self, spans: Spans, points: np.ndarray, begin: int, end: int, count: np.ndarray) -> None:
        """Fill in the counts of one long word, character by character, from the pieces that end at each."""
        last, counts = array("q", [-1]), array("q", [0])
        for a in range(begin, end, SLICE_CHARS):
            b = min(a + SLICE_CHARS, end)
            stops = np.repeat(np.arange(a + 1, b + 1), self.longest)
            size = np.tile(np.arange(self.longest, 0, -1), b - a)
            inside = stops - size >= begin
            stops, size = stops[inside], size[inside]
            token = self._tokens(spans, points, stops, size)
            ends_here = token >= 0
            stops, size, token = stops[ends_here] - begin, size[ends_here], token[ends_here]
            for stop, n, own, cost in zip(stops.tolist(), size.tolist(), token.tolist(), self._cost(token).tolist(), strict=True):
                if stop < len(last):
                    continue  # settled by a longer piece
                before = last[stop - n]
                if before >= 0:
                    pair = before << 32 | own
                    fits = self.fits.get(pair)
                    if fits is None:
                        fits = self.fits[pair] = self._stays(pair)
                    if not fits:
                        continue
                last.append(own)
                counts.append(counts[stop - n] + cost)
        count[begin:end] = np.frombuffer(counts, np.int64)[1:]

    def steps(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each character of each word: the tokens its prefix has more than the one before; and where words begin."""
        points, starts = _characters(words)
        lengths = np.diff(starts)
        spans = Spans(points * _MARK)
        last = np.full(len(points) + 1, -1, np.int64)  # last token and count of the prefix that ends at a character
        count = np.zeros(len(points) + 1, np.int32)
        short = np.where(lengths > LONG_WORD, 0, lengths)
        by_length = np.argsort(-short, kind="stable")
        active = np.searchsorted(-short[by_length], -np.arange(1, short.max(initial=0) + 1), "right")
        for end, n in enumerate(active, 1):
            stop = starts[by_length[:n]] + end
            sizes = np.arange(min(end, self.longest), 0, -1)
            stops, size = np.repeat(stop, len(sizes)), np.tile(sizes, n)
            token = self._tokens(spans, points, stops, size)
            ok = np.flatnonzero(token >= 0)
            whole = size[ok] == end
            before = np.where(whole, -1, last[stops[ok] - size[ok] - 1])
            fits = whole.copy()
            fits[~whole] = self._judge((before[~whole] << 32) | token[ok][~whole])
            pick = ok[fits]
            out = stops[pick] - 1
            last[out] = token[pick]
            count[out] = self._cost(token[pick]) + np.where(size[pick] == end, 0, count[out - size[pick]])
        for word in np.flatnonzero(lengths > LONG_WORD):
            self._walk(spans, points, int(starts[word]), int(starts[word + 1]), count)
        steps = np.diff(count[:-1], prepend=np.int32(0))
        heads = starts[:-1]
        steps[heads] = count[heads]
        return steps.astype(np.int16), starts


def text_words(text: str) -> list[str]:
    """A text's words as the model sees them, each with the spaces before it but for the first one."""
    return [w[1:] for w in _WORD.findall(SPACE + text.replace(" ", SPACE))]


def _plain(text: str) -> bool:
    """Whether single spaces alone part the words, so that splitting at each space finds them."""
    return not (text.startswith(" ") or "  " in text or SPACE in text)


def prefix_counts(docs: DataFrame, model_file: str, limit: int = CONTEXT_TOKENS, text: str = "text") -> DataFrame:
    """One row per input row, with the token count of its text and of every prefix of it.

    ``n_bytes`` (UTF-8) and ``n_tokens`` describe the whole text;
    ``fit_chars`` is the length of the longest prefix with at most ``limit``
    tokens; ``steps`` holds two bytes (little-endian, signed) per character:
    what it adds to the count, so the running sum up to a character is the
    exact count of the text cut there.  A null text is an empty one.  Other
    input columns are left out.
    """
    def run(batches):
        counter = prefix_counter(model_file)
        for batch in batches:
            texts = batch.column(1).fill_null("")
            _, offsets = text_buffers(texts)
            parts = [_count(counter, texts.slice(a, b - a), limit) for a, b in row_slices(offsets, 8 << 20)]
            columns = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in zip(*(p[:2] for p in parts), strict=True)] or [
                np.zeros(0, np.int64)] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets)), pa.array(columns[0]), pa.array(columns[1]),
                 pa.array([x for p in parts for x in p[2]], pa.binary())],
                ["doc_id", "n_bytes", "n_tokens", "fit_chars", "steps"])

    return docs.select(F.col("doc_id").cast("long"), F.col(text).cast("string")).mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, fit_chars long, steps binary")


@lru_cache(maxsize=2)
def prefix_counter(model_file: str) -> PrefixCounter:
    return PrefixCounter(model_file)


def _count(counter: PrefixCounter, texts: pa.Array, limit: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Token counts, fitting characters and steps of a slice of texts."""
    odd = {i: text_words(t) for i, t in enumerate(texts.to_pylist()) if not _plain(t)}
    split = pc.split_pattern(texts, " ")
    if odd:
        split = pa.array([odd.get(i, x) for i, x in enumerate(split.to_pylist())], pa.list_(pa.string()))
    words = split.flatten().dictionary_encode()
    per_text = split.value_lengths().to_numpy()
    steps, starts, stops = counter.look_up(words.dictionary.to_pylist())
    codes = words.indices.to_numpy()
    lengths = (stops - starts)[codes]
    ends = np.cumsum(lengths)
    text_ends = np.r_[0, ends][np.cumsum(per_text)]
    # each word's steps in turn: an index that counts on within a word and jumps from word to word
    at = np.repeat(starts[codes] - (ends - lengths), lengths) + np.arange(int(lengths.sum()))
    all_steps = steps[at]
    totals, fits, out = [], [], []
    for begin, end in zip(np.r_[0, text_ends[:-1]], text_ends, strict=True):
        own = all_steps[begin:end]
        if len(own) < 2:  # nothing but the space put before every text
            totals.append(0), fits.append(0), out.append(b"")
            continue
        own[1] += own[0]
        own = own[1:]
        total = int(own.sum(dtype=np.int64))
        totals.append(total)
        fitting = np.r_[0, np.cumsum(own, dtype=np.int64)] <= limit
        fits.append(len(fitting) - 1 - int(np.argmax(fitting[::-1])))
        out.append(own.astype("<i2").tobytes())
    return np.array(totals, np.int64), np.array(fits, np.int64), out


def token_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, token count and whether a text exceeds the context length, for every document."""
    counts = prefix_counts(read_corpus(spark, data_dir), tokenizer_file(MODEL_FILE))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
                         "fit_chars")
