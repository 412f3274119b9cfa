"""Stretches of words that repeat with a period: stuck generators, tables of equal rows, pasted chants.

A text is read word by word.  A diagonal is a lag at which the words so far
equal those that far back; it carries the number of words matched.  Each word
that equals its earlier occurrence at an active lag adds one to that lag's
count; the first that doesn't ends the diagonal, and if it got long enough its
run is emitted there and then.

Diagonals are sparse: a lag becomes active only where a word, taken with the
words after it, last occurred no further back than that context is long.  Only
the smallest period of a repeated stretch can do that, so few lags are active
at a time, even in a text of one word repeated a million times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.perfect_hash import mix
from reelflow.llm.words import Spans, hashed_words, row_slices, rows_of, text_buffers

LEAST_WORDS = 24
LEAST_PERIODS = 3

RUNS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def diagonals(words: np.ndarray, first: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where diagonals start that can grow into runs: the word after the first match, its lag, and the words matched by then.

    ``words`` are the hashes of all texts' words, ``first`` the index of each text's first word.  A run of at least
    three periods holds a context at least as long as its period twice, one period apart; contexts double in length
    so that every period has one less than twice as long.
    """
    rows = rows_of(first)
    ends, salt, spans = first[1:][rows], mix(rows.astype(np.uint64), 3), Spans(words)
    width, shortest = max(1, least_words // 2), 0
    at, found = np.arange(len(words)), []
    while len(at := at[at + width <= ends[at]]):
        context = spans.hashes(at, at + width) + salt[at]
        order = np.argsort(context)
        twin = context[order][1:] == context[order][:-1]
        at = np.sort(at[order[np.r_[False, twin] | np.r_[twin, False]]])  # what occurs once here does so in longer contexts
        context = spans.hashes(at, at + width) + salt[at]
        order = np.argsort(context, kind="stable")
        again = np.flatnonzero(context[order][1:] == context[order][:-1])
        lag = np.zeros(len(at), np.int64)
        lag[order[again + 1]] = at[order[again + 1]] - at[order[again]]
        lag[(lag > width) | (lag <= shortest)] = 0
        goes_on = np.r_[False, (lag[1:] == lag[:-1]) & (np.diff(at) == 1)] if len(at) else np.zeros(0, bool)
        new = np.flatnonzero((lag > 0) & ~goes_on)
        found.append(np.stack([at[new] + width, lag[new], np.full(len(new), width)]))
        width, shortest = 2 * width, width
    starts = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    return tuple(starts[:, np.argsort(starts[0], kind="stable")])


def read_runs(words: list[int], starts: list[tuple[int, int, int]], least_words: int, least_periods: int) -> Iterator[tuple[int, int, int]]:
    """Runs (start, length, period) of one text in the order they end; ``starts`` holds its new diagonals by position."""
    matched: dict[int, int] = {}
    at, new, total = 0, 0, len(words)
    while matched or new < len(starts):
        if not matched:
            at = starts[new][0]
        while new < len(starts) and starts[new][0] == at:
            matched[starts[new][1]] = starts[new][2]
            new += 1
        for lag in list(matched):
            if at < total and words[at] == words[at - lag]:
                matched[lag] += 1
            else:
                length = matched.pop(lag) + lag
                if length >= max(least_words, least_periods * lag):
                    yield at - length, length, lag
        at += 1


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, its ``runs`` and ``text``, its words with each run cut to one period.

    A run is a stretch of words with smallest period p, at least
    ``least_words`` words and ``least_periods`` (3 or more) periods long, that
    can't be extended; ``runs`` lists (start, length, period) in words, by start,
    then period.  Runs may overlap; a word goes if any run holds it after its
    first period.  The words left are joined by single spaces.  A null text is
    an empty one, without words or runs.  Repeated rows are treated alike;
    other columns are left out.
    """
    if least_periods < 3:
        raise ValueError("least_periods must be 3 or more")

    def run(batches):
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            _, offsets = text_buffers(texts)
            for a, b in row_slices(offsets):
                words, first = hashed_words(texts.slice(a, b - a))
                begin, lag, matched = diagonals(words, first, least_words)
                row = np.searchsorted(first, begin - 1, "right") - 1
                order = np.argsort(row, kind="stable")
                bounds = np.searchsorted(row[order], np.arange(b - a + 1))
                runs, kept = [], []
                for i, text in enumerate(texts.slice(a, b - a)):
                    own = order[bounds[i]:bounds[i + 1]]
                    starts = zip((begin[own] - first[i]).tolist(), lag[own].tolist(), matched[own].tolist(), strict=True)
                    found = sorted(read_runs(words[first[i]:first[i + 1]].tolist() if len(own) else [], list(starts), least_words, least_periods),
                                   key=lambda r: (r[0], r[2]))
                    left = (text.as_py() or "").encode().split()
                    if found:
                        keep = np.ones(len(left), bool)
                        for start, length, period in found:
                            keep[start + period:start + length] = False
                        left = [left[k] for k in np.flatnonzero(keep)]
                    runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                    kept.append(b" ".join(left))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(a, b - a), pa.array(np.diff(first)), pa.array(runs, RUNS_TYPE), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one that repeats most often, and digests of all runs and of the text left.

    Of runs that repeat equally often the first counts, then the one with the shorter period.
    """
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("back"), (-r["period"]).alias("brief"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    return periodic_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.back")).alias("start"), F.col("most.length").alias("length"),
        (-F.col("most.brief")).alias("period"), F.expr("1000 * most.length div -most.brief").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"), "n_words")
