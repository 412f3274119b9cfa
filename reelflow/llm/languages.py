"""Language of documents and web pages, fused from several kinds of evidence.

Each text gets a likelihood per language from its byte trigrams.  Pages also
declare a language in their markup, their address ends in a country or
generic suffix, and their host tends to write in few languages.  Bayes' rule
multiplies these: how often each language declares that markup and uses that
suffix, and how common it is on the host, smoothed by its domain's shares and
those by the whole table's.  All of that is counted from the table itself by
grouped aggregates over what the texts alone suggest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.tables import read_corpus
from reelflow.llm.words import row_slices, text_buffers
from reelflow.plans.common import write_table

SAMPLE_DOCS = 1000  # labelled documents per language that the trigram model is fitted on, about
MODEL_CELLS = 1 << 24  # of all languages together; the more there are, the fewer each has
MOST_CELLS = 1 << 16
SURE_TRIGRAMS = 60  # trigrams of one text repeat each other's evidence; a text counts as this many at most
SMOOTHING = 5.0  # rows that a wider group's shares count as in a host's or domain's
SALTS = 32
SPREAD = 10_000  # rows of one host, suffix or declared language from which its rows are spread over several tasks

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32


def trigram_cells(data: np.ndarray, cells: int) -> np.ndarray:
    """One of ``cells`` (a power of 2) cells for each three bytes in a row, A-Z lower-cased."""
    low = _FOLD[data]
    packed = low[:-2] << np.uint32(16) | low[1:-1] << np.uint32(8) | low[2:]
    return (packed * np.uint32(2654435761)) >> np.uint32(33 - cells.bit_length())


def fit_trigrams(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities per cell, fitted on about ``sample_docs`` documents (lang, doc_id, text) each.

    Every labelled language takes part.  Without labelled documents there are none.
    """
    labelled = labelled.where("lang is not null and doc_id is not null and text is not null")
    sizes = labelled.groupBy("lang").count().collect()
    n_cells = min(MOST_CELLS, 1 << (MODEL_CELLS // max(1, len(sizes))).bit_length() - 1)
    share = lambda n: int(min(1.0, sample_docs / n) * (1 << 62))
    shares = F.create_map(*[x for r in sizes for x in (F.lit(r["lang"]), F.lit(share(r["count"])))]) if sizes else F.lit(None).cast("map<string,bigint>")
    picked = F.shiftrightunsigned(F.xxhash64("doc_id"), 2) < F.element_at(shares, F.col("lang"))

    def count(table: pa.Table) -> pa.Table:
        data, _ = text_buffers(table["text"])
        cells = np.bincount(trigram_cells(data, n_cells), minlength=n_cells) if len(data) > 2 else np.zeros(n_cells, np.int64)
        return pa.table({"lang": table["lang"][:1], "cells": pa.array([cells.astype("<i8").tobytes()], pa.binary())})

    part = F.pmod(F.hash("doc_id"), F.lit(16))  # a language's sample is counted in parts of bounded size
    rows = (labelled.where(picked).select("lang", part.alias("part"), "text")
            .groupBy("lang", "part").applyInArrow(count, "lang string, cells binary").toLocalIterator())
    counts: dict[str, np.ndarray] = {}
    for r in rows:
        counts[r["lang"]] = counts.get(r["lang"], 0) + np.frombuffer(r["cells"], "<i8")
    langs = sorted(counts)
    table = np.array([counts[x] for x in langs], float).reshape(len(langs), n_cells) + 0.1
    return langs, np.log(table / table.sum(1, keepdims=True)).astype(np.float32)


def text_evidence(records: DataFrame, model: np.ndarray) -> DataFrame:
    """Replace ``text`` by ``evidence``, the log-likelihood of each language, tempered for long texts, and ``likely``, its share."""
    names = [c for c in records.columns if c != "text"]

    def run(batches):
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            found = np.zeros((len(offsets) - 1, len(model)))
            for a, b in row_slices(offsets, 2 << 20):
                part, at = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                if len(part) < 3:
                    continue
                cells, n = trigram_cells(part, model.shape[1]), np.maximum(np.diff(at) - 2, 0)
                ends = at[:-1] + n
                for k, logs in enumerate(model):
                    sums = np.concatenate([[0.0], np.cumsum(logs[cells], dtype=np.float64)])
                    found[a:b, k] = (sums[np.minimum(ends, len(cells))] - sums[np.minimum(at[:-1], len(cells))]) * np.minimum(
                        1.0, SURE_TRIGRAMS / np.maximum(n, 1))
            likely = np.exp(found - found.max(1, keepdims=True))
            likely /= likely.sum(1, keepdims=True)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *(pa.array(list(x), pa.list_(pa.float64())) for x in (found, likely))],
                                             [*names, "evidence", "likely"])

    kinds = ", ".join(f"{c} {records.schema[c].dataType.simpleString()}" for c in names)
    return records.select(*names, F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, f"{kinds}, evidence array<double>, likely array<double>")


def _totals(rows: DataFrame, key: str) -> DataFrame:
    """Expected rows per language (``held``) and in all (``size``) for each value of ``key``.

    Languages are summed as rows, not columns, so the plan is the same for three languages as for three hundred.
    """
    sums = rows.where(F.col(key).isNotNull()).select(key, F.posexplode("likely").alias("k", "share")).groupBy(key, "k").agg(F.sum("share").alias("total"))
    return sums.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("k", "total"))).getField("total").alias("held"), F.sum("total").alias("size"))


def _attach(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Left join on a key that may hold most rows: groups of many rows (``size``) are repeated per salt, their rows spread over salts.

    The groups are written first, so that the plans of several joins don't grow with each other's.
    """
    groups = write_table(rows.sparkSession, groups, f"language_{key}")
    spread = groups.withColumn("own_salt", F.explode(F.sequence(F.lit(0), F.when(F.col("size") >= SPREAD, SALTS - 1).otherwise(0)))).drop("size")
    large = spread.where("own_salt > 0").select(key, F.col("own_salt").alias("salt"), F.lit(True).alias("large"))
    return rows.join(large, [key, "salt"], "left").withColumn("own_salt", F.when(F.col("large"), F.col("salt")).otherwise(0)).drop("large").join(
        spread, [key, "own_salt"], "left").drop("own_salt")


def identify_languages(records: DataFrame, langs: list[str], model: np.ndarray) -> DataFrame:
    """Add ``lang``, ``probability`` and ``text_lang`` (by the text alone) to records with their keys.

    ``records`` has key columns and ``text``, ``markup`` (declared language),
    ``suffix`` (last part of the address), ``domain`` and ``host``; any may be
    null and then says nothing.  Empty texts are judged by the other evidence.
    Ties go to the language that is first by name.  Repeated rows get the same answer.
    Without any language to choose from, the answers are null.
    """
    n = len(langs)
    if not n:
        keys = [c for c in records.columns if c not in ("text", "markup", "suffix", "domain", "host")]
        nothing = F.lit(None)
        return records.select(*keys, nothing.cast("string").alias("lang"), nothing.cast("double").alias("probability"), nothing.cast("string").alias("text_lang"))
    evidence = write_table(records.sparkSession, text_evidence(records, model), "language_evidence")
    keys = [c for c in records.columns if c not in ("text", "markup", "suffix", "domain", "host")]
    rows = evidence.withColumn("salt", F.pmod(F.xxhash64(*keys), F.lit(SALTS)).cast("int"))
    overall = np.zeros(n)
    for r in rows.select(F.posexplode("likely").alias("k", "share")).groupBy("k").agg(F.sum("share").alias("total")).collect():
        overall[r["k"]] = r["total"]
    total = float(overall.sum()) or 1.0
    base, counts = (F.array(*map(F.lit, x.tolist())) for x in ((overall + 1.0) / (total + n), overall))
    smoothed = lambda wider: F.zip_with("held", wider, lambda h, w: (h + SMOOTHING * w) / (F.col("size") + SMOOTHING))
    domains = _totals(rows, "domain").select("domain", smoothed(base).alias("domain_shares"))
    domain_of = rows.where("host is not null").groupBy("host").agg(F.min("domain").alias("domain"))
    hosts = _totals(rows, "host").join(domain_of, "host").join(domains, "domain", "left").select(
        "host", smoothed(F.coalesce("domain_shares", base)).alias("prior"), "size")
    fused = _attach(rows, hosts, "host")
    logs = F.zip_with("evidence", F.coalesce("prior", base), lambda x, p: x + F.log(p))
    for key in ("markup", "suffix"):  # how much more often than overall a language comes with this value
        seen = _totals(rows, key).select(
            key, "size", F.zip_with("held", counts, lambda h, c: F.log((h + SMOOTHING * F.col("size") / total) / (c + SMOOTHING))).alias(f"{key}_logs"))
        fused = _attach(fused, seen, key)
        logs = F.zip_with(logs, F.coalesce(f"{key}_logs", F.array_repeat(F.lit(0.0), n)), lambda x, y: x + y)
    names = F.array(*map(F.lit, langs))
    best = lambda values: F.get(names, (F.array_position(values, F.array_max(values)) - 1).cast("int"))
    # the best language's share is one over the sum of all likelihoods relative to its own
    start = F.struct(F.array_max("fused").alias("top"), F.lit(0.0).alias("sum"))
    share = F.aggregate("fused", start, lambda s, x: F.struct(s["top"].alias("top"), (s["sum"] + F.exp(x - s["top"])).alias("sum")), lambda s: 1.0 / s["sum"])
    return fused.withColumn("fused", logs).select(
        *keys, best(F.col("fused")).alias("lang"), share.alias("probability"), best(F.col("likely")).alias("text_lang"))


def page_records(pages: DataFrame) -> DataFrame:
    """The evidence of web pages: visible text, declared language and the parts of the address."""
    blank = lambda c: F.when(c != "", c)
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return pages.select(
        F.col("page_id").cast("long"), F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ").alias("text"),
        F.lower(blank(F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([A-Za-z]+)", 1))).alias("markup"),
        blank(F.regexp_extract(host, r"([^.]+)$", 1)).alias("suffix"), blank(F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1)).alias("domain"),
        blank(host).alias("host"))


def document_records(docs: DataFrame) -> DataFrame:
    """The evidence of plain documents: their text, and their source in place of a host."""
    nothing = F.lit(None).cast("string")
    return docs.select(F.col("doc_id").cast("long"), "text", nothing.alias("markup"), nothing.alias("suffix"), nothing.alias("domain"),
                       F.concat(F.lit("source:"), "source").alias("host"))


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document and every web page; the model is fitted on a sample of labelled documents."""
    docs = read_corpus(spark, data_dir)
    langs, model = fit_trigrams(docs.select("doc_id", "lang", "text"))
    records = document_records(docs).unionByName(page_records(read_corpus(spark, data_dir, "pages")), allowMissingColumns=True)
    return identify_languages(records, langs, model)
