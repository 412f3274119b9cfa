"""Near-duplicate documents: a chosen-path join on the Jaccard similarity of word shingles.

Each document is the set of its five-word shingles.  A run samples one shared
token per set, the one that comes first in a random order of all shingles, and
splits the sets by it; two sets get the same one with a chance equal to their
similarity.  Buckets still too large are split again, each time on several
further sampled tokens side by side, so that a pair that misses one split can
still meet in another.  Small buckets are compared exactly, set against set.
Runs repeat until a pair at the threshold is found with the recall asked for,
however often its buckets are split.

Documents with equal sets stand for one another: one of them takes part and
its result holds for all, so large groups of copies cost nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.components import component_roots
from reelflow.llm.perfect_hash import mix
from reelflow.llm.tables import read_corpus
from reelflow.llm.words import Spans, hashed_words, row_slices, rows_of, text_buffers
from reelflow.plans.common import write_table

SPLITS = 3  # times a run may split its sets
BRANCHES = 2  # tokens that a bucket still too large is split on, each on its own
TOKENS = sum(BRANCHES ** k for k in range(SPLITS))  # sampled per run, so that no two splits share one
BUCKET = 1000  # sets compared in one task; larger buckets are split, then compared part against part
BUCKET_BYTES = 32 << 20  # and the same for the size of their shingles, four bytes each
SLICE_BYTES = 2 << 20


def runs_for(recall: float, similarity: float) -> int:
    """Runs after which a pair of the given similarity has met with the given chance, even if all its buckets are split to the last."""
    missed = 1 - similarity
    for _ in range(SPLITS - 1):
        missed = 1 - similarity * (1 - missed ** BRANCHES)
    return max(1, math.ceil(math.log(1 - recall) / math.log(missed))) if similarity < 1 else 1


def shingle_sets(docs: DataFrame, width: int, tokens: int) -> DataFrame:
    """Rows (doc_id, grams, tokens): the sorted distinct shingles of each text and its sampled tokens.

    A text shorter than ``width`` words is one shingle; one without words has an empty set and no tokens.
    """
    def run(batches):
        for batch in batches:
            grams, firsts = [], []
            _, offsets = text_buffers(batch.column(1))
            for a, b in row_slices(offsets, SLICE_BYTES):
                words, first = hashed_words(batch.column(1).slice(a, b - a))
                left = first[1:][rows_of(first)] - np.arange(len(words))
                starts = np.flatnonzero((left >= width) | (np.arange(len(words)) == first[:-1][rows_of(first)]))
                found = Spans(words).hashes(starts, starts + np.minimum(left[starts], width))
                rows = rows_of(first)[starts].astype(np.uint64)
                packed = np.unique(rows << np.uint64(32) | found >> np.uint64(32))
                sets = packed.astype(np.uint32)
                bounds = np.searchsorted(packed >> np.uint64(32), np.arange(b - a + 1, dtype=np.uint64))
                grams += [sets[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
                full = np.flatnonzero(np.diff(bounds))
                sampled = np.zeros((b - a, tokens), np.int32)
                for k in range(tokens if len(full) else 0):
                    least = np.minimum.reduceat(mix(sets.astype(np.uint64), k), bounds[full])
                    sampled[full, k] = least.astype(np.uint32).view(np.int32)
                has = np.diff(bounds) > 0
                firsts += [x if y else [] for x, y in zip(sampled.tolist(), has.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(grams, pa.binary()), pa.array(firsts, pa.list_(pa.int32()))],
                ["doc_id", "grams", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, grams binary, tokens array<int>")


def chosen_paths(sets: DataFrame, runs: int, bucket: int) -> DataFrame:
    """Rows (doc_id, copies, path, load): the buckets with company that each set ends in, and how many times as large as allowed they are.

    A run's splits form a tree; split ``node`` takes the run's token of that number and is followed by
    the splits ``node * BRANCHES + 1`` to ``node * BRANCHES + BRANCHES``.
    """
    open_rows = sets.select("doc_id", "copies", "bytes", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"), "tokens").select(
        "doc_id", "copies", "bytes", F.col("run").cast("long").alias("above"), F.lit(0).alias("node"),
        F.slice("tokens", F.col("run") * TOKENS + 1, TOKENS).alias("own"))
    ended = None
    for depth in range(1, SPLITS + 1):
        rows = open_rows.withColumn("path", F.xxhash64("above", "node", F.get("own", "node"))).drop("above")
        load = F.greatest(F.count("node") / bucket, F.sum("bytes") / BUCKET_BYTES)
        sized = rows.join(rows.groupBy("path").agg(F.count("node").alias("n"), load.alias("load")).where("n > 1"), "path")
        small = (sized if depth == SPLITS else sized.where("load <= 1")).select("doc_id", "copies", "path", "load")
        ended = small if ended is None else ended.union(small)
        open_rows = sized.where("load > 1").select(
            "doc_id", "copies", "bytes", F.col("path").alias("above"), "own",
            F.explode(F.sequence(F.col("node") * BRANCHES + 1, F.col("node") * BRANCHES + BRANCHES)).alias("node"))
    return ended


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Shared elements of each pair of sets, from a 0/1 matrix taken a few thousand columns at a time."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.cumsum(count > 1) - 1  # only elements that two sets hold get a column
    keep = count[code] > 1
    owner, code = owner[keep], common[code[keep]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    shared, width = np.zeros((len(sets), len(sets)), np.float32), max(64, (4 << 20) // len(sets))
    for begin in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        a, b = np.searchsorted(code, [begin, begin + width])
        held = np.zeros((len(sets), int(code[b - 1]) - begin + 1), np.float32)
        held[owner[a:b], code[a:b] - begin] = 1
        shared += held @ held.T
    return shared


def _links(table: pa.Table, similarity: float) -> pa.Table:
    """Links of one bucket: per document its partners met here first (copies counted) and the smallest id it is joined to."""
    ids, copies = table["doc_id"].to_numpy(), table["copies"].to_numpy()
    sets = [np.frombuffer(x.as_py(), np.uint32) for x in table["grams"]]
    sizes = np.array([len(s) for s in sets])
    shared = _overlaps(sets)
    linked = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-6
    np.fill_diagonal(linked, False)
    part = table["part"].to_numpy()
    if table["low"][0].as_py() != table["high"][0].as_py():
        linked &= part[:, None] != part[None, :]
    # a pair can meet in several buckets; it counts in the one with the smallest path they share
    here, first = table["path"][0].as_py(), linked.copy()
    smaller = [{p for p in paths if p < here} for paths in table["paths"].to_pylist()]
    for i in np.flatnonzero(linked.any(1)):
        if smaller[i]:
            first[i, [j for j in np.flatnonzero(linked[i]) if not smaller[i].isdisjoint(smaller[j])]] = False
    root = ids.copy()
    while True:
        least = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(1))
        if (least == root).all():
            break
        root = least
    some = linked.any(1)
    return pa.table({"doc_id": ids[some], "links": (first @ copies)[some], "root": root[some]})


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, width: int = 5, recall: float = 0.999,
                           bucket: int = BUCKET) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    Two documents are linked when the Jaccard similarity of their sets of
    ``width``-word shingles is at least ``similarity``; linked documents and
    those they are linked to form a class, named by its smallest doc_id.
    ``n_links`` counts a document's partners, copies included.  Every link
    reported is exact; ``recall`` is the chance to find one at the threshold,
    and closer pairs are found more surely.

    A text without words has no partner and is its own class.  Rows without a
    doc_id are left out, since nothing could name them; repeated rows count as
    copies.  Other columns are left out.
    """
    runs = runs_for(recall, similarity)
    sets = write_table(docs.sparkSession, shingle_sets(docs.where("doc_id is not null"), width, runs * TOKENS)
                       .withColumn("digest", F.md5("grams")), "shingle_sets")
    members = sets.where(F.size("tokens") > 0).select("doc_id", "digest", "tokens", F.octet_length("grams").alias("bytes"))
    alike = members.groupBy("digest").agg(F.min("doc_id").alias("chosen"), F.count("digest").alias("copies"),
                                          F.min("tokens").alias("tokens"), F.min("bytes").alias("bytes"))
    ended = chosen_paths(alike.select(F.col("chosen").alias("doc_id"), "copies", "tokens", "bytes"), runs, bucket)
    paths = ended.groupBy("doc_id", "copies").agg(F.collect_list(F.struct("path", "load")).alias("ended"))
    # a bucket that stayed too large is cut into parts, and each pair of parts is compared on its own
    parts = F.ceil("bucket.load")
    met = (paths.join(sets.select("doc_id", "grams").dropDuplicates(["doc_id"]), "doc_id")
           .select("doc_id", "copies", "grams", F.col("ended.path").alias("paths"), F.explode("ended").alias("bucket"))
           .withColumn("part", F.pmod(F.xxhash64("doc_id"), parts))
           .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
           .select("doc_id", "copies", "grams", "paths", "part", F.col("bucket.path").alias("path"),
                   F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
    links = write_table(docs.sparkSession, met.groupBy("path", "low", "high").applyInArrow(
        lambda table: _links(table, similarity), "doc_id long, links long, root long"), "near_duplicate_links")
    roots = component_roots(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    counted = (links.groupBy("doc_id").agg(F.sum("links").alias("links"))
               .join(roots, F.col("doc_id") == F.col("node"), "left").select(F.col("doc_id").alias("chosen"), "links", "root"))
    classes = alike.select("digest", "chosen", "copies").join(counted, "chosen", "left")
    return sets.select("doc_id", "digest").join(classes, "digest", "left").select(
        "doc_id", F.coalesce("root", "chosen", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of near-duplicate partners of every document."""
    return near_duplicate_classes(read_corpus(spark, data_dir))
