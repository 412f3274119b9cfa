"""Approximate nearest neighbours by a permutation index.

A vector is represented by its nearest pivots in order of distance.  Vectors
close to each other see the pivots in nearly the same order.  Every pivot has
an inverted file of the vectors that rank it, with the rank.  A query adds up,
over the files of its own nearest pivots, how far ranks agree (the footrule
distance turned around); the best are reranked by their true distance.

All vectors are indexed, in blocks; every query searches every block, and its
nearest over all blocks remain.  How many vectors must be reranked depends on
the data (the more independent dimensions, the less pivots tell), so the share
is measured first, on a sample searched both ways.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.llm.tables import read_corpus

PIVOTS = 256  # vectors sampled to serve as pivots, whatever the table's size
RANKED = 48  # nearest pivots kept per vector
BLOCK = 8192  # vectors per index block
QUERY_BLOCK = 4096  # queries that search a block together
SAMPLE = 4096  # vectors searched both ways to learn how many must be reranked
SAMPLE_QUERIES = 200
RECALL = 0.97  # share of the sample's true neighbours that must be among those reranked


def usable_vectors(rows: DataFrame) -> DataFrame:
    """Rows (vec_id, vector) without null or zero vectors and without null or non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col("embedding").cast("array<double>")
    return rows.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: F.coalesce(finite(x), F.lit(False))) & F.exists("vector", lambda x: x != 0))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return np.asarray(values.flatten()).reshape(len(values), -1)


class PermutationIndex:
    """Inverted files of one block: for each pivot, the vectors that rank it and how highly."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, ranked: int = RANKED):
        self.pivots, self.ranked, self.n = pivots, min(ranked, len(pivots)), len(vectors)
        order = self.nearest_pivots(vectors)
        posted = np.argsort(order.ravel(), kind="stable")
        self.bounds = np.searchsorted(order.ravel()[posted], np.arange(len(pivots) + 1))
        self.members, self.ranks = posted // self.ranked, (posted % self.ranked).astype(np.int32)

    def nearest_pivots(self, vectors: np.ndarray) -> np.ndarray:
        away = (self.pivots ** 2).sum(1) - 2 * vectors @ self.pivots.T
        return np.argsort(away, axis=1, kind="stable")[:, :self.ranked]

    def agreement(self, query: np.ndarray) -> np.ndarray:
        """How closely each vector's ranks agree with the query's: the footrule distance turned around; a pivot not ranked counts as just past the last."""
        agree = np.zeros(self.n, np.int32)
        for rank, pivot in enumerate(query):
            own = slice(self.bounds[pivot], self.bounds[pivot + 1])
            ranks = self.ranks[own]
            # what ranking the pivot saves against both lists lacking the other's pivot
            agree[self.members[own]] += 2 * self.ranked - rank - ranks - np.abs(ranks - rank)
        return agree

    def candidates(self, query: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` vectors with the smallest footrule distance to the query."""
        return np.argpartition(-self.agreement(query), n - 1)[:n] if n < self.n else np.arange(self.n)


def share_needed(points: np.ndarray, pivots: np.ndarray, k: int, recall: float = RECALL, queries: int = SAMPLE_QUERIES) -> float:
    """The share of vectors that must be reranked so that ``recall`` of the true ``k`` nearest are among them."""
    index, places = PermutationIndex(points, pivots), []
    for query, ranks in zip(points[:queries], index.nearest_pivots(points[:queries]), strict=True):
        away = ((points - query) ** 2).sum(1)
        true = np.argsort(away, kind="stable")[1:k + 1]
        agree = np.sort(-index.agreement(ranks))
        places.append(np.searchsorted(agree, -index.agreement(ranks)[true], "right"))
    return float(np.quantile(np.concatenate(places), recall)) / len(points) if len(points) > 1 else 1.0


def nearest_neighbours(rows: DataFrame, every: int = 100, k: int = 10, recall: float = RECALL) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the ``k`` nearest vectors found for each query, nearest first.

    Queries are the vectors whose ``vec_id`` is divisible by ``every``;
    candidates are all others.  ``score`` is the Euclidean distance of the
    original vectors in double precision; ties go to the smaller id, and
    repeated ids are candidates each.  Null, zero and non-finite vectors take
    no part, nor do vectors whose length differs from most vectors'.  Fewer
    than ``k`` candidates are all returned.  ``recall`` is the share of true
    neighbours to find, estimated on a sample of ``SAMPLE`` vectors.
    """
    vectors = usable_vectors(rows)
    sizes = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, count = sizes or (0, 0)
    vectors = vectors.where(F.size("vector") == size)
    hashed = vectors.orderBy(F.xxhash64("vec_id"), "vec_id")
    pivots = np.array([r["vector"] for r in hashed.limit(PIVOTS).select("vector").collect()]).reshape(min(count, PIVOTS), size)
    parts = max(1, math.ceil(count / every / QUERY_BLOCK))
    blocks = max(1, math.ceil(count / BLOCK))
    count_up = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    # each part of the queries meets each block of the index in a task of bounded size
    indexed = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks).cast("long"))).withColumn("part", count_up(parts))
    asked = (vectors.where(F.col("vec_id") % every == 0)
             .withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit("part")), F.lit(parts).cast("long"))).withColumn("block", count_up(blocks)))

    def measure(sample: pa.Table) -> pa.Table:
        return pa.table({"share": [share_needed(np.unique(_matrix(sample["vector"]), axis=0), pivots, k, recall)]})

    measured = hashed.limit(PIVOTS + SAMPLE).select("vector").groupBy().applyInArrow(measure, "share double").first()
    reranked = measured["share"] if measured else 1.0

    def search(held: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if held.num_rows and queries.num_rows:
            # equal vectors share one entry; of their ids, only the k smallest besides the query's can be among its nearest
            points, entry = np.unique(_matrix(held["vector"]), axis=0, return_inverse=True)
            ids = held["vec_id"].to_numpy()
            order = np.lexsort((ids, entry.ravel()))
            begins = np.searchsorted(entry.ravel()[order], np.arange(len(points) + 1))
            sizes = np.minimum(np.diff(begins), k + 1)
            index = PermutationIndex(points, pivots)
            asked_points = _matrix(queries["vector"])
            n = min(len(points), max(k + 1, math.ceil(reranked * len(points))))
            for query, point, ranks in zip(queries["vec_id"].to_numpy(), asked_points, index.nearest_pivots(asked_points), strict=True):
                near = index.candidates(ranks, n)
                score = np.repeat(np.sqrt(((points[near] - point) ** 2).sum(1)), sizes[near])
                skipped = np.cumsum(sizes[near]) - sizes[near]
                own = ids[order[np.repeat(begins[near] - skipped, sizes[near]) + np.arange(len(score))]]
                own, score = own[own != query], score[own != query]
                best = np.lexsort((own, score))[:k]
                found["query_id"].append(np.full(len(best), query))
                found["vec_id"].append(own[best])
                found["score"].append(score[best])
        return pa.table({c: pa.array(np.concatenate(v) if v else [], pa.float64() if c == "score" else pa.int64())
                         for c, v in found.items()})

    found = indexed.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest_neighbours(read_corpus(spark, data_dir, "embeddings"))
