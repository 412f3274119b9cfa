"""What conversations share: a prefix trie over their turns, and the tokens saved by keeping each shared prefix once.

Conversations become sequences of turn digests.  Equal ones are counted
together, the rest sorted so that a trie's nodes lie in depth-first order, and
cut into shards.  Each shard's trie is encoded as balanced parentheses, one
pair a node.  The closing parenthesis of a node delimits its subtree, the rank
of leaf pairs counts the leaves in it, and cumulative sums over nodes give its
conversations and savings.

Neighbouring shards can share nodes only along the paths of their first and
last sequences.  These spines are merged into one small trie, encoded the same
way, whose totals include what the shards found below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.plans.common import write_table

WORD = r"[^\x20\x09-\x0D]+"
SHARD_SEQUENCES = 200_000
IDS_PER_ROW = 4096  # ids of equal conversations travel in rows of at most so many
SALTS = 32
NODE_COLUMNS = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
                "saved_tokens long, ends_sha256 string")
PART_COLUMNS = f"{NODE_COLUMNS}, key long, parent_key long, shard int, place long, words long"


class Parentheses:
    """The shape of a tree, one pair of parentheses a node, from its nodes' depths in preorder (the root's is 0).

    ``excess`` is the number of pairs open after each parenthesis; ``least[k]`` holds its minimum over each block
    of 2**k of them.
    """

    def __init__(self, depths: np.ndarray):
        n = len(depths)
        self.opens = 2 * np.arange(n) - depths  # before it, each earlier node has opened and all but its ancestors have closed
        step = np.full(2 * n, -1)
        step[self.opens] = 1
        self.excess = np.cumsum(step)
        self.least = [self.excess]
        while len(self.least[-1]) > 1:
            blocks = np.r_[self.least[-1], np.full(len(self.least[-1]) % 2, 2 * n)]
            self.least.append(blocks.reshape(-1, 2).min(1))
        pairs = np.zeros(2 * n + 1, np.int64)
        pairs[1:-1] = (step[:-1] == 1) & (step[1:] == -1)
        self.leaf_pairs = np.cumsum(pairs)  # of the parentheses before a position

    def findclose(self) -> np.ndarray:
        """Position of each node's closing parenthesis: the first after its opening with a lower excess."""
        goal, at = self.excess[self.opens], self.opens + 1
        level, searching = np.zeros(len(at), int), np.arange(len(at))
        for k, least in enumerate(self.least):  # up, over blocks that stay too high
            odd = (at[searching] % 2 == 1) | (k == len(self.least) - 1)
            found = odd & (least[np.minimum(at[searching], len(least) - 1)] < goal[searching])
            level[searching[found]] = k
            at[searching[odd & ~found]] += 1
            searching = searching[~found]
            at[searching] //= 2
        for k in range(len(self.least) - 1, 0, -1):  # and down into the block that doesn't
            inside = np.flatnonzero(level >= k)
            left = 2 * at[inside]
            at[inside] = left + (self.least[k - 1][left] >= goal[inside])
        return at

    def subtrees(self) -> tuple[np.ndarray, np.ndarray]:
        """For each node, the index after its subtree's last node and the number of leaves in the subtree."""
        closes = self.findclose()
        return np.arange(len(closes)) + (closes - self.opens + 1) // 2, self.leaf_pairs[closes + 1] - self.leaf_pairs[self.opens]


def _over(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each node's subtree."""
    sums = np.r_[0, np.cumsum(values)]
    return sums[ends] - sums[:-1]


def _smallest(ids: list[int | None], parents: list[int]) -> list[int]:
    """The smallest id in each node's subtree; a node's own id is None where no conversation ends."""
    ids = list(ids)
    for node in range(len(ids) - 1, 0, -1):
        up = parents[node]
        if ids[up] is None or ids[node] < ids[up]:
            ids[up] = ids[node]
    return ids


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Distinct sequences (path, words, first id, copies, digest of all ids) from rows sorted by path and id."""
    path, words, first, copies, digest = None, None, None, 0, None
    for batch in batches:
        for own_path, own_words, ids in zip(*(batch.column(c).to_pylist() for c in ("path", "words", "ids")), strict=True):
            text = ",".join(map(str, ids)).encode()
            if own_path == path:
                digest.update(b"," + text)
                copies += len(ids)
                continue
            if path is not None:
                yield path, words, first, copies, digest.hexdigest()
            path, words, first, copies, digest = own_path, own_words, ids[0], len(ids), hashlib.sha256(text)
    if path is not None:
        yield path, words, first, copies, digest.hexdigest()


def _prefix_keys(path: list[int]) -> list[int]:
    """A signed 64-bit key for each prefix of a path, the empty one included."""
    state, keys = xxhash.xxh3_64(), []
    for turn in [0, *path]:
        state.update(turn.to_bytes(8, "little", signed=True))
        keys.append(int.from_bytes(state.digest(), "big", signed=True))
    return keys


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard.

    Nodes on a spine have a ``key``; their conversations are those of the shard, their other totals those of the
    subtrees below them that lie off the spine.  A node right below a spine has its parent's key in place of its id.
    """
    shard = None

    def noted(batches):
        nonlocal shard
        for batch in batches:
            if batch.num_rows:
                shard = batch.column("shard")[0].as_py()
                yield batch

    nothing = hashlib.sha256().hexdigest()
    depths, parents, words, ended, first, digests = [0], [0], [0], [0], [None], [nothing]
    open_nodes, before, spine = [0], [], {}
    for path, counts, conv_id, copies, digest in _sequences(noted(batches)):
        shared = next((k for k, (a, b) in enumerate(zip(path, before)) if a != b), min(len(path), len(before)))
        del open_nodes[shared + 1:]
        for depth in range(shared, len(path)):
            parents.append(open_nodes[-1])
            open_nodes.append(len(depths))
            depths.append(depth + 1), words.append(counts[depth]), ended.append(0), first.append(None), digests.append(nothing)
        ended[open_nodes[-1]], first[open_nodes[-1]], digests[open_nodes[-1]] = copies, conv_id, digest
        spine = spine or dict(zip(open_nodes, _prefix_keys(path), strict=True))
        before = path
    if shard is None:
        return
    spine |= dict(zip(open_nodes, _prefix_keys(before), strict=True))

    ends, leaves = Parentheses(np.array(depths)).subtrees()
    parent, n, on_spine = np.array(parents), len(depths), np.zeros(len(depths), bool)
    on_spine[list(spine)] = True
    members = _over(np.array(ended), ends)
    saved = _over((members - 1) * np.array(words), ends)
    below = np.flatnonzero(~on_spine & on_spine[parent])  # subtrees that lie in this shard as a whole
    children = np.bincount(parent[1:], minlength=n)
    for totals, own in ((children, np.ones(n, np.int64)), (leaves, leaves.copy()), (saved, saved.copy())):
        totals[on_spine] = 0
        np.add.at(totals, parent[below], own[below])
    ids = _smallest(first, parents)
    above = [None if x else ids[p] for x, p in zip(on_spine[parent], parents, strict=True)]
    yield pa.RecordBatch.from_pydict({
        "conv_id": ids, "depth": depths, "parent_conv_id": pa.array(above, pa.int64()), "n_convs": members, "n_children": children,
        "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": digests, "key": pa.array(map(spine.get, range(n)), pa.int64()),
        "parent_key": pa.array([spine.get(p) if k else None for k, p in enumerate(parents)], pa.int64()),
        "shard": pa.array([shard] * n, pa.int32()), "place": np.arange(n), "words": words})


def _merge_spines(table: pa.Table) -> pa.Table:
    """One trie of all shards' spine nodes, their totals made whole.

    Shards follow each other in depth-first order, so nodes by their first shard and place are in preorder.
    """
    nothing, merged = hashlib.sha256().hexdigest(), {}
    for row in table.sort_by([("shard", "ascending"), ("place", "ascending")]).to_pylist():
        node = merged.setdefault(row["key"], row)
        if node is not row:
            for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                node[c] += row[c]
            node["conv_id"] = min(node["conv_id"], row["conv_id"])
            if row["ends_sha256"] != nothing:
                node["ends_sha256"] = row["ends_sha256"]
    nodes, place = list(merged.values()), {key: k for k, key in enumerate(merged)}
    column = lambda name: np.array([x[name] for x in nodes])
    ends, _ = Parentheses(column("depth")).subtrees()
    parents = [place.get(x["parent_key"], 0) for x in nodes]
    children = column("n_children") + np.bincount(parents[1:], minlength=len(nodes))
    return pa.table({
        "conv_id": column("conv_id"), "depth": column("depth"),
        "parent_conv_id": pa.array([nodes[p]["conv_id"] if k else None for k, p in enumerate(parents)], pa.int64()),
        "n_convs": column("n_convs"), "n_children": children, "n_leaves": _over(column("n_leaves") + (children == 0), ends),
        "saved_tokens": _over(column("saved_tokens") + (column("n_convs") - 1) * column("words"), ends),
        "ends_sha256": [x["ends_sha256"] for x in nodes], "key": list(merged)})


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Rows (path, words, block, ids): each distinct sequence of turns, with the ids of its conversations in blocks of ids."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.xxhash64(role, text).alias("digest"),
                    F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("own"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["own"].dataType)))
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("own")).alias("turns"))
    return (whole.select("conv_id", F.col("turns.digest").alias("path"), F.col("turns.words").alias("words"),
                         F.floor(F.col("conv_id") / IDS_PER_ROW).alias("block"))
            .groupBy("path", "block").agg(F.min("words").alias("words"), F.sort_array(F.collect_list("conv_id")).alias("ids")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations; a node is a distinct sequence of first turns.

    ``turns`` has conv_id, turn, role and text; turns follow ``turn``, null
    first, and turns that tie follow a digest of role and text.  A null role or
    text is an empty one.  Conversations without turns exist only where
    ``conversations`` (conv_id) names them; they end at the root.  Rows without
    a conv_id are left out, and other columns too; an empty table has no nodes.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that start
    with the node's turns, ``depth`` the number of these turns,
    ``parent_conv_id`` the parent's conv_id (null for the root).
    ``saved_tokens`` counts the words that keeping each turn of the subtree
    once saves; ``ends_sha256`` digests the sorted ids of the conversations that
    end here.  Of a conversation, only 24 bytes a turn are ever held at once.
    """
    spark = turns.sparkSession
    sequences = write_table(spark, turn_sequences(turns, conversations), "turn_sequences")
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-sequences.count() // SHARD_SEQUENCES))
    parts = write_table(spark, sequences.repartitionByRange(shards, "path").sortWithinPartitions("path", "block")
                        .select("path", "words", "ids", F.spark_partition_id().alias("shard"))
                        .mapInArrow(_shard_nodes, PART_COLUMNS), "trie_parts")
    spines = write_table(spark, parts.where("key is not null").groupBy().applyInArrow(_merge_spines, f"{NODE_COLUMNS}, key long"),
                         "trie_spines")
    columns = [x.split()[0] for x in NODE_COLUMNS.split(", ")]
    inner = parts.where("key is null")
    # most nodes may hang below one spine node, the root, so its id is found under several salts
    ids = spines.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    hung = inner.where("parent_key is not null").withColumn("salt", F.pmod(F.xxhash64("conv_id"), F.lit(SALTS)).cast("int")).join(
        ids, ["parent_key", "salt"]).withColumn("parent_conv_id", F.col("found"))
    return spines.select(columns).union(inner.where("parent_key is null").select(columns)).union(hung.select(columns))
