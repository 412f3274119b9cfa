"""Periodic runs, the conversation trie and token files against plain Python on small rows, odd ones included."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.orc as orc
import pytest
from pyspark.sql import functions as F

from reelflow.llm import conversation_trie, periodic_runs, token_files
from reelflow.llm.tables import tokenizer_file
from reelflow.session import local_path, new_output_dir

SCHEMA = "doc_id long, text string, runs string, start int, n_words string, token_ids string"  # names the operators use themselves


def texts() -> list:
    """Texts made up for the tests: loops of many periods, nested and side by side, and odd ones."""
    rng = random.Random(4)
    some = lambda: sum(([rng.choice("abcé"[:rng.randint(1, 4)]) for _ in range(rng.randint(1, 15))] * rng.randint(1, 9) for _ in range(rng.randint(1, 5))), [])
    return [None, "", " \n", "a", "a " * 23, "a " * 24, "a  b\n" * 12, "日本 \x00 " * 30, "x" * 5000, "a b c " * 20_000, "a b c " * 8,
            " <|endoftext|> a\x1c b\x85c　 d"] + [" ".join(some()) for _ in range(150)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "r", 1, "n", "t") for i, t in enumerate(texts())], SCHEMA)


def runs_of(words: list, least: int, periods: int) -> list:
    found = {}
    for p in range(1, len(words) // periods + 1):
        if p > 60:
            break  # longer ones than the texts' units don't repeat three times
        at = p
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - p]:
                end += 1
            if end - at + p >= max(least, periods * p):
                found.setdefault((at - p, end - at + p), p)
            at = max(end, at + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


@pytest.mark.parametrize("least,periods", [(24, 3), (5, 4), (1, 3)])
def test_periodic_runs_and_what_is_left_without_them(docs, least, periods):
    got = {r["doc_id"]: r for r in periodic_runs.periodic_runs(docs, least, periods).collect()}
    for i, text in enumerate(texts()):
        words = (text or "").encode().split()
        expected = runs_of(words, least, periods)
        gone = {k for s, n, p in expected for k in range(s + p, s + n)}
        assert [tuple(r) for r in got[i]["runs"]] == sorted(expected, key=lambda r: (r[0], r[2]))
        assert (got[i]["n_words"], got[i]["text"]) == (len(words), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_the_run_reported_repeats_most_often(spark):
    rows = [(1, "a b " * 15 + "c " * 30 + "d " * 30), (2, "no run here"), (3, None)]
    got = {r["doc_id"]: r for r in periodic_runs.run_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert tuple(got[1])[1:6] == (3, 30, 30, 1, 30_000)
    assert got[1]["runs_sha256"] == hashlib.sha256(b"0,30,2\n30,30,1\n60,30,1\n").hexdigest()
    assert got[1]["collapsed_sha256"] == hashlib.sha256(b"a b c d").hexdigest()
    assert tuple(got[3])[1:6] == (0, None, None, None, None) and got[3]["runs_sha256"] == hashlib.sha256(b"").hexdigest()


def trie_of(conversations: dict) -> set:
    """Rows of the trie by definition; ``conversations`` maps ids to lists of (role, text)."""
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    rows, below = set(), {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below[node] = (sum(below[c][0] for c in children[node]) or 1, own + sum(below[c][1] for c in children[node]))
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                  *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shards", [1, 8, 60])
def test_conversation_trie(spark, shards, monkeypatch):
    """Turns made up for the test: few different ones, so that conversations share long openings and many are equal."""
    rng = random.Random(shards)
    turn = lambda: (rng.choice(["user", ""]), rng.choice(["", "a b", " c\td\n", "é"]))
    said = {c * 37 - 500: [turn() for _ in range(rng.choice([0, 1, 2, 3, 5]))] for c in range(400)} | {90_000 + c: [("user", "hi")] * 3 for c in range(5000)}
    said[7_000_000] = [("user", f"{k}") for k in range(2000)]
    rows = [(c, k or None, r or None, t or None, "x", 1) for c, turns in said.items() for k, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "lost", "x", 1)], "conv_id long, turn long, role string, text string, path string, ids int")
    ids = spark.createDataFrame([(c,) for c in said], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        got = [tuple(r) for r in conversation_trie.prefix_trie(turns, ids).collect()]
        assert conversation_trie.prefix_trie(turns.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(got) == len(set(got)) and set(got) == trie_of(said)


def test_parentheses_delimit_subtrees():
    rng = random.Random(2)
    for _ in range(200):
        depths = [0]
        while len(depths) < rng.randint(1, 80):
            depths.append(rng.randint(1, depths[-1] + 1))
        n = len(depths)
        after = [next((j for j in range(k + 1, n) if depths[j] <= depths[k]), n) for k in range(n)]
        leaf = [k + 1 == n or depths[k + 1] <= depths[k] for k in range(n)]
        ends, leaves = conversation_trie.Parentheses(np.array(depths)).subtrees()
        assert ends.tolist() == after and leaves.tolist() == [sum(leaf[k:e]) for k, e in enumerate(after)]


def test_token_files_hold_the_librarys_ids_in_document_order(spark, docs, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "FILE_BYTES", 100_000)
    file, folder = tokenizer_file(token_files.TOKENIZER_FILE), new_output_dir(spark, "token_files")
    token_files.write_token_files(docs.orderBy(F.desc("doc_id")), file, folder)
    files = token_files.read_token_files(spark, folder)
    library, ids = Tokenizer.from_file(file), {r["doc_id"]: r["token_ids"] for r in files.collect()}
    places, start = {r["doc_id"]: tuple(r)[1:] for r in token_files.token_positions(files).collect()}, 0
    for i, text in enumerate(texts()):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert ids[i] == expected
        assert places[i] == (start, len(expected), zlib.crc32(np.array(expected, "<u4").tobytes()))
        start += len(expected)
    assert len(ids) == len(places) == len(texts())
    ranges = []
    for path in spark.read.format("binaryFile").load(folder).select("path").collect():
        if path[0].endswith(".orc"):
            own = orc.ORCFile(local_path(path[0])).read(["doc_id"])["doc_id"].to_pylist()
            assert own == sorted(own)
            ranges.append((own[0], own[-1]))
    assert len(ranges) > 1 and all(a[1] < b[0] for a, b in zip(sorted(ranges), sorted(ranges)[1:]))
    few = token_files.read_token_files(spark, folder, [3, 70, 9999])
    assert {r["doc_id"] for r in few.collect()} == {3, 70}
    assert "PushedFilters: [In(doc_id" in few._jdf.queryExecution().toString()


def test_token_files_of_an_empty_table(spark, docs):
    folder = new_output_dir(spark, "token_files")
    token_files.write_token_files(docs.limit(0), tokenizer_file(token_files.TOKENIZER_FILE), folder)
    assert token_files.token_positions(token_files.read_token_files(spark, folder)).count() == 0
