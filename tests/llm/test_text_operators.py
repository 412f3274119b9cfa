"""Text operators against brute force on small rows, odd ones included."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelflow.llm import bpe, line_dedup, long_repeats, near_duplicates, prefix_counts, quality
from reelflow.llm.perfect_hash import PerfectHash
from reelflow.llm.tables import tokenizer_file

BLANKS = " \t\n\x0b\x0c\r"
# extra columns carry names the operators use themselves
SCHEMA = "doc_id long, text string, lang string, source string, block int, path string, n_tokens string, kept boolean"


def sha(data) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def odd_texts() -> list:
    """Texts made up for the tests: nulls, blanks, ties, repeats, long ones and unusual characters."""
    rng = random.Random(5)
    words = [f"wört{i}" if i % 7 == 0 else f"w{i}" for i in range(300)]
    base = [[rng.choice(words) for _ in range(90)] for _ in range(4)]
    near = [[w if rng.random() > 0.01 else rng.choice(words) for w in rng.choice(base)] for _ in range(60)]
    shared = "This line of text is long enough and found in many documents."
    lines = [f"{rng.choice(words)}\n  {shared.upper() if i % 2 else shared}\t\n{shared}\nend" for i in range(8)]
    return ([None, "", " ", "\n\n", "a b", "a  b", "x", "日本語 ▁ \U0001F600\x00", "a " * 400, "x" * 9000, " " * 9000 + "b"]
            + [" ".join(x) for x in near] + lines + [lines[0]] + ["# $ % & | < > " * 9 + "end"])


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(odd_texts()))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, None, 1, "p", "t", None) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_bpe_equals_the_library_and_decodes_back(docs, rows, none):
    file = tokenizer_file(bpe.RANK_FILE)
    got, enc = by_id(bpe.encoding_digests(docs, file)), bpe.encoding(file)
    for i, text in rows:
        ids = np.array(enc.encode_ordinary(text or ""), "<u4")
        assert tuple(got[i])[1:] == (len(ids), sha(ids.tobytes()), sha(text or ""))
    assert bpe.encoding_digests(none, file).count() == 0


@pytest.mark.parametrize("text", ["a\n" * 50_000, "a " + " " * 5000 + "\tb " * 30_000, "x" * 100_000, "é" * 70_000 + " b" * 30_000,
                                  "a" + "\n" * 6000 + "b", "a" + " " * 6000])
def test_long_texts_are_cut_only_where_the_ids_stay_the_same(text):
    enc = bpe.encoding(tokenizer_file(bpe.RANK_FILE))
    assert bpe.encode_text(enc, text).tolist() == enc.encode_ordinary(text)


def test_white_space_too_long_for_the_librarys_matcher_still_encodes():
    enc, text = bpe.encoding(tokenizer_file(bpe.RANK_FILE)), "a" + "\n" * 3_000_000 + "b"
    assert enc.decode_bytes(bpe.encode_text(enc, text).tolist()) == text.encode()


def test_token_counts_of_texts_and_all_their_prefixes(docs, rows, none):
    file = tokenizer_file(prefix_counts.MODEL_FILE)
    model = prefix_counts.prefix_counter(file).model
    got = by_id(prefix_counts.prefix_counts(docs, file, limit=20))
    for i, text in rows:
        text = text or ""
        assert (got[i]["n_bytes"], got[i]["n_tokens"]) == (len(text.encode()), len(model.encode(text)))
        counts = np.cumsum(np.frombuffer(got[i]["steps"], "<i2"), dtype=int).tolist()
        cut = text[:120]
        expected = [len(x) for x in model.encode([cut[:n + 1] for n in range(len(cut))])] if cut else []
        assert counts[:120] == expected
        assert got[i]["fit_chars"] == max(n for n, c in enumerate([0, *counts]) if c <= 20)
    assert prefix_counts.prefix_counts(none, file).count() == 0


@pytest.mark.parametrize("letters", ["ab", "abcdefghijklmnopqrstuvwxyz", "日本語中文的是不了人", "aé\U0001F600日\n.", "x"])
def test_token_counts_of_long_unbroken_texts(letters):
    counter, rng = prefix_counts.PrefixCounter(tokenizer_file(prefix_counts.MODEL_FILE)), random.Random(6)
    text = "".join(rng.choice(letters) for _ in range(400))
    steps, _ = counter.steps([prefix_counts.SPACE + text])
    assert np.cumsum(steps)[1:].tolist() == [len(counter.model.encode(text[:n + 1])) for n in range(len(text))]
    text = "".join(rng.choice(letters) for _ in range(200_000))  # takes minutes if done with array calls for every character
    assert counter.steps([prefix_counts.SPACE + text])[0].sum(dtype=int) == len(counter.model.encode(text))


def test_perfect_hash_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64))
    assert sorted(PerfectHash(keys).index(keys)) == list(range(len(keys)))
    assert (PerfectHash(keys[:0]).index(keys) == -1).all()


@pytest.mark.parametrize("block_bytes", [1 << 20, 2000])
def test_common_lines_stay_in_one_document(docs, rows, none, block_bytes):
    key = lambda line: line.strip(BLANKS).encode().lower().decode()
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    got, dropped = by_id(line_dedup.drop_common_lines(docs, block_bytes=block_bytes)), 0
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 5 or max(holders[key(x)]) == i]
        assert tuple(got[i]) == (i, "\n".join(kept), len(lines), len(lines) - len(kept))
        dropped += len(lines) - len(kept)
    assert dropped > 0 and line_dedup.drop_common_lines(none).count() == 0


def without_repeats(rows, window):
    words = {i: (t or "").encode().split() for i, t in rows}
    seen = Counter(tuple(w[k:k + window]) for w in words.values() for k in range(len(w) - window + 1))
    for i, w in words.items():
        gone = np.zeros(len(w), bool)
        for k in range(len(w) - window + 1):
            gone[k:k + window] |= seen[tuple(w[k:k + window])] > 1
        yield i, (i, b" ".join(x for x, g in zip(w, gone, strict=True) if not g).decode(), len(w), int(gone.sum()))


@pytest.mark.parametrize("window,letters", [(35, "ab"), (35, "abcdefgh"), (7, "ab"), (1, "ab"), (2, "abcdefghijkl")])
def test_long_repeats_go_wherever_they_occur(spark, window, letters):
    rng = random.Random(window)
    some = lambda n, among=letters: " ".join(rng.choice(among) for _ in range(rng.randint(0, n)))
    base = [some(0) or " ".join(rng.choice(letters) for _ in range(60)) for _ in range(6)]
    rows = [(i, f"{some(20)} {' '.join(rng.choice(base).split()[rng.randint(0, 10):rng.randint(30, 60)])} {some(30, letters + 'xyz')}")
            for i in range(70)] + [(70, None), (71, ""), (72, "a " * 80)]
    got = by_id(long_repeats.drop_long_repeats(spark.createDataFrame(rows, "doc_id long, text string"), window, block_bytes=700))
    assert {i: tuple(r) for i, r in got.items()} == dict(without_repeats(rows, window))


def test_long_repeats_in_odd_texts(docs, rows, none):
    got = by_id(long_repeats.drop_long_repeats(docs, block_bytes=3000))
    assert {i: tuple(r) for i, r in got.items()} == dict(without_repeats(rows, 35))
    assert long_repeats.drop_long_repeats(none).count() == 0


@pytest.mark.parametrize("bucket,size", [(1000, 1 << 25), (15, 1 << 25), (1000, 2000)])
def test_near_duplicate_classes_and_links(docs, rows, none, monkeypatch, bucket, size):
    monkeypatch.setattr(near_duplicates, "BUCKET_BYTES", size)
    sets = {}
    for i, text in rows:
        w = (text or "").encode().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root, links = {i: i for i in sets}, Counter()

    def top(i):
        return i if root[i] == i else top(root[i])

    for i in sets:
        for j in range(i):
            if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links.update((i, j))
                a, b = sorted((top(i), top(j)))
                root[b] = a
    got = by_id(near_duplicates.near_duplicate_classes(docs, bucket=bucket))
    assert {i: tuple(r) for i, r in got.items()} == {i: (i, top(i), links[i]) for i in sets}
    assert sum(links.values()) > 100
    if bucket == 1000:
        assert near_duplicates.near_duplicate_classes(none).count() == 0


def test_pairs_in_large_buckets_are_found_as_surely_as_others(spark):
    """Most shingles are common to all texts, so buckets are large and split again; only the two texts of a pair are near duplicates."""
    pairs = 2500
    common = " ".join(f"c{k}" for k in range(164))
    text = lambda i: f"{common} {' '.join(f'p{i // 2}x{k}' for k in range(36))} {' '.join(f'd{i}x{k}' for k in range(24))}"
    docs = spark.createDataFrame([(i, text(i)) for i in range(2 * pairs)], "doc_id long, text string")
    got = near_duplicates.near_duplicate_classes(docs).groupBy("class_id", "n_links").count().collect()
    assert all(r["class_id"] % 2 == 0 for r in got if r["count"] == 2) and {r["count"] for r in got} <= {1, 2}
    found = sum(r["count"] == 2 and r["n_links"] == 1 for r in got)
    assert found >= 0.998 * pairs


def test_text_statistics_and_base_rules(docs, rows, none):
    got = by_id(quality.judge_documents(docs))
    for i, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen, repeated = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4)), np.zeros(len(words), bool)
        for k in range(len(words) - 4):
            repeated[k:k + 5] |= seen[tuple(words[k:k + 5])] > 1
        lines, n = [x for x in text.split("\n") if x.strip(BLANKS)], int(repeated.sum())
        failed = len(words) < 10 or 100 * n > 20 * len(words)
        assert tuple(got[i])[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                      len(lines) - len(set(lines)), n, failed)
        assert not (failed and got[i]["kept"])
    assert quality.judge_documents(none).count() == 0


def test_quality_rules_keep_clean_documents_and_reject_junk(spark, sf_dir):
    verdicts = quality.quality_job(spark, sf_dir).where("not base_failed").join(spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id")
    shares = {r["quality"]: r["kept"] for r in verdicts.groupBy("quality").agg({"kept": "count"}).withColumnRenamed("count(kept)", "kept").collect()}
    kept = {r["quality"]: r["n"] for r in verdicts.where("kept").groupBy("quality").count().withColumnRenamed("count", "n").collect()}
    assert kept[1] >= 0.99 * shares[1] and kept.get(0, 0) <= 0.1 * shares[0]


def test_a_small_source_of_its_own_kind_is_judged_by_its_own_documents(spark):
    """Texts made up for the test: prose, a small source of tables, and single texts full of symbols among the prose."""
    rng = random.Random(3)
    prose = lambda: [rng.choice("some words of plain prose that vary in their length considerably".split()) + str(rng.randint(0, 999))
                     for _ in range(rng.randint(80, 200))]
    table = lambda every: " ".join(w + " |" * (k % every == 0) for k, w in enumerate(prose()))
    rows = [(i, " ".join(prose()), "en", f"prose{i % 6}") for i in range(600)]
    rows += [(1000 + i, table(3), "en", "tables") for i in range(20)] + [(2000 + i, table(1), "en", f"prose{i}") for i in range(3)]
    rows += [(3000, table(1), "en", "single")]
    got = by_id(quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert all(r["kept"] == (i < 2000) for i, r in got.items()) and len(got) == len(rows)
