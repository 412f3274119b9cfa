"""Mixing, neighbour search, archives, language identification and the whole pipeline."""

import hashlib
import io
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelflow.llm import archives, languages, mixing, neighbours

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_mixture_repeats_small_sources_up_to_the_limit(spark):
    rows = [(i, "x" * 400, "big" if i < 900 else f"small{i % 5}" if i < 999 else None, 0.5) for i in range(1000)]
    docs = spark.createDataFrame(rows + [(1000, None, "big", 0.5), (1001, "", "big", 0.5)], "doc_id long, text string, source string, position double")
    uses = mixing.mixture(docs, max_repeats=4.0).cache()
    assert uses.select("doc_id").distinct().count() == 1002
    assert uses.groupBy("doc_id", "pass").count().where("count > 1").count() == 0
    times = {r["source"]: r["count"] for r in uses.groupBy("source").count().collect()}
    assert times["big"] == 902 and times[""] in (3, 4, 5) and 20 < times["small0"] < 80
    half = {r["source"]: r["count"] for r in uses.where("position < 0.5").groupBy("source").count().collect()}
    assert half["big"] == pytest.approx(451, abs=3) and half["small0"] == pytest.approx(times["small0"] / 2, abs=2)
    assert mixing.mixture(docs.limit(0)).count() == 0


def test_mixture_keeps_to_a_budget(spark):
    docs = spark.createDataFrame([(i, "x" * 40, f"s{i % 4}") for i in range(400)], "doc_id long, text string, source string")
    assert mixing.mixture(docs, budget=1000).count() == pytest.approx(100, abs=4)


def test_mixture_uses_tiny_documents_of_huge_sources(spark):
    docs = spark.createDataFrame([(i, "", "hot", 1 if i else 30_000_000_000) for i in range(21)], "doc_id long, text string, source string, n long")
    assert mixing.mixture(docs, tokens=F.col("n")).select("doc_id").distinct().count() == 21


def test_the_share_reranked_follows_the_data():
    rng = np.random.default_rng(5)
    flat, wide = (rng.normal(size=(3000, n)) for n in (4, 400))
    shares = [neighbours.share_needed(x, x[-256:], 10) for x in (flat, wide)]
    assert shares[0] < 0.1 < 0.4 < shares[1] <= 1


def test_texts_are_left_out_while_the_mixture_is_planned(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "x" * (i % 50), f"s{i % 3}") for i in range(300)] + [(300, None, None)], "doc_id long, text string, source string")
    seen, real = [], mixing.mixture
    monkeypatch.setattr(mixing, "mixture", lambda rows, **more: seen.append(rows.columns) or real(rows, **more))
    placed = [r["doc_id"] for r in corpus_pipeline.mix_sources(spark, docs, "").collect()]
    assert "text" not in seen[0]
    assert placed == [r["doc_id"] for r in real(docs).orderBy("position", "doc_id").collect()]


@pytest.mark.parametrize("size", [64, 768])
def test_neighbours_in_several_blocks_and_query_batches(spark, monkeypatch, size):
    monkeypatch.setattr(neighbours, "BLOCK", 1500)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 20)
    points = np.random.default_rng(size).normal(size=(6000, size)).astype(np.float32)
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    found, wide, hits = {}, points.astype(float), 0
    for r in neighbours.nearest_neighbours(rows).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    for q, got in found.items():
        away = ((wide - wide[q]) ** 2).sum(1)
        away[q] = np.inf
        hits += len(got & set(np.argsort(away)[:10].tolist()))
        assert len(got) == 10
    assert len(found) == 60 and hits >= 0.9 * 600


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3000, 16)).astype(np.float32)
    points[500:540] = points[100]  # ties
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points)]
    odd = [(9900, None, 1), (9800, [0.0] * 16, 1), (9700, [float("nan")] * 16, 1), (9600, [None] * 16, 1), (9500, [1.0], 1)]
    found = {}
    for r in neighbours.nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 3000, 100))
    wide, hits = points.astype(float), 0
    for q, got in found.items():
        away = np.sqrt(((wide - wide[q]) ** 2).sum(1))
        away[q] = np.inf
        best = np.lexsort((np.arange(3000), away))[:10]
        hits += len(set(best.tolist()) & {v for _, v, _ in got})
        assert [r for r, _, _ in sorted(got)] == list(range(1, 11)) and all(s == away[v] for _, v, s in got)
    assert hits >= 0.9 * 10 * len(found)
    assert [v for _, v, _ in sorted(found[100])] == list(range(500, 510))
    few = spark.createDataFrame(rows[:4], "vec_id long, embedding array<float>, rank int")
    assert neighbours.nearest_neighbours(few).count() == 3 and neighbours.nearest_neighbours(few.limit(0)).count() == 0


def test_pages_survive_the_archive(spark):
    big, small = "é" * 600, "tiny"
    html = {1: big, 2: small, 3: big, 4: small, 5: None, 6: big + "!", 7: big, 8: "\r\n\r\n" * 300}
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://h/{i}", h, "x") for i, h in html.items()],
                                  "page_id long, url string, html string, digest string")
    got = {r["page_id"]: r for r in archives.archive_round_trip(pages).collect()}
    for i, text in html.items():
        payload, refers = (text or "").encode(), 7 if i in (1, 3) else None
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (got[i]["record_type"], got[i]["refers_to"]) == ("revisit" if refers else "response", refers)
        assert bytes(got[i]["payload"] or b"") == (b"" if refers else payload)
    assert archives.archive_round_trip(pages.limit(0)).count() == 0


def test_archive_reader_takes_other_writers_files_and_refuses_compressed_ones():
    for method in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", method) as z:
            z.writestr("a/b.txt", "hello")
            z.comment = b"PK trailing comment"
        data = out.getvalue()
        read = lambda at, n, data=data: data[at:at + n]
        if method == zipfile.ZIP_STORED:
            assert read(*archives.archive_members(read, len(data))["a/b.txt"]) == b"hello"
        else:
            with pytest.raises(ValueError, match="compressed"):
                archives.archive_members(read, len(data))


def test_language_on_documents_the_model_has_not_seen(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    langs, model = languages.fit_trigrams(docs.where("doc_id % 2 = 0"), sample_docs=100)
    held_out = docs.where("doc_id % 2 = 1")
    got = languages.identify_languages(languages.document_records(held_out), langs, model).join(held_out.select("doc_id", F.col("lang").alias("truth")), "doc_id")
    assert got.selectExpr("avg(int(lang = truth))").first()[0] > 0.97


def test_languages_without_labels_and_with_many(spark, monkeypatch):
    """Texts made up for the test: three hundred languages of one word each, in a model with room for 32 at full size."""
    monkeypatch.setattr(languages, "MODEL_CELLS", 1 << 21)
    schema = "doc_id long, lang string, text string, source string"
    for rows in ([], [(1, None, "some text", "s"), (2, None, None, None)]):
        docs = spark.createDataFrame(rows, schema)
        langs, model = languages.fit_trigrams(docs)
        got = languages.identify_languages(languages.document_records(docs), langs, model).collect()
        assert langs == [] and sorted(r["doc_id"] for r in got) == [r[0] for r in rows] and all(r["lang"] is None for r in got)
    word = lambda k: hashlib.md5(str(k).encode()).hexdigest()
    docs = spark.createDataFrame([(i, f"l{i % 300}", f"{word(i % 300)} " * 5, None) for i in range(1200)], schema)
    langs, model = languages.fit_trigrams(docs)
    few = docs.where("doc_id < 400")
    got = languages.identify_languages(languages.document_records(few), langs, model).join(few.select("doc_id", F.col("lang").alias("truth")), "doc_id")
    assert len(langs) == 300 and model.shape == (300, 1 << 12) and got.where("lang = truth").count() == 400


def test_host_evidence_follows_bayes_rule(spark, monkeypatch):
    """One text says nothing, so its language is that of its host; small and large hosts are treated alike."""
    model = np.log(np.full((2, 1 << 16), 0.01))
    model[0, languages.trigram_cells(np.frombuffer(b"aaa", np.uint8), 1 << 16)] = np.log(0.9)
    model[1, languages.trigram_cells(np.frombuffer(b"bbb", np.uint8), 1 << 16)] = np.log(0.9)
    rows = [(i, "aaa" if i % 2 else "bbb", "odd" if i % 2 else "even") for i in range(60)] + [(100, "zzz", "odd"), (101, None, "even"), (102, "zzz", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    answers = []
    for spread in (10, 10_000):
        monkeypatch.setattr(languages, "SPREAD", spread)
        got = {r["doc_id"]: r for r in languages.identify_languages(languages.document_records(docs), ["x", "y"], model).collect()}
        answers.append({i: (r["lang"], round(r["probability"], 9)) for i, r in got.items()})
    assert answers[0] == answers[1] and len(answers[0]) == 63
    sure = 0.9 / 0.91
    odd = 30 * sure + 0.5, 30 * (1 - sure) + 0.5  # expected rows per language on host "odd": its own and the silent text's halves
    total = 31.5, 31.5
    prior = [(odd[k] + 5 * (total[k] + 1) / 65) / (31 + 5) for k in (0, 1)]
    assert answers[0][100] == ("x", round(prior[0] / sum(prior), 9)) and answers[0][101][0] == "y"


def test_declared_language_and_host_decide_where_the_text_does_not(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    langs, model = languages.fit_trigrams(docs)
    texts = {x: [r["text"] for r in docs.where(F.col("lang") == x).limit(20).collect()] for x in ("de", "fr")}
    page = lambda x, text: f"<html lang='{x}'><body><p>{text}</p></body></html>"
    rows = [(100 * k + i, f"http://www.{x}site.example.{x}/p", page(x, t)) for k, x in enumerate(texts) for i, t in enumerate(texts[x])]
    rows += [(900, "http://www.desite.example.de/", page("de", "")), (901, "http://www.frsite.example.fr/", page("fr", "")), (902, None, None)]
    got = {r["page_id"]: r for r in languages.identify_languages(
        languages.page_records(spark.createDataFrame(rows, "page_id long, url string, html string")), langs, model).collect()}
    assert len(got) == len(rows) and got[900]["lang"] == "de" and got[901]["lang"] == "fr" and got[902]["lang"] in langs


def test_pipeline_stages_hand_on_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, ids = docs.columns, None
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).checkpoint()
        now = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and now and (ids is None or now <= ids), name
        ids = now
    assert corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).where("n_tokens > 0").count() == docs.count()
