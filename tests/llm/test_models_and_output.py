"""Classifiers by held-out accuracy, search and mixing by brute force, token files by a round trip."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from parcelytics.llm import decontamination, language_id, source_mixing, token_output, toxicity, vector_search

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def text(rng, words, letters):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(words))


def test_languages(spark, corpus, odd_texts):
    rng = random.Random(0)
    letters = {"p": "aeioklm", "q": "uytrsdz"}
    rows = [(i, text(rng, 40, letters[lang]), lang) for i, lang in enumerate("pq" * 40)]
    model = language_id.train(spark.createDataFrame([*rows, (None, None, "p"), (1, "x", None)], "doc_id long, text string, lang string"))
    assert model[0] == ["p", "q"]
    unseen = [text(rng, 30, letters[lang]) for lang in "pqpq"]
    found = {r["doc_id"]: r for r in language_id.identify(corpus(*unseen, unseen[0] + " " + unseen[1], None, "", "12 ?!", *odd_texts), model).collect()}
    assert [found[i]["lang_pred"] for i in range(4)] == ["p", "q", "p", "q"]
    assert (found[0]["languages"], found[4]["languages"]) == (["p"], ["p", "q"])
    assert 0.3 < found[4]["score"] < 0.7 < found[0]["score"]
    assert [(found[i]["lang_pred"], found[i]["score"]) for i in (5, 6, 7)] == [("und", 0.0)] * 3
    nothing = language_id.train(corpus())
    assert language_id.identify(corpus("abc"), nothing).first()["lang_pred"] == "und"
    assert language_id.identify(corpus(), model).count() == 0


def test_toxicity(spark, corpus, odd_texts):
    rng = random.Random(1)

    def some(toxic):
        # Made-up words stand for insults.
        return text(rng, 60, "abcdefgh") + (rng.choice([" zuzzag", " wixxor"]) + " " if toxic else " ") + text(rng, 60, "abcdefgh")

    marks = [i % 5 == 0 for i in range(600)]
    documents = corpus(*(some(m) for m in marks))
    labels = spark.createDataFrame([(i, int(m)) for i, m in enumerate(marks) if i % 2 == 0] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(documents, labels)
    fresh = [i % 3 == 0 for i in range(90)]
    found = {r["doc_id"]: r["score"] for r in toxicity.score(corpus(*(some(m) for m in fresh)), model).collect()}
    assert np.mean([(found[i] >= 0.5) == m for i, m in enumerate(fresh)]) > 0.95
    scores = [r["score"] for r in toxicity.score(corpus(*odd_texts), model).collect()]
    assert len(scores) == len(odd_texts) and all(0 <= s <= 1 for s in scores)
    assert toxicity.train(documents, labels.where("toxic = 0")) is None
    assert toxicity.score(corpus("a"), None).first()["score"] == 0


def test_benchmark_items_are_found_copied_and_paraphrased(spark, corpus, odd_texts):
    rng = random.Random(4)
    items = [text(rng, n, "abcdefgh") for n in (15, 40, 64)]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, ""), (None, "??")], "item_id long, text string")
    words = items[1].split()
    paraphrase = " ".join(w if i % 5 else "other" for i, w in enumerate(words))
    texts = [text(rng, 50, "abcdefgh") + f" {items[0].upper()}. " + text(rng, 50, "abcdefgh"), items[2], paraphrase, " ".join(words[:15]) + text(rng, 60, "abcdefgh"), text(rng, 3000, "abcdefgh")]
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(corpus(*texts, *odd_texts), benchmark).collect()}
    assert found == {(0, 0), (1, 2), (2, 1)}
    assert decontamination.leaks(corpus(*texts), benchmark.where("item_id > 7")).count() == 0
    assert decontamination.leaks(corpus(), benchmark).count() == 0


def test_short_items_are_found_in_a_list_of_them(spark, corpus):
    rng = random.Random(6)
    items = [" ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n)) for n in [3] * 10 + [10] * 40 + [15] * 40]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    order = rng.sample(range(len(items)), len(items))
    found = decontamination.leaks(corpus("\n".join(items[i] for i in order)), benchmark).collect()
    assert sorted(r["item_id"] for r in found) == list(range(len(items)))
    assert all(r["coverage"] == 1 for r in found)


def test_vector_search_is_exact(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TREE_ROWS", 900)  # several trees and blocks
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(0)
    centres = rng.integers(-60, 60, (20, 8))
    vectors = np.concatenate([centres[rng.integers(0, 20, 1400)] + rng.integers(-3, 4, (1400, 8)), np.tile(centres[0], (700, 1)), np.zeros((3, 8), int)])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, [1, 2]), (5001, None), (None, [0] * 8)], "id long, vector array<long>")
    found: dict[int, list] = {}
    for r in vector_search.top_products(rows, rows.where("id % 50 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    products = vectors @ vectors.T
    for q in range(0, len(vectors), 50):
        order = [j for j in np.lexsort((np.arange(len(vectors)), -products[q])) if j != q][:10]
        assert found[q] == [(j, products[q, j]) for j in order]
    assert 5000 not in found


def test_quotas_and_flow():
    weights = source_mixing.cycling_weights
    assert source_mixing.quotas({"b": 100, "a": 100, None: 100}, weights, 1.5, 2) == {"a": 200, "b": 250 / 3, None: 500 / 3}
    taken = source_mixing.route({("a",): 100, ("a", "b"): 100, ("b",): 10}, {"a": 150, "b": 60}, 2)
    assert taken == {("a",): 100, ("a", "b"): 100, ("b",): 10}  # nothing is repeated while other words are left
    assert source_mixing.route({("a",): 100}, {"a": 150}, 2) == {("a",): 150}


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, text(rng, rng.randint(0, 60), "abc"), rng.choice(["a", "a", "a", "b", "ç", None])) for i in range(900)]
    documents = spark.createDataFrame([*rows, (None, None, "a"), rows[5]], "doc_id long, text string, source string")
    mixed = source_mixing.mix_by_source(documents)
    found = mixed.groupBy("source").agg(F.sum("size").alias("size"), F.first("source_size").alias("own"), F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
    assert len(found) == 4
    for r in found:
        assert r["size"] == r["own"] and abs(r["taken"] - r["target"]) <= 60
    assert mixed.agg(F.max("copies")).first()[0] <= 2
    assert sorted(mixed.select("doc_id", "copies").collect(), key=str) == sorted(source_mixing.mix_by_source(documents.repartition(7)).select("doc_id", "copies").collect(), key=str)
    assert source_mixing.mix_by_source(documents.limit(0)).count() == 0


def test_token_files_round_trip(spark, corpus, odd_texts, tmp_path):
    from tokenizers import Tokenizer

    texts = [*odd_texts, "it's  x's\n\n y's", "a<|endoftext|>b c", "x² ½   z"]
    token_output.write_tokens(corpus(*texts, (3, "again"), (None, "first")), TOKENIZER, str(tmp_path / "files"))
    found = token_output.read_tokens(spark, str(tmp_path / "files"), with_ids=True).orderBy("start").collect()
    order = sorted([*enumerate(texts), (3, "again"), (-1, "first")], key=lambda p: (p[0], (p[1] or "").encode()))
    start, plain = 0, Tokenizer.from_file(TOKENIZER)
    assert len(found) == len(order)
    for r, (i, t) in zip(found, order, strict=True):
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 0]
        assert (r["doc_id"], r["start"], r["ids"]) == (None if i < 0 else i, start, ids)
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4"))
        start += len(ids)


def test_elias_fano_selects_any_offset():
    rng = np.random.default_rng(0)
    for top in (0, 1, 50, 10**9):
        offsets = np.sort(rng.integers(0, top + 1, 300))
        code = token_output.EliasFano.of(offsets)
        assert code.all().tolist() == offsets.tolist() == [code.select(i) for i in range(300)]


def test_columns_named_like_added_ones_do_no_harm(spark):
    rows = [(i, "a b c" if i % 4 else "a zuzzag c", "s", 1, "x", 9, 9, 9) for i in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, toxic int, target string, copies int, size int, _order int")
    mixed = source_mixing.mix_by_source(documents)
    assert mixed.agg(F.sum("size"), F.max("copies")).first()[:] == (120, 2)
    labels = spark.createDataFrame([(i, int(i % 4 == 0), "x") for i in range(40)], "doc_id long, toxic int, text string")
    assert toxicity.score(documents, toxicity.train(documents, labels)).count() == 40


def test_pipeline_judges_rows_without_or_with_shared_ids(spark, data_root):
    rng = random.Random(9)
    benchmark = spark.read.parquet(str(data_root / "sf0.001" / "benchmark.parquet")).where("text is not null").first()["text"]
    one, two, three = (text(rng, 90, "abcdefgh") for _ in range(3))
    columns = "doc_id long, text string, lang string, source string, n_chars long, size string, copies string"
    rows = [(None, one), (None, one), (5, two), (5, three), (5, two), (6, f"{three} {benchmark}"), (None, benchmark), (7, "12 !?"), (None, None)]
    documents = spark.createDataFrame([(i, t, "en", "web", 1, f"own {i}", None) for i, t in rows], columns)
    for name, stage in corpus_pipeline.STAGES[:3]:
        documents = stage(spark, documents, str(data_root / "sf0.001"))
        assert documents.columns == [c.split()[0] for c in columns.split(", ")], name
        assert stage(spark, documents.limit(0), str(data_root / "sf0.001")).count() == 0
    assert sorted((r["doc_id"] or 0, r["text"], r["size"]) for r in documents.collect()) == sorted([(0, one, "own None"), (5, two, "own 5"), (5, three, "own 5")])
    mixed = corpus_pipeline.STAGES[3][1](spark, documents, "")
    assert mixed.columns == documents.columns and {r["size"] for r in mixed.collect()} <= {"own None", "own 5"}


def test_pipeline_on_odd_documents(spark, data_root, tmp_path):
    docs = spark.read.parquet(str(data_root / "odd" / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(data_root / "odd"))
        assert kept.columns == docs.columns, name
        kept.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.count() > 0, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == docs.count()


def test_frugal_tasks_hold_fewer_ids_before_they_write_them(spark, corpus, tmp_path):
    documents = corpus(*[(1, "a " * 600_000)] * 4)  # rows that share an id go to one task
    for frugal in (False, True):
        token_output.write_tokens(documents, TOKENIZER, str(tmp_path / str(frugal)), frugal=frugal)
    plain, short = (token_output.read_tokens(spark, str(tmp_path / str(frugal))).orderBy("start").collect() for frugal in (False, True))
    assert plain == short
    most = [spark.read.parquet(str(tmp_path / str(frugal))).agg(F.max("n_ids")).first()[0] for frugal in (False, True)]
    assert most[1] < 2_000_000 < most[0]
