"""Hard negatives, whitening and packing against brute force and exact round trips."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from parcelytics.llm import encoders, hard_negatives, packing, spectrum, whitening

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ROW = "id long, label int, vector array<long>, size int, rank int, place string, n int, tile string"
EXTRA = (1, 2, "x", 3, "y")


def rows_of(spark, rows):
    """Vectors with extra columns that carry names the operators use themselves."""
    return spark.createDataFrame([(*r, *EXTRA) for r in rows], ROW)


@pytest.mark.parametrize(("width", "top"), [(3, 1 << 20), (64, 300), (5000, 1000)])
def test_scores_from_remainders_are_exact(width, top):
    rng = np.random.default_rng(0)
    a, b = (rng.integers(-top, top + 1, (n, width)) for n in (20, 30))
    a[0], b[0], b[1] = top, top, -top
    primes = hard_negatives.moduli(width, width * top * top)
    assert (hard_negatives.scores(hard_negatives.residues(a, primes), hard_negatives.residues(b, primes), primes) == a @ b.T).all()
    with pytest.raises(ValueError, match="too large"):
        hard_negatives.moduli(WIDE := hard_negatives.WIDTH, WIDE * 10 ** 60)


def expected_negatives(rows, anchors, k):
    out = []
    for own, label, vector in anchors:
        scored = sorted(((-int(np.dot(vector, v)), i, other) for i, other, v in rows if len(v) == len(vector)))
        positives = [(-s, i) for s, i, other in scored if other == label and i != own][:k]
        for score, positive in positives:
            fits = [(-s, i) for s, i, other in scored if other != label and 80 * score <= -100 * s <= 100 * score][:k]
            out += [(own, positive, rank, i, score, s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(out)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    for name, size in (("TILE", 600), ("LARGE_TILE", 600), ("SCORES", 500)):  # several tiles, blocks and steps
        monkeypatch.setattr(hard_negatives, name, size)
    rng = np.random.default_rng(1)
    centres = rng.integers(-40, 41, (9, 4))
    labels = np.where(rng.random(500) < 0.4, 0, rng.integers(0, 6, 500))  # one label holds over a third
    rows = [(i, int(label), (centres[i % 9] + rng.integers(-4, 5, 4)).tolist()) for i, label in enumerate(labels)]
    rows += [(600 + i, i % 3, centres[0].tolist()) for i in range(80)]  # ties
    rows += [(900, 77, [1, 2, 3, 4]), (901, 1, [5, 6]), (902, 2, [5, 6]), (903, 1, [5, 7]), (904, 1, [0, 0, 0, 0])]
    odd = [(None, 1, [1, 2, 3, 4]), (905, None, [9, 9, 9, 9]), (906, 1, None), (907, 1, [1, None, 3, 4]), (908, 1, [])]
    asked = [r for r in rows if r[0] % 3 == 0]
    found = hard_negatives.hard_negatives(rows_of(spark, rows + odd), rows_of(spark, [*asked, asked[0], *odd]), 3, 3)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == expected_negatives(rows, asked, 3)
    assert hard_negatives.hard_negatives(rows_of(spark, []), rows_of(spark, [])).count() == 0
    assert hard_negatives.hard_negatives(rows_of(spark, rows), rows_of(spark, [])).count() == 0


def test_embeddings_are_rounded_down_and_odd_ones_left_out(spark):
    table = spark.createDataFrame([(1, [0.5, -0.001]), (2, None), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, [float("-inf"), 0.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in hard_negatives.fixed_point(table, 64).collect()] == [(1, [32, -1])]


@pytest.mark.parametrize("values", [[9, 4, 1], [5, 5, 5 + 1e-13, 5 + 1e-9, 2, 0, 0, -3], [1e8, 1, 1, 1e-3], [0, 0], [-1, -2]])
def test_eigenpairs_of_near_and_equal_values(values):
    turn = np.linalg.qr(np.random.default_rng(0).standard_normal((len(values),) * 2))[0]
    matrix = turn * np.array(values, float) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = spectrum.largest_eigenpairs(matrix, 6)
    positive = sorted((v for v in values if v > 0), reverse=True)
    assert np.allclose(found, positive, rtol=1e-12, atol=1e-13 * max(map(abs, values)))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * max(map(abs, values), default=1))
    assert spectrum.count_above(matrix, 1.5) == sum(v > 1.5 for v in values)


def test_pivots_of_two_rows_count_one_eigenvalue_of_each_sign():
    matrix = np.kron(np.eye(3), [[0, 1], [1, 0]])
    assert spectrum.count_above(matrix, 0) == 3
    assert spectrum.largest_eigenpairs(matrix, 6)[0].tolist() == pytest.approx([1, 1, 1])


def test_whitening_counts_copies_once(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-30, 31, (300, 5)) * [1, 2, 3, 4, 0] + 1_000_000  # one direction without variance
    rows = [(i, 0, v.tolist()) for i, v in enumerate(vectors)]
    copies = [(1000 + i, 0, vectors[0].tolist()) for i in range(200)]
    odd = [(None, 0, vectors[1].tolist()), (2000, 0, None), (2001, 0, [1, None, 1, 1, 1]), (2002, 0, [1, 2]), (2003, 0, [])]
    found = whitening.whitened(rows_of(spark, rows + copies + odd), 16).toPandas()
    assert len(found) == (300 + 200 + 1) * 4
    distinct = np.unique(vectors, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    by_row = found[found.id < 300].sort_values(["id", "component"])
    own = by_row.whitened.to_numpy().reshape(300, 4)
    plain = (vectors - sums / n) @ axes[:, :0:-1] / np.sqrt(values[:0:-1])
    assert np.allclose(own * np.sign((own * plain).sum(0)), plain, atol=1e-9)
    assert (by_row.deviation.to_numpy()[::4] == ((n * vectors - sums) ** 2).sum(1)).all()
    assert set(found.n) == {n} and found.identity_error.max() < 1e-12
    assert np.allclose(by_row.explained[:4], values[:0:-1] / values.sum())
    assert whitening.whitened(rows_of(spark, copies)).count() == 0  # no variance
    assert whitening.whitened(rows_of(spark, [])).count() == 0


def test_best_fill_is_the_closest_to_the_room():
    rng = random.Random(0)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 4) for _ in range(4)}
        room = rng.randint(0, 60)
        sums = {0}
        for length, n in counts.items():
            sums = {s + length * i for s in sums for i in range(n + 1)}
        chosen = packing.best_fill(counts, room)
        assert all(n <= counts[length] for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= room)


@pytest.mark.parametrize("counts", [{}, {1: 5}, {60: 1000}, {i: i % 7 for i in range(1, 64)}, {33: 50, 40: 20, 5: 3}, {63: 1, 2: 1}])
def test_plan_places_every_token_once_without_padding(counts):
    plan = packing.Plan.of(counts, 64, 10)
    sequences = defaultdict(list)
    for length, n in counts.items():
        for number in range(n):
            pieces = [*plan.place(length, number)]
            assert sum(p[0] for p in pieces) == length
            for size, sequence, offset in pieces:
                sequences[sequence].append((offset, size))
    lengths = Counter()
    for pieces in sequences.values():
        end = 0
        for offset, size in sorted(pieces):
            assert offset == end
            end += size
        lengths[end] += 1
    assert sorted(sequences) == [*range(10, 10 + len(sequences))]
    assert all(length == 64 or length & length - 1 == 0 and n == 1 for length, n in lengths.items())


def test_packed_pieces_hold_the_tokenizers_ids(spark, corpus, odd_texts, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "IDS_PER_RUN", 3000)  # several runs in a task
    texts = [*odd_texts, "It's ΟΔΟΣ, été x\x1cy <|endoftext|>z ½ 3rd İx", " \x1c ", *["the same length"] * 40]
    documents = corpus(*texts, (3, "again"), (None, "no id"))
    found = packing.pack(documents, TOKENIZER, capacity=256).toPandas()
    plain, expected = Tokenizer.from_file(TOKENIZER), Counter()
    for i, text in [*enumerate(texts), (3, "again"), (-1, "no id")]:
        expected[i] += len(plain.encode(text or "", add_special_tokens=False).ids) + 1
    assert found.fillna(-1).groupby("doc_id").length.sum().astype(int).to_dict() == expected
    for r in found[(found.doc_id != 3) & found.doc_id.notna()].itertuples():
        ids = np.array([*plain.encode(texts[int(r.doc_id)] or "", add_special_tokens=False).ids, 1], "<u4")
        assert (r.doc_tokens, r.ids_crc32) == (len(ids), zlib.crc32(ids[r.start:r.start + r.length]))
    ordered = found.sort_values(["sequence_id", "offset"])
    assert (ordered.offset == ordered.groupby("sequence_id").length.cumsum() - ordered.length).all()
    lengths = ordered.groupby("sequence_id").length.sum()
    assert all(n == 256 or n & n - 1 == 0 for n in lengths)
    assert packing.pack(corpus(), TOKENIZER).count() == 0


@pytest.mark.parametrize(("kind", "file"), [(encoders.WordEncoder, "word_bpe_49k.json"), (encoders.ByteLevelEncoder, "byte_bpe_50k.json")])
def test_forgotten_words_are_learned_again(monkeypatch, kind, file):
    monkeypatch.setattr(encoders, "MEMORY", 3)
    encoder = kind(os.path.join(os.environ["TOKENIZER_DIR"], file), 2)
    for text in ["a b c d e", "a b, f's", "", " ", "c Don't 12", "End.\n\nNext  x \n y\tz", "a b c d e"] * 2:
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_lines_leave_no_words_that_a_line_end_joins():
    encoder = encoders.ByteLevelEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)
    for text in ["one two\nthree, four\nfive", "\n\na \nb\n c", "a\t\nb \tc\t d\n", " a\n\n", "a\n\n\nb", "a\x00b c\n", "x \ny  z "]:
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert {"one", " two", "\n", " four", "five"} <= encoder.recent.keys()
    assert "two\nthree," not in {word.strip() for word in encoder.recent}


@pytest.mark.parametrize(("kind", "file"), [(encoders.WordEncoder, "word_bpe_49k.json"), (encoders.ByteLevelEncoder, "byte_bpe_50k.json")])
def test_only_whole_words_pass_the_slow_steps_of_a_tokenizer(monkeypatch, kind, file):
    encoder = kind(os.path.join(os.environ["TOKENIZER_DIR"], file), 2)
    texts = ["plain words, and plain (others)", "caf\u00e9 \u00df\u00fc\u00df \u65e5\u672c\u8a9e \U0001f600!", "soft\u00adhyphen \u00a0wide\u2003space", "bell\x07 \x7f\x85 tab\tend\r\n"]
    expected = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    slow: list[str] = []
    monkeypatch.setattr(encoder, "_whole", slow.append)
    assert [np.frombuffer(encoder.encode(text), "<u2").tolist() for text in texts] == expected
    assert not slow
