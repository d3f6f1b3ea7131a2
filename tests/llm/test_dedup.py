"""Deduplication operators against brute force over small texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from parcelytics.llm import line_dedup, repeat_removal, simhash, suffix_sorting
from parcelytics.llm.shared import connected_components


def plain_fingerprint(text, shingle=4):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if runs else 0


def test_simhash_groups(spark, corpus, odd_texts):
    texts = odd_texts[:4] + odd_texts[5:]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(corpus(*texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [int(found[i]["fingerprint"], 16) for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert simhash.near_duplicates(corpus()).count() == 0
    assert [r["component_id"] for r in simhash.near_duplicates(corpus((None, "a b"), (None, "a b"), (7, "a b"))).collect()] == [7, 7, 7]


def test_fingerprint_links_miss_no_connection():
    """Clusters and lone values: the links found connect exactly what lies within four bits."""
    rng = np.random.default_rng(1)
    centre = rng.integers(0, 1 << 63, dtype=np.uint64)
    near_centre = [centre ^ np.uint64(np.bitwise_or.reduce(1 << rng.integers(0, 40, 3))) for _ in range(60)]
    group = np.unique(np.array([*near_centre, *rng.integers(0, 1 << 63, 20, dtype=np.uint64)], np.uint64))
    masks = simhash.segment_masks(4)
    x, y = (v.ravel() for v in np.meshgrid(group, group))
    assert (simhash.linked(x, y, masks, 4) == (np.bitwise_count(x ^ y) <= 4)).all()

    def parts(pairs):
        of = {int(v): int(v) for v in group}
        for a, b in pairs:
            old, new = of[int(a)], of[int(b)]
            of = {k: new if v == old else v for k, v in of.items()}
        return len(set(of.values()))

    near = np.bitwise_count(x ^ y) <= 4
    tree = [(a, b) for at, to in simhash.spanning_links(group, masks, 4) for a, b in zip(at, to, strict=True)]
    assert parts(tree) == parts(zip(x[near], y[near], strict=True))
    assert len(tree) < len(group)


def test_components(spark):
    edges = [(i, i + 1) for i in range(20, 40)] + [(i, 5) for i in range(50, 90)] + [(3, 3)]
    found = {tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found >= {(i, 20) for i in range(21, 41)} | {(i, 5) for i in range(50, 90)}


def test_shared_lines_go_from_every_document(spark, corpus, odd_texts):
    texts = odd_texts + [f"own {i}\n  MENU \n\nmenu\nrare" for i in range(4)] + ["Menu\t", "menu\nrare"]
    documents = corpus(*texts)
    documents = documents.union(documents.where("doc_id = 13"))  # a repeated row counts once

    def key(line):
        return line.strip().lower()

    lines = [(t or "").encode().split(b"\n") for t in texts]
    count = Counter(k for own in lines for k in {key(line) for line in own})
    found = line_dedup.drop_shared_lines(documents, at_least=6).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        own = lines[r["doc_id"]]
        kept = [line for line in own if not key(line) or count[key(line)] < 6]
        assert (r["n_lines"], r["n_dropped"], r["text"].encode()) == (len(own), len(own) - len(kept), b"\n".join(kept))
    assert any(r["n_dropped"] == 2 for r in found)
    assert line_dedup.drop_shared_lines(corpus()).count() == 0


def test_texts_are_merged_with_their_dropped_lines_at_every_size(corpus, capsys):
    line_dedup.drop_shared_lines(corpus("a\nb", "a"), at_least=2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(0).integers(0, 1 << 63, 5000, dtype=np.uint64))
    perfect = line_dedup.PerfectHash.of(keys)
    assert sorted(perfect.places(keys)) == list(range(len(keys)))
    assert line_dedup.PerfectHash.of(keys[:0]).places(keys[:2]).tolist() == [-1, -1]


@pytest.mark.parametrize("held", [0, 7, 10**6])
def test_suffixes_sorted_by_induction(held):
    """Also with queues so small that all of them move to disk."""
    rng = random.Random(held)
    for _ in range(150):
        text = bytes(rng.choice(b"aab\x00z"[:rng.randint(1, 5)]) for _ in range(rng.randint(1, 50))) + suffix_sorting.BETWEEN
        depth = rng.choice([2, 5, 50])
        at, common = (np.concatenate(c).tolist() for c in zip(*suffix_sorting.sorted_suffixes(np.frombuffer(text, np.uint8), depth, held), strict=True))
        heads = [text[i:i + depth] for i in at]
        assert sorted(at) == list(range(len(text)))
        assert heads == sorted(heads, reverse=True)
        shared = [next((k for k, (a, b) in enumerate(zip(x, y, strict=False)) if a != b), min(len(x), len(y))) for x, y in zip(heads, heads[1:], strict=False)]
        assert common == [0, *shared]


def test_repeats_are_removed_to_the_byte(spark, corpus, odd_texts):
    rng = random.Random(5)
    passage = "".join(rng.choice("ab é日") for _ in range(90))
    texts = [t if t is None else t[:4000] for t in odd_texts] + [passage, "x" + passage[:49], "y" + passage[20:] + passage[:60], passage * 2]
    seen, expected = set(), []
    for t in texts:
        data = (t or "").encode()
        windows = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = [any(w in seen for w in windows[max(0, i - 49):i + 1]) for i in range(len(data))]
        seen |= set(windows)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        expected.append((len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    found = {r["doc_id"]: tuple(r)[1:] for r in repeat_removal.remove_repeats(corpus(*texts)).collect()}
    assert [found[i] for i in range(len(texts))] == expected
    assert sum(e[1] for e in expected) > 300
    assert repeat_removal.remove_repeats(corpus()).count() == 0
    assert [r["n_removed"] for r in repeat_removal.remove_repeats(corpus((None, passage), (None, passage))).collect()] == [0, 0]


def test_texts_are_sent_once_to_remove_repeats(spark, corpus):
    rng = random.Random(6)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(300))
    found = repeat_removal.remove_repeats(corpus(passage, "x" + passage, passage[:150] + "y" + passage[150:]))
    assert [r["n_removed"] for r in sorted(found.collect())] == [0, 300, 300]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan
