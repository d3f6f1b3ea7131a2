"""Find documents that contain benchmark items, copied or paraphrased.

Benchmark passages and windows of every document are compared in a latent space: the leading
singular vectors of the benchmark's TF-IDF matrix, found by randomised projection. Windows whose
direction is close to an item's are candidates; each item is compared with windows of about its own
length, so that items copied one after another do not blur each other. A candidate counts only if a long common
subsequence of words confirms it, and a loose one only if it also holds the item's answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelytics.llm.shared import LETTERS_ONLY, read, texts

BUCKETS = 1 << 15
#: Every item is also compared with windows of so many words, which start half a window apart.
WINDOW = 32
#: Words of a long text that are searched at a time.
SLICE = 1 << 15


@dataclass(frozen=True)
class Limits:
    """When a window is a candidate, and when a candidate is a leak."""

    rank: int = 64
    cosine: float = 0.7
    #: Share of an item's words that must follow in order: a copy, or a paraphrase that keeps the answer.
    copied: float = 0.75
    paraphrased: float = 0.6
    answer: float = 0.75
    answer_words: int = 8


def word_hashes(text: bytes) -> np.ndarray:
    words = text.translate(LETTERS_ONLY).split()
    return np.fromiter(map(crc32, words), np.uint32, len(words))


def window_sums(buckets: np.ndarray, rows: np.ndarray, used: np.ndarray, step: int, n_steps: int) -> np.ndarray:
    """Sum of the rows of each window of ``n_steps`` steps, the last ones cut off by the end of the text."""
    steps = np.zeros((-(-len(buckets) // step), rows.shape[1]), np.float32)
    known = np.flatnonzero(used[buckets])  # other words have no direction
    if len(known):
        at = known // step
        first = np.flatnonzero(np.diff(at, prepend=-1))
        steps[at[first]] = np.add.reduceat(rows[buckets[known]], first, axis=0)
    n_steps = min(n_steps, len(steps))
    n = len(steps) - n_steps + 1
    return sum((steps[i:i + n] for i in range(1, n_steps)), steps[:n])


def scans(lengths: list[int]) -> list[tuple[int, int, list[int]]]:
    """(step, steps in a window, items): every item with windows of its own length, to the nearest power of two, and with the common ones."""
    sizes: dict[int, list[int]] = {}
    for k, n in enumerate(lengths):
        sizes.setdefault(1 << round(np.log2(n)), []).append(k)
    own = [(max(1, size // 4), min(4, size), items) for size, items in sorted(sizes.items())]
    return [*own, (WINDOW // 2, 2, list(range(len(lengths))))]


def bucket_counts(documents: DataFrame, used: np.ndarray) -> np.ndarray:
    """How often the corpus uses each of the ``used`` word buckets; one row each reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                np.add.at(totals, word_hashes(text or b"") % BUCKETS, 1)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    table = texts(documents).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS)
    counts[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return counts


def latent_space(benchmark: DataFrame, weights: np.ndarray, rank: int, passes: int = 3) -> np.ndarray:
    """Right singular vectors [bucket, rank] of the benchmark's weighted passages, by randomised subspace iteration.

    Each pass multiplies the passages, where they lie, with a thin matrix and adds up the results.
    """
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((BUCKETS, rank)) * (weights[:, None] > 0))[0]
    spark = benchmark.sparkSession
    for _ in range(passes):
        thin = spark.sparkContext.broadcast(basis.astype(np.float32))

        def multiply(batches: Iterator[pa.RecordBatch], thin=thin) -> Iterator[pa.RecordBatch]:
            total: dict[int, np.ndarray] = {}
            for batch in batches:
                for text in batch.column("text").to_pylist():
                    buckets, counts = np.unique(word_hashes(text or b"") % BUCKETS, return_counts=True)
                    row = counts * weights[buckets]
                    projected = (row / (np.linalg.norm(row) or 1)) @ thin.value[buckets]
                    for b, v in zip(buckets.tolist(), row, strict=True):
                        total[b] = total.get(b, 0) + v * projected
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array([v.tolist() for v in total.values()], pa.list_(pa.float64()))],
                                             names=["bucket", "value"])

        parts = texts(benchmark).mapInArrow(multiply, "bucket long, value array<double>")
        summed = parts.select("bucket", F.posexplode("value")).groupBy("bucket", "pos").agg(F.sum("col").alias("v")).toArrow()
        product = np.zeros((BUCKETS, rank))
        product[summed["bucket"].to_numpy(), summed["pos"].to_numpy()] = summed["v"].to_numpy()
        basis = np.linalg.qr(product)[0] * (np.abs(product).sum(1, keepdims=True) > 0)
    return basis


def common_subsequence(places: dict[int, int], words: list[int]) -> int:
    """Bits set where the longest common subsequence of an item and ``words`` grows; ``places`` has each item word's positions as bits."""
    rows = 0
    for word in words:
        if hits := places.get(word):
            joined = hits | rows
            rows = joined & (joined ^ (joined - (rows << 1 | 1)))
    return rows


def leaks(documents: DataFrame, benchmark: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """(doc_id, item_id, coverage): every document and benchmark item found in it, and the share of its words found in order.

    Null and empty texts, on either side, match nothing. An item without a word is skipped. Equal
    items and repeated documents each get their rows. Only letters count as words, in any case for
    A-Z. The benchmark is a fixed set of questions and is sent to every executor.
    """
    spark = documents.sparkSession
    items = [(i, w) for i, t in benchmark.select("item_id", F.col("text").cast("binary")).collect() if t and len(w := word_hashes(bytes(t)))]
    if not items:
        return documents.sparkSession.createDataFrame([], "doc_id long, item_id long, coverage double")
    used = np.unique(np.concatenate([w for _, w in items]) % BUCKETS).astype(np.int64)
    counts = bucket_counts(documents, used)
    weights = np.zeros(BUCKETS, np.float32)
    # Squared, so that the many frequent words of any text do not outweigh the telling ones.
    weights[used] = (np.log((counts.sum() + 1) / (counts[used] + 1)) + 0.01) ** 2
    basis = latent_space(benchmark, weights, limits.rank)
    rows = (weights[:, None] * basis).astype(np.float32)
    directions = np.stack([rows[w % BUCKETS].sum(0) for _, w in items])
    directions /= np.linalg.norm(directions, axis=1, keepdims=True) + 1e-9
    answers = [min(limits.answer_words, len(w)) for _, w in items]
    places: list[dict[int, int]] = []
    for _, w in items:
        at: dict[int, int] = {}
        for i, word in enumerate(w.tolist()):
            at[word] = at.get(word, 0) | 1 << i
        places.append(at)
    searched = [(step, n_steps, np.array(chosen), directions[chosen].T.copy()) for step, n_steps, chosen in scans([len(w) for _, w in items])]
    shared = spark.sparkContext.broadcast((weights > 0, rows, searched, [(i, len(w)) for i, w in items], places, answers))

    def close(buckets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(first word, end, item) of the windows whose direction is close to an item's."""
        used, rows, searched = shared.value[:3]
        for step, n_steps, chosen, directions in searched:
            size = step * n_steps
            for start in range(0, len(buckets), max(SLICE, size)):
                windows = window_sums(buckets[start:start + max(SLICE, size) + size], rows, used, step, n_steps)
                windows /= np.linalg.norm(windows, axis=1, keepdims=True) + 1e-9
                for window, k in np.argwhere(windows @ directions >= limits.cosine).tolist():
                    yield start + window * step, start + window * step + size, int(chosen[k])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, places, answers = shared.value[3:]
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = word_hashes(text or b"")
                if not len(words):
                    continue
                best: dict[int, float] = {}
                for start, end, k in close(words % BUCKETS):
                    item_id, n = items[k]
                    if best.get(k, 0) == 1:
                        continue
                    # An item that meets the window lies within its own length of it.
                    near = words[max(0, start - n):end + n].tolist()
                    if sum(word in places[k] for word in near) < limits.paraphrased * n:
                        continue
                    grown = common_subsequence(places[k], near)
                    found, answer = grown.bit_count() / n, (grown >> n - answers[k]).bit_count() / answers[k]
                    if found >= limits.copied or found >= limits.paraphrased and answer >= limits.answer:
                        best[k] = max(best.get(k, 0), found)
                out += [(doc_id, items[k][0], found) for k, found in best.items()]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                                                 names=["doc_id", "item_id", "coverage"])

    return texts(documents, F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(search, "doc_id long, item_id long, coverage double")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds an item of ``benchmark``, with the item and the share of it found."""
    return leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
