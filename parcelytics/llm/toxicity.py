"""Score texts for toxicity, learning from confirmed toxic examples and unlabelled text.

Unlabelled text holds toxic texts too, so treating it as clean would teach the wrong thing.
Non-negative positive-unlabelled learning takes the known share of toxic texts out of the
unlabelled ones' risk, and steps back whenever that estimate turns negative.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelytics.llm.shared import LETTERS_ONLY, id_remainder, read, stored, texts

BUCKETS = 1 << 20


@dataclass(frozen=True)
class Training:
    """Bounds of the training sample, and how the classifiers learn."""

    toxic_texts: int = 4000
    unlabelled_texts: int = 12000
    #: Word parts kept as features: in at least so many toxic texts, and so many times as common there as elsewhere.
    least: int = 3
    ratio: float = 2.5
    most_features: int = 20_000
    classifiers: int = 3
    steps: int = 400
    rate: float = 0.05
    decay: float = 1e-3


def word_parts(text: bytes) -> np.ndarray:
    """Hashed runs of five bytes in a text, which start at or inside a word and do not leave it."""
    b = np.frombuffer(b" " + text.translate(LETTERS_ONLY) + b"    ", np.uint8)
    blank = b == 32
    kept = ~(blank[1:-3] | blank[2:-2] | blank[3:-1] | blank[4:])
    at = np.flatnonzero(kept)
    wide = b.astype(np.uint64)
    runs = wide[at] | wide[at + 1] << np.uint64(8) | wide[at + 2] << np.uint64(16) | wide[at + 3] << np.uint64(24) | wide[at + 4] << np.uint64(32)
    return (runs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)


class Examples:
    """Texts as sets of feature numbers, laid end to end."""

    def __init__(self, sets: list[np.ndarray], features: int):
        self.n, self.features = len(sets), features
        self.of = np.repeat(np.arange(self.n), [len(s) for s in sets])
        self.ids = np.concatenate(sets).astype(np.int64) if sets else np.empty(0, np.int64)

    def logits(self, weights: np.ndarray) -> np.ndarray:
        return weights[-1] + np.bincount(self.of, weights[self.ids], self.n)

    def gradient(self, by_text: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(self.ids, by_text[self.of], self.features), by_text.sum()) / max(1, self.n)


def learn(toxic: Examples, other: Examples, prior: float, how: Training) -> np.ndarray:
    """Weights of one classifier, the last its constant, that minimise the non-negative risk by Adam steps."""
    def sigmoid(x: np.ndarray) -> np.ndarray:
        return 0.5 * (1 + np.tanh(x / 2))

    weights = np.zeros(toxic.features + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, how.steps + 1):
        on_toxic, on_other = toxic.logits(weights), other.logits(weights)
        clean_risk = np.logaddexp(0, on_other).mean() - prior * np.logaddexp(0, on_toxic).mean()
        as_clean = other.gradient(sigmoid(on_other)) - prior * toxic.gradient(sigmoid(on_toxic))
        change = prior * toxic.gradient(-sigmoid(-on_toxic)) + as_clean if clean_risk >= 0 else -as_clean
        change[:-1] += how.decay * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * change, 0.999 * square + 0.001 * change ** 2
        weights -= how.rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


def train(documents: DataFrame, labels: DataFrame, how: Training = Training()) -> tuple[np.ndarray, float] | None:
    """Learn (weight of each word part, constant); None without a toxic example.

    ``labels`` has ``doc_id`` and ``toxic``. The sample is bounded by ``how`` and drawn by a hash
    of the id, so reruns agree. Rows with null ids, texts or labels take no part.
    """
    marked = labels.where("toxic is not null and doc_id is not null")
    n, toxic_n = marked.agg(F.count("*"), F.sum((F.col("toxic") == 1).cast("int"))).first()
    if not toxic_n:
        return None
    prior = min(0.9, toxic_n / n)

    def drawn(ids: DataFrame, most: int, toxic: bool) -> DataFrame:
        return ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumn("toxic", F.lit(toxic))

    with_text = documents.where("text is not null and doc_id is not null").select("doc_id", "text")
    sample = stored(drawn(marked.where("toxic = 1"), how.toxic_texts, True).union(drawn(documents.where("doc_id is not null"), how.unlabelled_texts, False)), "sample")

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(word_parts(text)) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.int64()))], names=["toxic", "parts"])

    rows = stored(texts(with_text.join(F.broadcast(sample), "doc_id"), "toxic").mapInArrow(parts, "toxic boolean, parts array<long>"), "toxicity_sample")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not sizes.get(True) or not sizes.get(False):
        return None
    counted = rows.select("toxic", F.explode("parts").alias("part")).groupBy("part").agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other"))
    lift = (F.col("toxic") / sizes[True]) / ((F.col("other") + 1) / (sizes[False] + 1))
    chosen = counted.where((F.col("toxic") >= how.least) & (lift >= how.ratio)).orderBy(F.desc(F.col("toxic") * F.log(lift)), "part").limit(how.most_features)
    features = np.sort(chosen.select("part").toArrow()["part"].to_numpy())
    place = {part: i for i, part in enumerate(features.tolist())}
    known = F.broadcast(documents.sparkSession.createDataFrame(pa.table({"part": features})))
    slim = rows.withColumn("row", F.monotonically_increasing_id()).select("row", "toxic", F.explode("parts").alias("part")).join(known, "part")
    table = slim.groupBy("row", "toxic").agg(F.collect_list("part").alias("parts")).orderBy("row").toArrow()
    sets: dict[bool, list[np.ndarray]] = {True: [], False: []}
    for toxic, found in zip(table["toxic"].to_pylist(), table["parts"].to_pylist(), strict=True):
        sets[toxic].append(np.array([place[p] for p in found]))
    for toxic, own in sets.items():  # texts without a feature count as well
        own += [np.empty(0, np.int64)] * (sizes[toxic] - len(own))
    order = np.random.default_rng(0).permutation(len(sets[False]))
    learnt = np.mean([learn(Examples(sets[True], len(features)), Examples([sets[False][i] for i in order[k::how.classifiers]], len(features)), prior, how)
                      for k in range(how.classifiers)], axis=0)
    weights = np.zeros(BUCKETS, np.float32)
    weights[features] = learnt[:-1]
    return weights, float(learnt[-1])


def score(documents: DataFrame, model: tuple[np.ndarray, float] | None) -> DataFrame:
    """(doc_id, score): how likely each text is toxic, from 0 to 1.

    Null and empty texts get the score of a text without any telling word; without a model all
    scores are 0. Repeated rows each get a row; other columns are ignored.
    """
    docs = texts(documents, F.col("doc_id").cast("long").alias("doc_id"))
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, constant = shared.value
        for batch in batches:
            sums = []
            for text in batch.column("text").to_pylist():
                parts = word_parts(text or b"")
                sums.append(weights[np.unique(parts[weights[parts] != 0])].sum(dtype=float))
            scores = 0.5 * (1 + np.tanh((np.array(sums) + constant) / 2))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return docs.mapInArrow(rate, "doc_id long, score double")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, by id, takes no part in training."""
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    seen = id_remainder("doc_id", 5) != 0
    return score(documents, train(documents.where(seen), labels.where(seen))).select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
