"""Find the language of each text, allowing for texts that mix several.

Every language is a distribution over letter triples. Expectation-maximisation estimates the
share of each language in a text, and a further language joins the text's set only if it raises
the likelihood by more than a penalty, so that a few borrowed words do not count as a language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelytics.llm.shared import LETTERS_ONLY, id_remainder, read, texts

BUCKETS = 1 << 16
ROUNDS = 12
#: Log-likelihood that each further language must add, times the log of the number of triples.
PENALTY = 3.0
UNKNOWN = "und"


def letter_triples(text: bytes) -> np.ndarray:
    """Hashed triples of neighbouring bytes around each letter, word ends included."""
    b = np.frombuffer(b" " + text.translate(LETTERS_ONLY) + b" ", np.uint8).astype(np.uint32)
    triples = (b[:-2] | b[1:-1] << 8 | b[2:] << 16)[b[1:-1] != 32]
    return (triples * np.uint32(2654435761)) >> np.uint32(16)


def has_letter(text: bytes) -> bool:
    return bool(re.search(rb"[A-Za-z]", text) or re.search(r"[^\W\d_]", text.decode("utf-8", "replace")))


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Learn (languages, likelihoods[triple, language]) from all rows with ``text`` and ``lang``.

    What reaches the driver is one count for each language and triple, whatever the corpus size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                counts = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                np.add.at(counts, letter_triples(text), 1)
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])],
                                             names=["lang", "triple", "n"])

    rows = texts(labelled.where("text is not null and lang is not null"), "lang").mapInArrow(count, "lang string, triple long, n long")
    table = rows.groupBy("lang", "triple").agg(F.sum("n").alias("n")).toArrow()
    names = np.array(table["lang"].to_pylist(), dtype=object)
    languages = sorted(set(names))
    counts = np.full((BUCKETS, len(languages)), 0.5)
    for k, lang in enumerate(languages):
        mine = names == lang
        counts[table["triple"].to_numpy()[mine], k] += table["n"].to_numpy()[mine]
    return languages, counts / counts.sum(0)


def shares(likelihood: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Share of each language in a text, and the log-likelihood of the text under that mixture."""
    mix = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(ROUNDS):
        mix *= (counts / (likelihood @ mix)) @ likelihood
        mix /= mix.sum()
    return mix, float(counts @ np.log(likelihood @ mix))


def languages_of(text: bytes, model: np.ndarray) -> dict[int, float]:
    """The languages of a text, by their place in the model, with their shares."""
    triples, counts = np.unique(letter_triples(text), return_counts=True)
    if not len(triples):
        return {0: 1 / model.shape[1]}
    likelihood = model[triples]
    alone = counts @ np.log(likelihood)
    found, best = {int(np.argmax(alone)): 1.0}, float(alone.max())
    mix, top = shares(likelihood, counts)
    step = PENALTY * np.log(counts.sum() + 1)
    ranked = np.argsort(-mix, kind="stable")
    for k in range(2, len(mix) + 1):
        if top - step * (k - 1) <= best:  # not even all languages together are worth it
            break
        some, value = shares(likelihood[:, ranked[:k]], counts)
        if value - step * (k - 1) <= best:
            break
        found, best = dict(zip(ranked[:k].tolist(), some.tolist(), strict=True)), value - step * (k - 1)
    return found


def identify(documents: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Return doc_id, lang_pred, score (the language's share of the text) and the set of languages.

    A text that is null or has no letter is ``und`` with score 0, and so is any text if the model
    knows no language. Repeated rows each get a row; other columns are ignored.
    """
    languages, likelihoods = model
    shared = documents.sparkSession.sparkContext.broadcast(likelihoods)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column("text").to_pylist():
                if not languages or not text or not has_letter(text):
                    out.append((UNKNOWN, 0.0, []))
                    continue
                found = languages_of(text, shared.value)
                top = max(found, key=lambda k: (found[k], -k))
                out.append((languages[top], min(1.0, found[top]), sorted(languages[k] for k in found)))
            names, scores, sets = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(sets, pa.list_(pa.string()))], names=["doc_id", "lang_pred", "score", "languages"])

    return texts(documents, F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, languages array<string>")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of the documents, by id, takes no part in training."""
    documents = read(spark, folder, "documents")
    model = train(documents.where(id_remainder("doc_id", 3) != 1))
    return identify(documents, model).select("doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "languages")
