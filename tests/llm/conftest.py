"""Small corpora that the tests build, odd rows included."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, size long, component_id string, score string"


def sentence(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture
def corpus(spark):
    """Build documents from texts, or (doc_id, text) pairs; extra columns have names that operators use themselves."""

    def build(*texts):
        pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, None, None, 5, "x", "y") for i, t in pairs], COLUMNS)

    return build


@pytest.fixture
def odd_texts():
    """Null, empty, blank, very long, repeated and near-equal texts, with characters of every width."""
    rng = random.Random(3)
    long = sentence(rng, 20_000)
    near = sentence(rng, 120)
    return [None, "", "  \n\t ", "a", long, near, near + " end", near, "Ünï çödé 日本語 🙂 " * 30, "x " * 400, "\x00\x1c  two   spaces\n\n\nlines ", long[:3000]]
