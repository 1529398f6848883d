"""Small documents made up for the tests, odd ones among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, size string, part int, place string, spans string"
WORDS = {"en": "the and river stone with house which under water green light over", "de": "der und fluss stein mit haus welche unter wasser grün licht über"}


def sentence(seed: int, lang: str = "en", length: int = 60) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choice(WORDS[lang].split()) for _ in range(chosen.choice([1, 1, 2]))) for _ in range(length))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """(doc_id, text, lang, source): copies, near copies, null, blank and very long texts, repeated rows."""
    plain = [(i, sentence(i, lang := ["en", "de"][i % 2], 40 + i), lang, f"s{i % 3}") for i in range(40)]
    base = sentence(500, length=200)
    near = [(100 + i, base.replace(base.split()[20 * i], f"changed{i}", 1), "en", "s0") for i in range(6)]
    odd = [(200, None, "en", None), (201, "", None, "s1"), (202, " \t\n ", "de", ""), (203, "word", None, None), (204, "WORD", "en", "s1"), (205, "123 456!", "en", "s2")]
    long = [(300, sentence(7, length=60_000), "en", "s0"), (301, "x" * 600_000, "en", "s1"), (302, "ünï " * 1000, "de", "s1")]
    copies = [(400 + i, base, "en", "s0") for i in range(5)]
    return [*plain, *near, *odd, *long, *copies, plain[3], plain[3]]


@pytest.fixture(scope="session")
def documents(spark, rows):
    """The rows with other columns, whose names some operator uses too."""
    return spark.createDataFrame([(*row, "big", 1, None, "x") for row in rows], SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
