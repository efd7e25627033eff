"""Small corpora made up for the tests: invented words, with odd rows among them."""

import random

import pytest

SYLLABLES = ["ka", "lo", "mir", "ten", "su", "pra", "vel", "din", "oro", "fe"]


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture
def rng():
    return random.Random(4)


@pytest.fixture
def make_prose(rng):
    return lambda n: prose(rng, n)


@pytest.fixture
def documents(spark):
    """A table with ids and texts, and with extra columns whose names operators might use themselves."""

    def make(rows):
        full = [(i, t, "x", 1.5, 7) for i, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, key string, score double, text_id int")

    return make
