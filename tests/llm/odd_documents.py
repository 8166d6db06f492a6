"""Small made-up documents that hold the odd cases every operator must settle."""

import os
import random

import pytest

DATA = os.environ["TEST_DATA_DIR"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words long, size long, key string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ba", "ko", "ri", "Tu", "ñe", "lo"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def rows() -> list[tuple]:
    base, other = prose(1, 120), prose(2, 90)
    near = base.split()
    near[60] = "changed"
    texts = [
        base, base, base.replace(" ", "\n", 3), " ".join(near), other, other + " tail", None, "", " \t\n", "one", "ONE", "12 34 !",
        prose(3, 400) + " " + base, "x" * 70_000, prose(4, 9000), base[:300], "same words " * 40, "same words " * 40,
    ]
    out = [(k * 3, t, "aa" if k % 2 else None, [None, "s1", "s2"][k % 3], 1, 2, 3, "k") for k, t in enumerate(texts)]
    return [*out, out[4], (None, base, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark):
    """With columns whose names operators use themselves, a repeated row and a null id."""
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def unique_docs(spark):
    return spark.createDataFrame([r for r in dict.fromkeys(rows()) if r[0] is not None], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def empty(docs):
    return docs.limit(0)
