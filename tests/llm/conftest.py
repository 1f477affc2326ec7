import random

import pytest

COLUMNS = "doc_id long, text string, source string, size string, kept int, n_words string, words double"


def prose(seed: int, n: int) -> str:
    """Made-up words; texts of different seeds share no runs of words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnoprstu", k=draw.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Made-up rows: nulls, empty and very long texts, copies, repeated rows, columns named like results."""
    long = prose(1, 300_000)
    texts = [None, "", " \t\n ", "word", "eins zwei drei", long, prose(2, 400), prose(2, 400), prose(3, 120) + "\n" + prose(3, 120), "ünïcode 漢字 " * 40]
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "large", i, None, 0.5) for i, t in enumerate(texts)]
    return [*rows, rows[6], (None, prose(4, 60), None, None, None, None, None), (50, prose(1, 300_000)[:-9] + " end", "s0", None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
