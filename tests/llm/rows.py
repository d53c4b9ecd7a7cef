"""Small invented documents with the odd rows that every text operator must take."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, lang string, score double, kept boolean"


def words(seed: int, n: int) -> str:
    """``n`` made-up words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghiklmnoprstuvz") for _ in range(draw.randint(2, 9))) for _ in range(n))


def documents(spark, texts: dict[int, str | None], odd: bool = True):
    """The given texts by id, plus null, empty, blank, very long and repeated rows; some columns have names of results."""
    rows = [(i, t, f"s{i % 3}", "en", 0.5, True) for i, t in texts.items()]
    if odd:
        long = words(99, 30_000)
        rows += [(900, None, None, None, None, None), (901, "", "s1", "en", None, None), (902, " \n\t\n", "s1", None, 1.0, False), (None, "no id " * 9, "s2", "en", None, None)]
        rows += [(903, long, "s0", "en", 0.1, True), (904, "same row twice " * 5, "s0", "en", 0.1, True), (904, "same row twice " * 5, "s0", "en", 0.1, True)]
    return spark.createDataFrame(rows, SCHEMA)
