"""Made-up documents for the tests of text operators."""

import random

from pyspark.sql import DataFrame, SparkSession

# `start`, `size`, `score` and `words` clash with names that operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start string, size string, score string, words string"


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 8))) for _ in range(words))


def documents(spark: SparkSession, texts: list[tuple], source: str | None = "web") -> DataFrame:
    """Rows of (doc_id, text) or (doc_id, text, source) with further columns."""
    rows = []
    for doc_id, text, *own in texts:
        rows.append((doc_id, text, "en", own[0] if own else source, len(text or ""), "s", "z", "c", "w"))
    return spark.createDataFrame(rows, SCHEMA)


# Null and empty texts, a very long one, one that repeats another, a repeated id and a missing id.
ODD = [
    (1, None), (2, ""), (3, prose(1)), (4, prose(1)), (5, "word " * 60_000), (6, "  \n\t "), (7, prose(2)), (7, prose(2)),
    (None, prose(3)), (8, "one"), (9, "ñ é \u0000 \x1c 日本語 🙂"),
]
