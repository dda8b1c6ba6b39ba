"""Small made-up corpora for the tests, with the odd rows that every operation must stand."""

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = [a + b for a in "ba ce di fo gu ly".split() for b in "nar tel mis ron vu sha pe".split()]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("." if k % 9 == 8 else "") for k in range(n))


def odd_rows() -> list[tuple]:
    """Null, empty and blank texts, one word, a long run without spaces, and copies; null language and source."""
    texts = [None, "", " \n\t ", "word", "Word", "x" * 5000, "é\u00a0è " * 3, "a\x00b", prose(1, 40), prose(1, 40)]
    return [(900 + k, text, None if k % 3 else "en", None if k % 2 else "s1", None, None) for k, text in enumerate(texts)]


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMA)


def documents(texts: list[str | None], lang: str = "en", source: str = "s0") -> list[tuple]:
    return [(k, text, lang, source, len(text or ""), "e") for k, text in enumerate(texts)]
