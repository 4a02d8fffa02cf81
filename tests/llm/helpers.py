"""Invented documents and plain reimplementations that the operators are compared with."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, n_words long"


def documents(spark, texts, first_id=1):
    """A table with a column that clashes with names of results."""
    rows = [(first_id + i, text, "en", -1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    """Made-up words in random order."""
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}x" for _ in range(n)]


def odd_texts() -> list[str | None]:
    return [None, "", "  \n\t ", "one", "One ONE one", "é ñ 😀\x1c a\r\n b", " ".join(prose(9, 30_000))]


def shingles(text: str | None) -> set[tuple]:
    words = "".join(x.lower() if "A" <= x <= "Z" else x for x in text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
