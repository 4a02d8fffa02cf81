"""Collocations against a plain count of all phrases, and the sort against a counter."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from classgrid.llm import phrases

SCHEMA = "doc_id long, text string, lang string, size string, phrase string"


def plain_collocations(rows: list[tuple], best: int) -> set[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lowered = "".join(x.lower() if "A" <= x <= "Z" else x for x in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = set()
    for lang, found in counts.items():
        scored = []
        for phrase, a in found.items():
            longer = [n for other, n in found.items() if len(other) == 3 and len(phrase) == 2 and phrase in (other[:2], other[1:]) and n >= 10] if a >= 10 else []
            if len(phrase) > 1 and a >= 10 and not any(100 * n >= 50 * a for n in longer):
                score, k = min((1_000_000 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        result |= {(lang, i, text.decode(), -a, left, right, total[lang], -score) for i, (score, a, text, left, right) in enumerate(sorted(scored)[:best], start=1)}
    return result


def invented() -> list[tuple]:
    """Made-up texts in which one word and one pair are very common, with odd characters and a text of many words."""
    draw = random.Random(4)
    words = ["the", "The", "of", "É", "x\x1cy", "😀", *(f"w{i}" for i in range(60))]

    def text(n: int) -> str:
        return "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", "  ", ", ", "\n", " very common pair "]) for _ in range(n))

    rows = [(i, text(draw.randrange(60)), draw.choice(["en", "en", "de", None]), "own", "own") for i in range(300)]
    return [*rows, rows[0], (1, None, "en", "", ""), (2, "", None, "", ""), (3, " .,; ", "fr", "", ""), (4, text(20_000), "de", "", "")]


@pytest.mark.parametrize("bucket_bytes, chunk_words", [(phrases.BUCKET_BYTES, phrases.CHUNK_WORDS), (20_000, 1_000)])
def test_equals_a_plain_count(spark, monkeypatch, bucket_bytes, chunk_words):
    monkeypatch.setattr(phrases, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(phrases, "CHUNK_WORDS", chunk_words)
    rows = invented()
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), best=300)
    assert set(map(tuple, found.collect())) == plain_collocations(rows, 300)


def test_sort_counts_every_prefix(monkeypatch):
    monkeypatch.setattr(phrases, "SORTED_AT_ONCE", 80)
    draw = np.random.default_rng(5)
    keys = [np.minimum(draw.geometric(0.2, 5_000), 30) for _ in range(3)]
    times = draw.integers(1, 4, 5_000)
    wanted = Counter()
    for *row, n in zip(*keys, times):
        for size in (1, 2, 3):
            wanted[tuple(map(int, row[:size]))] += int(n)
    found = {tuple(int(x[row]) for x in keys[:size]): int(n) for size, rows, totals in phrases.repeated_prefixes(keys, times, [5, 5, 5]) for row, n in zip(rows, totals)}
    assert found == {x: n for x, n in wanted.items() if n >= 5}


def test_scores_beyond_64_bits(spark):
    counts = spark.createDataFrame([(10**12,)], "a long")
    product = counts.selectExpr("(1000000BD * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0))) div (cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)))")
    assert product.first()[0] == 1_000_000


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
