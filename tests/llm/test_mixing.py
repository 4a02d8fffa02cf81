"""Targets of the source mix, and how near the taken words come to them."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from classgrid.llm import mixing

SCHEMA = "doc_id long, text string, source string, target string"


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda x: (x is None, x or ""))
    weights, targets = {x: 1 + i % 3 for i, x in enumerate(names)}, {}
    while True:
        left = sum(sizes.values()) - sum(targets.values())
        shares = {x: left * weights[x] / sum(weights[y] for y in names if y not in targets) for x in names if x not in targets}
        above = {x: 3.0 * sizes[x] for x in shares if shares[x] > 3 * sizes[x]}
        if not above:
            return targets | shares
        targets |= above


def invented(seed: int, n: int) -> list[tuple]:
    """Made-up texts of 0 to 300 words; half of them are from one source, and two sources are too small for their share."""
    draw = random.Random(seed)
    sources = ["big"] * 6 + ["B", "a", "é", None, "c", "d"]
    rows = [(i, "word " * draw.randrange(300), draw.choice(sources), "own") for i in range(n)]
    return [*rows, (n, "one two three", "tiny", "own"), (n + 1, None, "without words", "own"), rows[0], (None, "no id here", None, "own")]


@pytest.mark.parametrize("block", [mixing.BLOCK_DOCUMENTS, 40])
def test_sources_come_near_their_targets(spark, folder, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK_DOCUMENTS", block)
    rows = invented(1, 2_000)
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    mixed = mixing.mix_sources(spark.read.parquet(f"{folder}/documents.parquet")).collect()
    assert sorted((x.doc_id or -1, x.size) for x in mixed) == sorted((x[0] or -1, len((x[1] or "").split())) for x in rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for x in mixed:
        assert 0 <= x.copies <= 3
        sizes[x.source] += x.size
        taken[x.source] += x.size * x.copies
    wanted = plain_targets(sizes)
    assert wanted["tiny"] == 9 and wanted["without words"] == 0
    for x in mixed:
        assert x.source_size == sizes[x.source] and x.target == pytest.approx(wanted[x.source])
        assert abs(taken[x.source] - x.target) <= max(2, 0.005 * x.target)


def test_every_run_takes_the_same(spark):
    rows = spark.createDataFrame(invented(2, 500), SCHEMA)
    one, other = (sorted(map(str, mixing.mix_sources(rows.repartition(n)).collect())) for n in (2, 7))
    assert one == other


def test_chances_keep_their_totals():
    draw = random.Random(3)
    sizes, chances = [float(draw.randrange(1, 500)) for _ in range(300)], [0.3] * 300
    moved = chances.copy()
    mixing._fly(sizes, moved, [draw.random() for _ in sizes])
    assert sum(0 < x < 1 for x in moved) <= 2
    assert sum(moved) == pytest.approx(sum(chances))
    assert sum(a * b for a, b in zip(sizes, moved)) == pytest.approx(0.3 * sum(sizes))


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
