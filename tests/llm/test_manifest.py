"""The manifest against a tree built in plain Python, and tampered rows against their proofs."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from classgrid.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: dict) -> str:
    values = [None if row[x] is None else str(row[x]) for x in ("doc_id", "source", "lang", "n_chars", "text")]
    return digest(*("-" if x is None else f"{len(x.encode())}:{x}" for x in values))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf what stands before and behind it on every level."""
    paths, leaves = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
        for i, own in enumerate(leaves):
            run, place = runs[i // 2], i % 2
            for x in own:
                paths[x].append(("".join(run[:place]), "".join(run[place + 1 :])))
        leaves = [sum(leaves[i : i + 2], []) for i in range(0, len(nodes), 2)]
        nodes = [digest(*x) for x in runs]
    return nodes[0], paths


def plain_manifest(rows: list[dict]) -> list[tuple]:
    groups: dict[str | None, list[dict]] = {}
    for row in sorted(rows, key=lambda x: (x["doc_id"] is not None, x["doc_id"] or 0, leaf(x))):
        groups.setdefault(row["lang"], []).append(row)
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = [plain_tree([leaf(x) for x in groups[name]]) for name in names]
    root, tops = plain_tree([x for x, _ in trees])
    result = []
    for name, (subroot, paths), top in zip(names, trees, tops, strict=True):
        for row, path in zip(groups[name], paths, strict=True):
            way, tampered = path + top, crc32(str(row["doc_id"]).encode()) % 7 == 0 and None not in (row["doc_id"], row["n_chars"])
            node = leaf(row | {"n_chars": row["n_chars"] + 1}) if tampered else leaf(row)
            for before, after in way:
                node = digest(before, node, after)
            result.append((row["doc_id"], leaf(row), subroot, root, digest(*(a + b for a, b in way)), node, not tampered))
    return result


def invented(n: int) -> list[dict]:
    """Made-up rows with nulls, an empty language, repeated rows and ids, and a language of one row."""
    langs = ["en", None, "", "é", "en", "null"]
    rows = [{"doc_id": 3 * i, "text": f"text {i}", "lang": langs[i % 6], "source": "a", "n_chars": i, "root": "own"} for i in range(n)]
    rows[4]["text"], rows[5]["n_chars"], rows[6]["source"], rows[7]["text"] = None, None, None, ""
    rows += [rows[8], rows[9] | {"text": "another text"}, rows[3] | {"doc_id": None}, rows[0] | {"doc_id": 1, "lang": "lone", "text": "long " * 100_000}]
    return rows


@pytest.mark.parametrize("n", [10, 33, 300])
def test_equals_a_plain_tree(spark, folder, monkeypatch, n):
    monkeypatch.setattr(manifest, "BAND_LEVELS", 2)
    rows = invented(n)
    spark.createDataFrame([tuple(x.values()) for x in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    got = manifest.document_manifest(spark, folder).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_manifest(rows), key=str)


def test_other_columns_stay(spark):
    rows = [(2, "b", "x", 7), (1, "b", "y", 8), (3, None, "z", 9)]
    found = manifest.merkle_manifest(spark.createDataFrame(rows, "id long, tree string, digest string, first long"), "digest", "tree", "id")
    assert found.columns == ["id", "tree", "digest", "first", "subroot", "root", "path"]
    assert {tuple(x)[:4] for x in found.collect()} == set(rows)
    assert found.where(manifest.folded("digest") == F.col("root")).count() == 3


def test_empty_table(spark, folder):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert manifest.document_manifest(spark, folder).collect() == []
