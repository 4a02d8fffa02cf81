"""Repeated passages and near duplicates against brute force on small invented texts."""

from __future__ import annotations

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from helpers import SCHEMA, documents, odd_texts, prose, shingles
from pyspark.sql import functions as F

from classgrid.llm.near_duplicates import _star_edges, near_duplicate_groups, shingle_sets, signatures, signed_bands
from classgrid.llm.substring_dedup import remove_repeated_passages
from classgrid.llm.words import slices
from corpus_pipeline import cut_repeated_passages, keep_one_of_near_duplicates


def without_repeats(texts, window):
    words = [(x or "").encode().split() for x in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        yield [x for i, x in enumerate(w) if i not in gone], len(gone)


@pytest.mark.parametrize("window", [1, 5, 35])
def test_repeated_passages(spark, window):
    shared = prose(1, 60)
    texts = [
        " ".join(prose(2, 50) + shared + prose(3, 20)),
        "\n".join(prose(4, 7) + shared[5:] + prose(5, 20)),
        " ".join(shared[:34]),  # one word short of a window of 35
        " ".join(prose(6, 40) + prose(7, 3) + prose(6, 40)),  # repeats itself
        " ".join(prose(8, 80)),
        " ".join(prose(8, 80)),
        *odd_texts(),
    ]
    got = {r.doc_id: r for r in remove_repeated_passages(documents(spark, texts), window).collect()}
    for i, (text, (kept, n_removed)) in enumerate(zip(texts, without_repeats(texts, window), strict=True), 1):
        assert ((got[i].text or "").encode().split(), got[i].n_removed) == (kept, n_removed)
        assert got[i].n_words == len((text or "").encode().split()) and got[i].lang == "en"
        assert n_removed or got[i].text == text


def test_no_documents_and_null_ids(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(prose(1, 50))
    rows = spark.createDataFrame([(None, text, None, 0), (None, text, None, 0), (3, text, None, 0), (3, text, None, 0)], SCHEMA)
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(rows).collect()) == [(0, 0), (0, 0), (3, 50), (3, 50)]
    assert {(r.doc_id, r.component_id, r.kept) for r in near_duplicate_groups(rows).collect()} == {(None, None, True), (3, 3, True)}


def test_near_duplicate_groups(spark):
    texts = []
    for seed in range(12):
        base = prose(seed, 8 + 9 * seed)
        texts.append(" ".join(base))
        for i in range(4):  # copies that drift away from the first
            base[(5 * i + seed) % len(base)] = f"changed{i}"
            texts.append(" ".join(base).upper() if i == 2 else " ".join(base))
    texts += odd_texts()
    sets = {i: shingles(x) for i, x in enumerate(texts, 1)}
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    got = near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_documents_in_several_rows_keep_their_text(spark):
    text, other = " ".join(prose(1, 50)), " ".join(prose(2, 50))
    rows = [(1, text), (1, text), (2, other), (2, other), (2, other), (3, text), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    kept = keep_one_of_near_duplicates(spark, docs, "")
    got = [(r.doc_id or 0, r.text) for r in cut_repeated_passages(spark, kept, "").collect()]
    assert sorted(got) == [(0, "no id"), (0, "no id"), (1, text), (2, other)]


@pytest.mark.parametrize("seed", [264, 575])
def test_similar_short_documents_are_linked(spark, seed):
    # 3 of 4 shingles are shared.
    words = prose(seed, 8, 5_000)
    got = near_duplicate_groups(documents(spark, [" ".join(words[:7]), " ".join(words)]))
    assert {r.component_id for r in got.collect()} == {1}


def test_similar_documents_are_found_among_many_that_share_half(spark):
    # All documents share a long passage, so most buckets hold many that are not similar; every tenth has a near copy.
    passage, texts = prose(0, 60), []
    for seed in range(1, 301):
        texts.append(" ".join(passage + prose(seed, 50, 5_000)))
        if seed % 10 == 0:
            texts.append(" ".join(passage + prose(seed, 50, 5_000)[:-8] + prose(seed + 1_000, 8, 5_000)))
    sets = {i: shingles(x) for i, x in enumerate(texts, 1)}
    pairs = {(i, j) for i in sets for j in sets if i < j and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])}
    got = near_duplicate_groups(documents(spark, texts)).where("not kept").collect()
    assert len(pairs) == 30 and {(r.component_id, r.doc_id) for r in got} == pairs


def test_a_bucket_gives_one_edge_per_member(spark):
    members = spark.range(1, 2_001).selectExpr("id AS a", "100L AS n_shingles", "id % 2 AS bucket", "id AS component")
    assert _star_edges(members).count() == 1_998
    # Members of one group need no edge, nor do sets whose sizes rule a link out.
    assert _star_edges(members.withColumn("component", F.lit(1))).count() == 0
    assert _star_edges(members.withColumn("n_shingles", F.expr("1L << (a % 40)"))).count() < 200


def test_signatures_agree_as_much_as_their_sets():
    draw = np.random.default_rng(1)
    for size in (4, 40, 400, 4_000):
        shared = draw.integers(0, 1 << 64, size * 3 // 4, np.uint64)
        one, other = (np.unique(np.append(shared, draw.integers(0, 1 << 64, n, np.uint64))) for n in (size - len(shared), 0))
        values = signatures([one, other], 4_096)
        assert abs((values[0] == values[1]).mean() - 0.75) < 0.05
        assert set(values[0].tolist()) <= set(one.tolist())


def test_long_signatures_take_no_more_memory():
    draw = np.random.default_rng(1)
    sets = [np.unique(draw.integers(0, 1 << 63, 300).astype(np.uint64)) for _ in range(500)]
    tracemalloc.start()
    assert sum(1 for _ in signed_bands(sets, 4096, 12)) == 500
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20_000_000


def test_texts_of_a_large_batch_are_taken_in_little_memory():
    text = " ".join(f"w{i}" for i in range(1000))
    batch = pa.RecordBatch.from_pydict({"text": [text] * 800})
    tracemalloc.start()
    try:
        found = sum(len(shingle_sets(part.column("text"))) for part in slices(batch))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 800
    assert most < 30_000_000
