"""The queries on a data folder, each compared with a plain version on made-up rows with nulls, ties and copies."""

from __future__ import annotations

import random
import re
import tempfile
from collections import Counter, defaultdict
from hashlib import sha256
from math import floor
from zlib import crc32

import numpy as np
import pytest
from helpers import odd_texts, prose, shingles
from tokenizers import Tokenizer

from classgrid.llm import language_id, near_duplicates, packing, sharding, substring_dedup, token_files, top_products, web_archive
from classgrid.llm.encoding import default_tokenizer

CAPACITY, WINDOW = 1024, 35


def invented_texts() -> list[str | None]:
    shared, other = prose(1, 40), prose(2, 36)
    base = prose(3, 60, 5_000)
    changed = [base[:i] + ["changed"] + base[i + 1 :] for i in (0, 1, 30, 59)]
    passages = [prose(4, 9) + shared + prose(5, 3), shared, shared + other + prose(6, 50) + other, ["again"] * 80]
    texts = [" ".join(x) for x in [base, base, *changed, *passages, base[:35], base[:34]]]
    return [*texts, texts[0].upper(), f"  {texts[7]}\x0b\n", *odd_texts(), *odd_texts()]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    ids = random.Random(2).sample(range(-5, 500), len(invented_texts()))
    return dict(zip(ids, invented_texts(), strict=True))


@pytest.fixture(scope="module")
def data_dir(spark, texts):
    folder = tempfile.mkdtemp(prefix="classgrid-llm-")
    rows = [(i, x, ("en", None, "xx")[i % 3], "made up", len(x or "")) for i, x in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(embeddings().items()), "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    spark.createDataFrame(pages(), "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def embeddings() -> dict[int, list[float | None] | None]:
    draw = np.random.default_rng(8)
    vectors = {i: [float(np.float32(x)) for x in draw.normal(0, 0.01, 4)] for i in range(120)}  # few values, many ties
    return vectors | {i + 200: vectors[i] for i in range(9)} | {150: None, 151: [None] * 4, 152: [float("nan")] * 4, 100: [float("-inf"), 0.0, 0.0, 0.0]}


def pages() -> list[tuple]:
    payloads = [None, "", "é" * 50, "é" * 49 + "x", "x" * 100, "x" * 99, "\r\n\r\nWARC/1.1\r\n" * 30]
    return [(97 * i % 31, f"http://site{i % 4}.org/{i % 5}", payloads[i % 7]) for i in range(31)]


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def token_ids(text: str | None) -> np.ndarray:
    whole = Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False)
    return np.array([*whole.ids, 0], "<u4")


def test_most_similar_embeddings(spark, data_dir):
    scaled = {i: [floor(256 * x) for x in v] for i, v in embeddings().items() if v and all(x is not None and abs(x) < float("inf") for x in v)}
    want = []
    for query in (i for i in scaled if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(scaled[query], v, strict=True)), i) for i, v in scaled.items() if i != query)
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    found = top_products.most_similar_embeddings(spark, data_dir).select("query_id", "rank", "vec_id", "score")
    assert rows(found) == sorted(want) and {x[0] for x in want} == {0, 50, 200}


def test_documents_without_repeated_passages(spark, data_dir, texts):
    split = {i: words(x) for i, x in texts.items()}
    places = Counter(tuple(x[j : j + WINDOW]) for x in split.values() for j in range(len(x) - WINDOW + 1))
    want = []
    for i, x in split.items():
        gone = {k for j in range(len(x) - WINDOW + 1) if places[tuple(x[j : j + WINDOW])] > 1 for k in range(j, j + WINDOW)}
        kept = " ".join(word for k, word in enumerate(x) if k not in gone)
        want.append((i, len(x), len(gone), sha256(kept.encode()).hexdigest()))
    assert rows(substring_dedup.documents_without_repeated_passages(spark, data_dir)) == sorted(want)
    assert any(0 < x[2] < x[1] for x in want)


def test_token_file_digests(spark, data_dir, texts):
    want, start = [], 0
    for i, text in sorted(texts.items()):
        ids = token_ids(text)
        want.append((i, start, len(ids), crc32(ids.tobytes())))
        start += len(ids)
    assert rows(token_files.token_file_digests(spark, data_dir)) == want


def test_documents_in_shards(spark, data_dir, texts):
    found = sharding.documents_in_shards(spark, data_dir).collect()
    encoded = {i: (x or "").encode() for i, x in texts.items()}
    assert sorted((r.doc_id, r["size"], r.text_crc32, r.law) for r in found) == sorted((i, len(x) + 1, crc32(x), "key") for i, x in encoded.items())
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert set(slots) <= set(range(8)) and all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_document_near_duplicates(spark, data_dir, texts):
    sets = {i: shingles(x) for i, x in texts.items()}
    component = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if x == high else x for i, x in component.items()}
    want = [(i, len(sets[i]), component[i], component[i] == i) for i in sets]
    assert rows(near_duplicates.document_near_duplicates(spark, data_dir)) == sorted(want)


def test_archived_page_records(spark, data_dir):
    payloads = {i: (html or "").encode() for i, _, html in pages()}
    first = {}
    for i in sorted(payloads):
        first.setdefault(payloads[i], i)
    want = []
    for i, x in payloads.items():
        revisit = len(x) >= 100 and first[x] != i
        want.append((i, len(x), sha256(x).hexdigest(), "revisit" if revisit else "response", first[x] if revisit else None))
    found = web_archive.archived_page_records(spark, data_dir).collect()
    assert sorted(map(tuple, found), key=lambda x: x[0]) == sorted(want, key=lambda x: x[0])


def test_document_languages(spark, data_dir, texts):
    found = language_id.document_languages(spark, data_dir).collect()
    assert sorted((r.doc_id, r.held_out) for r in found) == sorted((i, crc32(str(i).encode()) % 4 == 2) for i in texts)
    for r in found:
        lettered = any(x.isalpha() for x in texts[r.doc_id] or "")
        assert (r.lang_pred in ("en", "xx")) if lettered else r.lang_pred == "und"
        assert 0 <= r.score <= 1


def test_packed_document_pieces(spark, data_dir, texts):
    found = packing.packed_document_pieces(spark, data_dir).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(documents) == set(texts)
    for i, pieces in documents.items():
        ids, at = token_ids(texts[i]), 0
        for r in sorted(pieces, key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        parts.sort()
        assert [x for x, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))] and sum(n for _, n in parts) <= CAPACITY
