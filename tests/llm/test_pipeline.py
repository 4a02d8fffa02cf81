"""The corpus pipeline from raw documents to packed sequences."""

from __future__ import annotations

import random

from helpers import prose

import corpus_pipeline
from classgrid.llm.encoding import default_tokenizer, encoder

OWN = {x: f"own {x}" for x in ("score", "lang_pred", "n_words", "n_removed", "places", "benchmark_hits", "block", "rank")}


def invented() -> tuple[list[tuple], list[str]]:
    """Made-up documents in two invented languages, and benchmark items of which the first stands in one of them."""
    draw = random.Random(6)
    syllables = {"aa": ["ka", "lo", "mi", "tu", "ra"], "bb": ["schr", "eng", "ion", "th", "zwe"]}

    def text(lang: str, n: int = 60) -> str:
        return " ".join("".join(draw.choices(syllables[lang], k=4)) for _ in range(n))

    texts = {i: (text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 40)}
    leaked, passage = text("aa", 20), text("aa", 50)
    texts[4] = (texts[2][0] + " onemore", "aa")  # a near copy of document 2
    texts[6] = (f"{texts[6][0]} {leaked} {texts[6][0]}", "aa")
    texts[8], texts[10] = (f"{texts[8][0]} {passage}", "aa"), (f"{passage} {texts[10][0]}", None)
    texts[12], texts[14] = ("12 + 34", "aa"), (None, "aa")
    rows = [(i, x, lang, "made up", len(x or ""), *OWN.values()) for i, (x, lang) in texts.items()]
    return rows, [leaked, " ".join(prose(1, 20)), "kaka"]


def test_from_documents_to_sequences(spark, folder):
    rows, items = invented()
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{x} string" for x in OWN)
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
        assert docs.columns == [x.split()[0] for x in schema.split(", ")], name
        assert docs.select(*OWN).distinct().collect() == [tuple(OWN.values())], name
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(range(80)) - set(kept) == {4, 6, 12, 14}
    texts = {i: x for i, x, *_ in rows}
    # The shared passage goes from both documents, and a missing language is filled in.
    assert kept[8].text.split() == texts[8].split()[:60] and kept[10].text.split() == texts[10].split()[50:] and kept[10].lang == "aa"
    assert all(r.text == texts[i] and r.n_chars == len(r.text) for i, r in kept.items() if i not in (8, 10))
    pieces = corpus_pipeline.run(spark, folder).collect()
    tokens = {i: len(encoder(default_tokenizer()).encode_whole(r.text)) // 4 + 1 for i, r in kept.items()}
    held = dict.fromkeys(kept, 0)
    for piece in pieces:
        held[piece.doc_id] += piece.length
    assert held == tokens
