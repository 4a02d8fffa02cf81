"""Token ids, token files and packing: exact round trips on invented texts."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from helpers import SCHEMA, documents, odd_texts, prose

from classgrid.llm.encoding import default_tokenizer, encoder
from classgrid.llm.packing import best_fit, pack_documents
from classgrid.llm.token_files import pack_block, read_token_files, unpack_block, write_token_files

END = bytes(4)


def test_pieces_give_the_ids_of_whole_texts():
    encode, draw = encoder(default_tokenizer()), random.Random(1)
    letters = (" \n\t\r\x0b\x1c\x85　 aB1.'é😀st", " \n aB1.'éstß-$'ll're've'd'm ~")
    texts = ["".join(draw.choice(x) for _ in range(draw.randrange(30))) for x in letters for _ in range(3000)]
    for text in [*texts, "a <|endoftext|>  b", "  <|endoftext|>"]:
        assert encode.encode(text) == encode.encode_whole(text)


def test_blocks_keep_all_ids():
    draw = np.random.default_rng(1)
    for ids in ([7], [0, 2**32 - 1], [5] * 1024, draw.integers(0, 50_000, 1000), [*draw.integers(0, 9, 1000), 70_000]):
        ids = np.array(ids, np.uint32)
        assert (unpack_block(memoryview(pack_block(ids))) == ids).all()


def test_token_files_round_trip(spark, folder):
    texts = [*odd_texts(), *(" ".join(prose(i, 100 * i)) for i in range(9))]
    want = [encoder(default_tokenizer()).encode_whole(x or "") + END for x in texts]
    got = sorted(read_token_files(write_token_files(documents(spark, texts), folder), folder).collect())
    assert [bytes(r.ids) for r in got] == want
    assert [r.start for r in got] == [sum(len(x) for x in want[:i]) // 4 for i in range(len(want))]
    empty = f"{folder}/empty"
    assert read_token_files(write_token_files(spark.createDataFrame([], SCHEMA), empty), empty).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    sizes = [6, 5, 4, 3, 2]
    assert sorted(sorted(sizes[i] for i in x) for x in best_fit(sizes, 10)) == [[2, 3, 5], [4, 6]]


def test_packing_keeps_every_token_once(spark):
    texts = [*odd_texts(), *(" ".join(prose(i, 40 * i)) for i in range(20))]
    pieces = pack_documents(documents(spark, texts).coalesce(1), capacity=256).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in pieces:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts, 1):
        assert b"".join(bytes(r.ids) for r in sorted(docs[i], key=lambda r: r.start)) == encoder(default_tokenizer()).encode_whole(text or "") + END
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        assert [r.offset for r in rows] == [sum(x.length for x in rows[:i]) for i in range(len(rows))]
        assert sum(r.length for r in rows) <= 256
    assert len(sequences) == -(-sum(r.length for r in pieces) // 256)
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0
