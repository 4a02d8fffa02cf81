"""Token ids of whole texts from a ``tokenizers`` file, with a memory of the words a task has met.

A byte-level BPE tokenizer first cuts a text into words, numbers, signs and
white space, and then merges bytes within each piece, so a piece gives the
same ids wherever it stands. For texts in Latin letters the pieces are cut
here, each distinct one is encoded once per worker, and the rest are looked
up. All other texts, and tokenizers of another make, are encoded as a whole.
"""

from __future__ import annotations

import json
import os
import re
from functools import cache

import numpy as np

PIECES_KEPT = 800_000
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN = re.compile(rf"[ \n!-~{LETTERS}]*")
PIECES = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{LETTERS}]+| ?[0-9]+| ?[^ \n{LETTERS}0-9]+|[ \n]+(?![^ \n])|[ \n]")


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[int, str]:
    """The letter by which a byte-level vocabulary writes each byte: itself if printable, else the next from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [x for x in range(256) if x not in printable]
    return {x: chr(x) for x in printable} | {x: chr(256 + i) for i, x in enumerate(others)}


class _Pieces(dict):
    """Ids by piece; a piece is encoded when it is first asked for."""

    def __init__(self, model):
        self.model, self.letters = model, _byte_letters()

    def __missing__(self, piece: str) -> bytes:
        written = piece.encode().decode("latin-1").translate(self.letters)
        ids = self[piece] = np.array([x.id for x in self.model.tokenize(written)], np.uint32).tobytes()
        return ids


class Encoder:
    """Encodes texts without special tokens around them, to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, first = spec["model"], spec.get("pre_tokenizer") or {}
        self.by_piece = (
            model.get("type") == "BPE"
            and not (spec.get("normalizer") or spec.get("truncation") or spec.get("padding") or model.get("dropout"))
            and first.get("type") == "ByteLevel"
            and first.get("use_regex", True)
            and not first.get("add_prefix_space")
        )
        self.added = [token["content"] for token in spec.get("added_tokens", [])]
        self.pieces = _Pieces(self.tokenizer.model)

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()

    def encode(self, text: str) -> bytes:
        if not self.by_piece or not PLAIN.fullmatch(text) or any(x in text for x in self.added):
            return self.encode_whole(text)
        if len(self.pieces) > PIECES_KEPT:
            self.pieces.clear()
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))


@cache
def encoder(path: str) -> Encoder:
    """One encoder per worker process and file."""
    return Encoder(path)
