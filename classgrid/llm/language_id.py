"""Language identification with a string kernel.

Two texts are similar if they have many short byte sequences in common: the
blended-spectrum presence kernel counts the distinct n-grams of 1 to 4 bytes
that occur in both, relative to the geometric mean of their own numbers. A
Nyström approximation compares texts with a few landmark texts instead of all
training texts, and kernel ridge regression fits one score per language
against the rest. As the kernel is an inner product of presence vectors,
landmarks and weights combine into one matrix, and a batch of texts is scored
by a single matrix product. The longer a text, the more n-grams it has that
are rare in its language, until any two languages look alike; so long texts
are taken in pieces, and their vector is the mean of those of all pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from classgrid.llm.words import LOWER, text_bytes
from classgrid.sources.tables import table

UNKNOWN = "und"
TRAINING_TEXTS_PER_LANGUAGE = 1_000
LANDMARKS = 256
RIDGE = 1e-3
LENGTHS = (1, 2, 3, 4)
SLOTS = 1 << 14  # n-grams are hashed to this many presence bits
PIECE_BYTES = 1 << 13  # longer texts are cut into even pieces of this size at most
BATCH_TEXTS = 256


def presence(texts: pa.Array) -> np.ndarray:
    """One row per text, over all its n-grams: the mean of its pieces' presence bits, each scaled to length 1. A-Z count as a-z."""
    data, offsets = text_bytes(texts)
    codes = LOWER[data].astype(np.uint32)
    rows = np.zeros((len(texts), SLOTS), np.float32)
    grams = [codes]
    for _ in LENGTHS[1:]:
        grams.append(grams[-1][:-1] * np.uint32(257) + codes[len(grams) :])
    slots = [(x * np.uint32(2654435761) + np.uint32(n)) * np.uint32(2246822519) >> np.uint32(32 - SLOTS.bit_length() + 1) for n, x in enumerate(grams)]
    for row, a, b in zip(rows, offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        pieces = max(1, -(-(b - a) // PIECE_BYTES))
        for i in range(pieces):
            start, end = a + (b - a) * i // pieces, a + (b - a) * (i + 1) // pieces
            seen = np.zeros(SLOTS, np.float32) if pieces > 1 else row
            for n, slot in enumerate(slots):
                seen[slot[start : max(start, min(end, b - n))]] = 1  # an n-gram belongs to the piece it starts in
            seen /= np.sqrt(max(seen.sum(), 1)) * pieces
            if pieces > 1:
                row += seen
    return rows


@dataclass
class LanguageModel:
    """``weights`` maps presence vectors to one score per language, near 1 for the text's own and 0 for others."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        return presence(texts) @ self.weights


def train(labelled: DataFrame, per_language: int = TRAINING_TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` of at most ``per_language`` different texts of each language.

    The texts are chosen by their hash, so the choice depends neither on the
    order of the rows nor on how often a text occurs. Rows without a letter or
    language are left out; without any labelled row the model knows no
    language.
    """
    rows = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text"))).select("lang", "text", F.xxhash64("text").alias("hash"))
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()
    if not sizes:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))
    # Only hashes low enough for about four times the texts wanted go on to the exact choice, however many texts there are.
    shares = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], 4.0 * per_language / r["n"])])
    low = F.col("hash") / 2.0**64 + 0.5 <= shares[F.col("lang")]
    order = Window.partitionBy("lang").orderBy("hash")
    texts = rows.where(low).groupBy("lang", "hash").agg(F.min("text").alias("text"))
    chosen = texts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language).orderBy("place", "lang").collect()
    languages = sorted({r.lang for r in chosen})
    landmarks = presence(pa.array([r.text for r in chosen[:LANDMARKS]]))
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    sound = values > 1e-6 * values[-1]
    # Maps presence vectors to coordinates whose inner products approximate the kernel.
    project = landmarks.T @ (vectors[:, sound] / np.sqrt(values[sound]))
    points = np.concatenate([presence(pa.array([r.text for r in chosen[i : i + BATCH_TEXTS]])) @ project for i in range(0, len(chosen), BATCH_TEXTS)])
    targets = np.array([[float(r.lang == x) for x in languages] for r in chosen])
    share = 1 / targets.sum(axis=0)
    weight = (targets @ share)[:, None]  # rare languages count as much as common ones
    fit = np.linalg.solve(points.T @ (weight * points) + RIDGE * np.eye(points.shape[1]), points.T @ (weight * targets))
    return LanguageModel(languages, (project @ fit).astype(np.float32))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike("\\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from ``text`` alone.

    Texts that are null or have no letter get ``und`` with a score of 0, as do
    all texts if the model knows no language. Existing columns of these names
    are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    names = np.array([*model.languages, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(i, BATCH_TEXTS)
                known = part.column(part.num_columns - 1).to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
                best, score = np.full(len(known), len(names) - 1), np.zeros(len(known))
                if known.any():
                    scores = model.scores(part.column("text"))
                    best[known] = scores.argmax(axis=1)[known]
                    score[known] = np.clip(scores.max(axis=1), 0, 1)[known]
                columns = [*part.columns[:-1], pa.array(names[best], pa.string()), pa.array(score, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select("*", has_letter(F.col("text")).alias("_known")).mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in four, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted by a model that has seen three quarters of them at most."""
    docs = table(spark, data_dir, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))).select("text", "lang"))
    predicted = identify_languages(docs.select("doc_id", "text"), model)
    return predicted.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
