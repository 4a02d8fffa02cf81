"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. The stages run
one after another, and each result is stored as Parquet in the shared work
folder, so a lost executor repeats a part of one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classgrid.llm.decontamination import mark_benchmark_items
from classgrid.llm.language_id import UNKNOWN, held_out, identify_languages, train
from classgrid.llm.near_duplicates import near_duplicate_groups
from classgrid.llm.packing import pack_documents
from classgrid.llm.substring_dedup import remove_repeated_passages
from classgrid.session import work_path
from classgrid.sources.tables import table


LEAST_ITEM_WORDS = 5  # shorter benchmark items are common phrases, which also stand in clean documents


def beside_own_columns(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], *added: str) -> DataFrame:
    """Apply an operator that adds the columns ``added``; own columns of these names are kept and the added ones dropped."""
    aside = {x: f"own {x}" for x in docs.columns if x.lower() in added}
    result = operator(docs.withColumnsRenamed(aside)).drop(*added)
    return result.withColumnsRenamed({other: x for x, other in aside.items()}).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language, and fill in a missing ``lang``."""
    model = train(docs.where(~held_out(F.col("doc_id"))).select("text", "lang"))

    def known(rows: DataFrame) -> DataFrame:
        return identify_languages(rows, model).where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.coalesce("lang", "lang_pred"))

    return beside_own_columns(docs, known, "lang_pred", "score")


def one_row_of_each_document(docs: DataFrame) -> DataFrame:
    """``docs`` without rows that repeat a ``doc_id``; of different rows the same one always stays. Rows with a null id all stay."""
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return docs
    row = F.struct(F.xxhash64("text").alias("_order"), *docs.columns)
    single = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(row).alias("row")).select("row.*").drop("_order")
    path = work_path(docs.sparkSession, "single-documents")
    single.unionByName(docs.where("doc_id is null")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, in one row."""
    docs = one_row_of_each_document(docs)
    return docs.join(near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that several documents share from the texts."""
    cut = beside_own_columns(docs, remove_repeated_passages, "n_words", "n_removed")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item of at least ``LEAST_ITEM_WORDS`` words."""
    items = table(spark, sf_dir, "benchmark")

    def clean(rows: DataFrame) -> DataFrame:
        return mark_benchmark_items(rows, items).where(~F.exists("benchmark_hits", lambda hit: hit["item_words"] >= LEAST_ITEM_WORDS))

    return beside_own_columns(docs, clean, "benchmark_hits")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces.

    Columns beyond those that the stages need pass through them unchanged, up to
    the last one, whatever their names.
    """
    folder, docs = work_path(spark, "corpus"), table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
