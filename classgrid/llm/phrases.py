"""Phrases whose words stand together more often than their parts suggest.

Every word of a corpus starts a suffix, of which the first ``MOST_WORDS`` words
within its piece of text count. Suffixes are dealt to buckets by their leading
word, so all that share a phrase meet in one place. There a multikey quicksort
parts pointers to them into smaller, equal and larger ones, word by word: the
size of an equal partition is how often its phrase occurs, and partitions with
too few suffixes are given up at once.

A word that alone would fill a bucket leads its suffixes to different buckets
by their second word, and such a pair by the third. Counts of these few words
and pairs are added up in the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from classgrid.llm.words import LOWER, Words, mix, pack_ints, slices, split_words, text_bytes, unpack_ints
from classgrid.session import work_path
from classgrid.sources.tables import table

MOST_WORDS = 3
LEAST_COUNT = 10
INSIDE_PERCENT = 50
BEST = 2_000
PARTS = 64
UNKNOWN = "und"
BUCKET_BYTES = 4_000_000
CHUNK_WORDS = 1 << 20
SORTED_AT_ONCE = 4_096

BREAK = np.zeros(256, bool)
BREAK[[ord(x) for x in ".,;:!?\n\v\f\r"]] = True
LETTERS = np.where(BREAK, np.uint8(0x20), LOWER)
SUFFIXES = "bucket long, lang string, words string, suffixes array<binary>, times binary"


def _followed(words: Words, texts: pa.Array) -> np.ndarray:
    """Whether each word has a next one in its own piece of text."""
    piece = np.cumsum(BREAK[text_bytes(texts)[0]])[words.starts]
    begins = np.zeros(len(piece) + 1, bool)
    begins[words.first] = True
    return np.append(piece[1:] == piece[:-1], [False] * min(len(piece), 1)) & ~begins[1:]


def _pairs(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return mix(one * np.uint64(0x9E3779B97F4A7C15) + other)


def _leads(buckets: int):
    """Per slice of text: its number of words by language, and the words and pairs that lead many suffixes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), LETTERS)
                followed = np.flatnonzero(_followed(words, part.column("text")))
                rows = [(lang, 0, 0, n) for lang, n in zip(part.column("lang").to_pylist(), words.counts.tolist(), strict=True)]
                for size, leads in ((1, words.hashes), (2, _pairs(words.hashes[followed], words.hashes[followed + 1]))):
                    found, times = np.unique(leads, return_counts=True)
                    many = times * 2 * buckets >= len(words.hashes)
                    rows += [(None, size, x, n) for x, n in zip(found[many].view(np.int64).tolist(), times[many].tolist(), strict=True)]
                columns = zip(*rows, strict=True)
                kinds = (pa.string(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], ["lang", "size", "lead", "n"])

    return count


def _suffixes(buckets: int, heavy: dict[int, np.ndarray]):
    """Per slice of text and bucket: the distinct suffixes of each language, how often each occurs, and their words."""

    def emit(lang: str, hashes: np.ndarray, texts: pa.Array, codes: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        """``codes`` has the three words of each suffix as places in ``texts`` from 1; 0 is none."""
        one, two, three = (hashes[x] for x in codes)
        route, fixed = mix(one), np.zeros(len(one), np.int64)
        pair = _pairs(one, two)
        for size, leads, longer in ((1, one, pair), (2, pair, _pairs(pair, three))):
            # Only a lead that is heavy itself can begin a heavier one.
            many = np.isin(leads, heavy[size]) & (fixed == size - 1)
            route[many], fixed[many] = longer[many], size
        bucket = (route % np.uint64(buckets)).astype(np.int64) + fixed * buckets
        order = np.argsort(bucket, kind="stable")
        bucket, codes, times = bucket[order], codes[:, order], times[order]
        names, row = np.unique(bucket, return_inverse=True)
        # Each bucket gets the words that its suffixes use, numbered anew.
        used, place = np.unique((row.astype(np.int64) << 32 | codes).ravel(), return_inverse=True)
        starts = np.searchsorted(used, np.arange(len(names) + 1) << 32)
        local = place.reshape(codes.shape) - starts[row]
        lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), texts.take(pa.array(used & 0xFFFFFFFF)))
        cuts = np.searchsorted(bucket, [*names.tolist(), bucket[-1] + 1]).tolist()
        packed = [[pack_ints(x[a:b].astype(np.int32)) for x in local] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        counts = [pack_ints(times[a:b].astype(np.int32)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        columns = [pa.array(names), pa.array([lang] * len(names)), pc.binary_join(lists, "\n"), pa.array(packed, pa.list_(pa.binary())), pa.array(counts, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["bucket", "lang", "words", "suffixes", "times"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Texts of one language lie side by side.
            for part in slices(batch.sort_by("lang")):
                words, langs = split_words(part.column("text"), LETTERS), part.column("lang").to_pylist()
                followed = _followed(words, part.column("text"))
                edges = [i for i in range(len(langs)) if not i or langs[i] != langs[i - 1]] + [len(langs)]
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    for begin in range(int(words.first[a]), int(words.first[b]), CHUNK_WORDS):
                        end = min(begin + CHUNK_WORDS, int(words.first[b]))
                        ahead = slice(begin, min(end + 2, len(words.hashes)))
                        known, sample, code = np.unique(words.hashes[ahead], return_index=True, return_inverse=True)
                        code = np.append(code + 1, [0, 0])
                        n, next_one = end - begin, np.append(followed[ahead], [False, False])
                        two = np.where(next_one[:n], code[1 : n + 1], 0)
                        three = np.where(next_one[:n] & next_one[1 : n + 1], code[2 : n + 2], 0)
                        keys, times = np.unique(code[:n] << 42 | two << 21 | three, return_counts=True)
                        codes = np.stack([keys >> 42, keys >> 21 & 0x1FFFFF, keys & 0x1FFFFF])
                        yield emit(langs[a], np.append(np.uint64(0), known), _texts(words, sample + begin), codes, times)

    return deal


def _texts(words: Words, at: np.ndarray) -> pa.Array:
    """The words at the places ``at`` as texts, behind an empty one."""
    sizes = np.append(0, words.ends[at] - words.starts[at])
    ends = np.cumsum(sizes)
    letters = words.data[np.repeat(np.append(0, words.starts[at]) - (ends - sizes), sizes) + np.arange(ends[-1])]
    offsets = np.append(0, ends).astype(np.int32)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets.tobytes()), pa.py_buffer(letters.tobytes()))


def repeated_prefixes(keys: list[np.ndarray], times: np.ndarray, least: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sort rows of ``keys`` by multikey quicksort; yield (length, a row of each, total times) of their frequent prefixes.

    Row i counts ``times[i]`` times. A prefix of length n is frequent with at
    least ``least[n - 1]``, which must not fall with n. Keys of 0 end a row.
    """
    open_parts = [(np.arange(len(times)), 0)]
    while open_parts:
        part, depth = open_parts.pop()
        if not len(part) or times[part].sum() < least[depth]:
            continue
        if len(part) <= SORTED_AT_ONCE:
            yield from _sorted_prefixes(keys, times, least, part, depth)
            continue
        key = keys[depth][part]
        pivot = np.partition(key[:: len(key) // 64], 32)[32]
        equal = part[key == pivot]
        open_parts += [(part[key < pivot], depth), (part[key > pivot], depth)]
        total = times[equal].sum()
        if pivot and total >= least[depth]:
            yield depth + 1, equal[:1], np.array([total])
            if depth + 1 < len(keys):
                open_parts.append((equal, depth + 1))


def _sorted_prefixes(keys: list[np.ndarray], times: np.ndarray, least: list[int], part: np.ndarray, depth: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The same for a small partition whose rows agree in the first ``depth`` keys."""
    part = part[np.lexsort([x[part] for x in keys[:depth:-1]] + [keys[depth][part]])]
    new = np.zeros(len(part), bool)
    new[0] = True
    for length in range(depth + 1, len(keys) + 1):
        key = keys[length - 1][part]
        new[1:] |= key[1:] != key[:-1]
        starts = np.flatnonzero(new)
        totals = np.add.reduceat(times[part], starts)
        frequent = (totals >= least[length - 1]) & (key[starts] > 0)
        yield length, part[starts[frequent]], totals[frequent]


def _count(least_count: int, buckets: int):
    def count(bucket: pa.Table) -> pa.Table:
        """Phrases of the suffixes in a bucket with their counts."""
        lists = pc.split_pattern(bucket.column("words").combine_chunks(), "\n")
        known = lists.flatten().dictionary_encode()
        code, offsets = known.indices.to_numpy(), lists.offsets.to_numpy()
        texts = known.dictionary
        empty = texts.index("").as_py()
        parts = [[unpack_ints(x, np.int32) for x in row] for row in bucket.column("suffixes").to_pylist()]
        keys = [np.concatenate([code[offsets[i] + row[j]] for i, row in enumerate(parts)]) + 1 for j in range(MOST_WORDS)]
        if empty >= 0:
            keys = [np.where(x == empty + 1, 0, x) for x in keys]
        times = np.concatenate([unpack_ints(x, np.int32) for x in bucket.column("times").to_pylist()]).astype(np.int64)
        langs = bucket.column("lang").combine_chunks().dictionary_encode()
        lang = np.repeat(langs.indices.to_numpy() + 1, [len(row[0]) for row in parts])
        # Shorter phrases than those that chose the bucket are spread over several, where each counts.
        spread = bucket.column("bucket")[0].as_py() // buckets
        least = [1] + [1 if size <= spread else least_count for size in range(1, MOST_WORDS + 1)]
        tables = []
        for length, rows, totals in repeated_prefixes([lang, *keys], times, least):
            if length > 1:
                words = [texts.take(pa.array(keys[i][rows] - 1)) for i in range(length - 1)]
                phrase = pc.binary_join_element_wise(*words, " ")
                tables.append(pa.table({"lang": langs.dictionary.take(pa.array(lang[rows] - 1)), "phrase": phrase, "size": pa.array(np.full(len(rows), length - 1), pa.int32()), "n": totals}))
        return pa.concat_tables(tables)

    return count


def phrase_counts(docs: DataFrame, least_count: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to three words that occur at least ``least_count`` times, and the number of words, per language.

    ``lang, phrase, size, n`` and ``lang, n`` for ``docs`` (``text, lang``).
    A-Z count as a-z, and a phrase never runs over a line break or one of
    ``.,;:!?``. Null texts have no words, and a null language is ``und``.
    """
    spark = docs.sparkSession
    folder = work_path(spark, "phrases")
    docs = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang")).where("text is not null")
    buckets = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1
    docs.mapInArrow(_leads(buckets), "lang string, size int, lead long, n long").groupBy("lang", "size", "lead").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/leads")
    leads = spark.read.parquet(f"{folder}/leads")
    totals = leads.where("size = 0").select("lang", "n")
    # Any lead with more suffixes than an average bucket is among these, and there are at most 2 * buckets of each size.
    fair = (totals.agg(F.sum("n")).first()[0] or 0) / (2 * buckets)
    heavy = {size: np.array([x.lead for x in leads.where((F.col("size") == size) & (F.col("n") >= fair)).collect()], np.int64).view(np.uint64) for size in (1, 2)}
    dealt = docs.mapInArrow(_suffixes(buckets, heavy), SUFFIXES)
    counted = dealt.groupBy("bucket").applyInArrow(_count(least_count, buckets), "lang string, phrase string, size int, n long")
    counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count).write.parquet(f"{folder}/counts")
    return spark.read.parquet(f"{folder}/counts"), totals


def collocations(docs: DataFrame, least_count: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two or three words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase that occurs ``a`` times is cut in two parts that occur ``l`` and
    ``r`` times, and scores ``1000000 * a * a / (l * r)``, rounded down; the cut
    with the lowest score counts, and of several the first. ``n`` is the
    language's number of words. A pair is left out if some longer phrase with
    it occurs at least half as often. Ties go to the more frequent phrase, then
    by the phrase itself. See :func:`phrase_counts` for how texts are read;
    other columns are ignored.
    """
    counts, totals = phrase_counts(docs, least_count)
    first, last = F.substring_index("phrase", " ", 1), F.substring_index("phrase", " ", -1)
    both, behind = F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)
    cut = F.struct(F.lit(1).alias("k"), first.alias("left"), F.when(F.col("size") == 2, last).otherwise(behind).alias("right"))
    later = F.struct(F.lit(2).alias("k"), both.alias("left"), last.alias("right"))
    phrases = counts.where("size > 1").withColumnRenamed("n", "a")
    cuts = phrases.select("lang", "phrase", "size", "a", F.inline(F.when(F.col("size") == 2, F.array(cut)).otherwise(F.array(cut, later))))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr("(1000000BD * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0))) div (cast(l as decimal(15, 0)) * cast(r as decimal(15, 0)))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).groupBy("lang", "phrase", "size", "a").agg(weakest)
    longer = phrases.where("size = 3").select("lang", F.explode(F.array(both, behind)).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where((F.col("size") == 3) | F.col("longer").isNull() | (100 * F.col("longer") < INSIDE_PERCENT * F.col("a")))
    order = [F.desc("cut.score"), F.desc("a"), F.col("phrase")]
    # The best of a language are among the best of its parts, which many tasks can rank.
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    first_of_parts = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= best)
    ranked = first_of_parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of all documents, by language."""
    return collocations(table(spark, data_dir, "documents"))
