"""Phrases whose words stand together more often than chance has it, per language.

Phrases are counted twice. First by 32 bits of their hashes, single words, then longer ones whose parts
are frequent: a hash is counted at least as often as any of its phrases, so no frequent phrase is lost,
and sorted hashes take about two bytes each when they are exchanged. Then phrases with a frequent hash are
counted as they are, exactly: tasks know them by a filter of fixed size, which may let some rare
phrases through to the count, and loses none.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotrace.llm.filters import hash_filter, in_filter
from aerotrace.llm.words import mixed, text_slices, window_hashes
from aerotrace.sources.storage import WorkTables

MIN_COUNT, MAX_WORDS, TOP, SCALE = 10, 3, 2000, 1_000_000
#: Each phrase in a longer one that has at least this share (in %) of its count goes.
CONTAINED_PERCENT = 50
#: Ranges of hashes that are counted separately.
PARTS = 1 << 10
#: Hashes that a task gathers before it hands them on.
_GATHERED = 1 << 22
_SLICE_BYTES = 2 << 20

#: What each byte is: part of a word, a blank between words, or the end of a piece.
_WORD, _BLANK, _BREAK = 0, 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[[0x20, 0x09]] = _BLANK
_KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


class _Slice(NamedTuple):
    """The words of several texts, one after the other."""

    codes: np.ndarray  #: each word's place in ``vocabulary``
    piece: np.ndarray  #: the piece that each word stands in
    language: np.ndarray  #: the place of each word's language in ``languages``
    vocabulary: pa.Array
    languages: pa.Array

    def whole(self, n: int) -> np.ndarray:
        """Which of the runs of ``n`` words lie within a piece, by their first word."""
        return self.piece[n - 1 :] == self.piece[: max(0, len(self.piece) - n + 1)]

    def hashes(self, n: int, words: np.ndarray) -> np.ndarray:
        """Hashes of all runs of ``n`` words and their languages."""
        own = np.array([xxhash.xxh3_64_intdigest(x) for x in self.languages.to_pylist()], np.uint64)
        return mixed(window_hashes(words, n) ^ own[self.language[: max(0, len(words) - n + 1)]])

    def word_hashes(self) -> np.ndarray:
        known = [xxhash.xxh3_64_intdigest(w) for w in self.vocabulary.cast(pa.binary()).to_pylist()]
        return np.array(known, np.uint64)[self.codes]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[_Slice]:
    for rows in text_slices(batches, _SLICE_BYTES):
        texts = rows.column("text").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data else np.empty(0, np.uint8)
        ends = ends - ends[0]
        kinds = _KINDS[raw]
        in_word = kinds == _WORD
        first = in_word.copy()
        first[1:] &= ~in_word[:-1]
        # a text's first byte starts a word of its own
        heads = ends[:-1][ends[:-1] < ends[1:]]
        first[heads] = in_word[heads]
        starts = np.flatnonzero(first)
        breaks = np.cumsum(kinds == _BREAK, dtype=np.int32)
        breaks += np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(ends))
        kept = np.cumsum(in_word, dtype=np.int32)
        bounds = np.append(kept[starts] - 1, kept[-1:]).astype(np.int64)
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(_LOWER[raw[in_word]])) if len(starts) else pa.array([], pa.large_string())
        coded = words.dictionary_encode()
        owner = np.searchsorted(ends, starts, "right") - 1
        languages = rows.column("lang").fill_null("und").dictionary_encode()
        yield _Slice(
            coded.indices.to_numpy(zero_copy_only=False),
            breaks[starts],
            languages.indices.to_numpy(zero_copy_only=False)[owner],
            coded.dictionary,
            languages.dictionary,
        )


def _short(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(32)


def _packed(hashes: np.ndarray) -> pa.RecordBatch:
    """(part, steps): 32-bit hashes by range, each as its distance from the one before. Lowest bytes
    come first and highest last, since the higher ones are mostly zero and compress to nothing."""
    hashes = np.sort(hashes)
    ends = np.searchsorted(hashes, np.arange(1, PARTS, dtype=np.uint32) * np.uint32((1 << 32) // PARTS))
    parts = [(i, h) for i, h in enumerate(np.split(hashes, ends)) if len(h)]
    steps = [np.diff(h, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes() for _, h in parts]
    return pa.RecordBatch.from_arrays([pa.array([i for i, _ in parts], pa.int32()), pa.array(steps, pa.binary())], names=["part", "steps"])


def _unpacked(steps: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(steps, np.uint8).reshape(4, -1).T).view("<u4").ravel(), dtype=np.uint32)


def _frequent(docs: DataFrame, n: int, parts: np.ndarray | None, min_count: int) -> np.ndarray:
    """A filter of the short hashes that phrases of ``n`` words have ``min_count`` times or more;
    ``parts`` is the filter for phrases with one word less."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for slice_ in _read(batches):
            words, keep = slice_.word_hashes(), slice_.whole(n)
            if parts is not None and len(keep):
                known = in_filter(parts, _short(slice_.hashes(n - 1, words)))
                keep = keep & known[:-1] & known[1:]
            held.append(_short(slice_.hashes(n, words)[keep]).astype(np.uint32))
            size += len(held[-1])
            if size >= _GATHERED:
                yield _packed(np.concatenate(held))
                held, size = [], 0
        if size:
            yield _packed(np.concatenate(held))

    def count(part: pa.Table) -> pa.Table:
        found, counts = np.unique(np.concatenate([_unpacked(s.as_buffer()) for s in part["steps"]]), return_counts=True)
        return pa.table({"hash": pa.array(found[counts >= min_count].astype(np.int64))})

    frequent = docs.mapInArrow(gather, "part int, steps binary").groupBy("part").applyInArrow(count, "hash long")
    return hash_filter(frequent, F.col("hash"))


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> DataFrame:
    """(lang, phrase, size, f): how often each phrase of up to ``max_words`` words stands in the texts
    of a language, if ``min_count`` times or more; and for size 0 the number of all words.

    ``docs`` has ``text`` and ``lang`` (null: ``und``). Letters A-Z count as a-z. Words end at blanks
    and tabs, and phrases don't go across line ends and the marks ``. , ; : ! ?``.
    """
    docs = docs.select("text", "lang")
    filters: dict[int, np.ndarray] = {}
    for n in range(1, max_words + 1):
        filters[n] = _frequent(docs, n, filters.get(n - 1), min_count)
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_ in _read(batches):
            hashes, size = slice_.word_hashes(), len(slice_.vocabulary)
            total = np.bincount(slice_.language, minlength=len(slice_.languages))
            yield _rows(slice_.languages, pa.array([""] * len(total), pa.large_string()), 0, total)
            for n in range(1, max_words + 1):
                if len(hashes) < n:
                    break
                at = np.flatnonzero(slice_.whole(n) & in_filter(shared.value[n], _short(slice_.hashes(n, hashes))))
                group = slice_.language[at].astype(np.int64)
                for k in range(n):
                    _, first, group, counts = np.unique(group * size + slice_.codes[at + k], return_index=True, return_inverse=True, return_counts=True)
                words = [slice_.vocabulary.take(pa.array(slice_.codes[at[first] + k])) for k in range(n)]
                phrases = pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string())) if n > 1 else words[0]
                yield _rows(slice_.languages.take(pa.array(slice_.language[at[first]])), phrases, n, counts)

    counted = docs.mapInArrow(count, "lang string, phrase string, size int, f long").groupBy("lang", "phrase", "size")
    return counted.agg(F.sum("f").alias("f")).where((F.col("f") >= min_count) | (F.col("size") == 0))


def _rows(languages: pa.Array, phrases: pa.Array, size: int, counts: np.ndarray) -> pa.RecordBatch:
    columns = [languages.cast(pa.string()), phrases.cast(pa.string()), pa.array(np.full(len(counts), size, np.int32)), pa.array(counts.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "size", "f"])


def _words_of(phrase: str, first: str, n: str):
    """``n`` words of ``phrase`` from the word ``first`` (from 0)."""
    return F.expr(f"substring_index(substring_index({phrase}, ' ', {first} + {n}), ' ', -({n}))")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words stand together than
    apart: lang, rank, phrase, a (its count), l and r (counts of its two parts), n (words of the
    language) and score, floor(SCALE * a * a / (l * r)).

    A phrase is judged by the cut into two parts that scores lowest. Phrases that mostly stand in
    a longer one are left out. ``docs`` is as for ``phrase_counts``; null texts have no words.
    """
    tables = WorkTables(docs.sparkSession, "phrases")
    counts = tables.write(phrase_counts(docs, min_count, max_words))
    found = counts.where("size > 1").withColumnRenamed("f", "a")
    part = lambda name, f: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    cuts = (
        found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
        .withColumn("left", _words_of("phrase", "0", "k"))
        .join(part("left", "l"), ["lang", "left"])
        .withColumn("right", _words_of("phrase", "k", "size - k"))
        .join(part("right", "r"), ["lang", "right"])
    )
    wide = lambda c: F.col(c).cast("decimal(16,0)")
    score = F.expr("div(square, product)")
    scored = cuts.withColumns({"square": wide("a") * wide("a") * F.lit(SCALE).cast("decimal(7,0)"), "product": wide("l") * wide("r")})
    best = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    # grouped as the join below needs them, so phrases are exchanged once for both
    judged = scored.groupBy("lang", "phrase").agg(F.max("a").alias("a"), best).select("lang", "phrase", "a", "cut.*").drop("k")

    inner = F.expr(
        "flatten(transform(sequence(2, size - 1), m -> transform(sequence(0, size - m), "
        "s -> substring_index(substring_index(phrase, ' ', s + m), ' ', -m))))"
    )
    within = found.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = judged.join(within, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * CONTAINED_PERCENT)
    )
    # the best of every partition first, so that no task sorts all phrases of a language
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    local = alone.withColumn("part", F.spark_partition_id())
    for groups in (["lang", "part"], ["lang"]):
        local = local.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= top)
    n = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return local.join(n, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
