"""Finding benchmark texts in training documents with a positional inverted index.

The index is a table of segments. A segment covers a few megabytes of documents and lists, for
each word, the places where it stands. A phrase is looked up from its rarest word on: those
places, less the word's offset in the phrase, are the possible starts, and each further word
keeps the starts that its own places confirm; all phrases of a block of items go together. Segments are searched independently, so no word
however frequent gathers in one task, and the index serves any number of test sets.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrace.llm.filters import may_be_among
from aerotrace.llm.words import split_texts, text_slices
from aerotrace.sources.storage import WorkTables

WINDOW = 10
#: Characters of test items searched at a time, which bounds what every task is sent.
BLOCK_CHARS = 10_000_000
#: Windows and possible starts that a task holds at a time; any numbers give the same matches.
MOST_WINDOWS, MOST_STARTS = 1 << 16, 1 << 18
_SEGMENT_BYTES = 2 << 20
SEGMENT_SCHEMA = "documents struct<doc_id: array<bigint>, text_key: array<bigint>>, starts binary, words binary, word_starts binary, places binary"
HIT_SCHEMA = "doc_id long, text_key long, n_words long, start int, length int, item_id string, exact boolean"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segment of every few megabytes of documents (doc_id, text, text_key), one in each batch."""
    for rows in text_slices(batches, _SEGMENT_BYTES):
        words = split_texts(rows.column("text"), folded=True)
        hashes = words.hashes()
        order = np.argsort(hashes, kind="stable")
        found, first = np.unique(hashes[order], return_index=True)
        blobs = [words.starts.astype("<i4"), found, np.append(first, len(order)).astype("<i4"), order.astype("<i4")]
        documents = pa.array([{k: rows.column(k).to_pylist() for k in ("doc_id", "text_key")}], pa.struct([(k, pa.list_(pa.int64())) for k in ("doc_id", "text_key")]))
        yield pa.RecordBatch.from_arrays(
            [documents, *[pa.array([b.tobytes()], pa.binary()) for b in blobs]], names=["documents", "starts", "words", "word_starts", "places"]
        )


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))


def build_index(docs: DataFrame) -> DataFrame:
    """Segments of a positional index over ``docs`` (doc_id, text). Null texts have no words."""
    return _keyed(docs).mapInArrow(_segments, SEGMENT_SCHEMA)


class _Segment:
    """One row of the index, opened for searching. Words go by their numbers in the segment."""

    def __init__(self, row: dict):
        read = lambda name, kind: np.frombuffer(row[name], kind)
        self.starts, self._words = read("starts", "<i4"), read("words", np.uint64)
        self._from, self._places = read("word_starts", "<i4").astype(np.int64), read("places", "<i4")
        self._counts, self._n = np.diff(self._from), len(self._places)
        owners = np.repeat(np.arange(len(self._counts)), self._counts)
        # all lists in one rising row, and turned round: lookups in many lists are one call
        self._lists = owners * self._n + self._places
        self._word_at = np.empty(self._n, np.int64)
        self._word_at[self._places] = owners

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of every word, -1 for those that the segment lacks."""
        if not self._n:
            return np.full(len(hashes), -1)
        found = np.minimum(np.searchsorted(self._words, hashes), len(self._words) - 1)
        return np.where(self._words[found] == hashes, found, -1)

    def matches(self, phrases: np.ndarray, within: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """(phrase, place, exact) for phrases of equal length, one in each row: those whose words
        stand consecutively, and, with ``within`` above 0, stretches of that many words that
        hold them in any order. Both start from every place of a phrase's rarest word."""
        whole = np.flatnonzero((phrases >= 0).all(axis=1))
        order = np.argsort(self._counts[phrases[whole]], axis=1, kind="stable")
        words = np.take_along_axis(phrases[whole], order, axis=1)
        ends = np.cumsum(self._counts[words[:, 0]])
        first = 0
        while first < len(whole):
            last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + MOST_STARTS, "right")))
            n = self._counts[words[first:last, 0]]
            row = np.repeat(np.arange(first, last), n)
            place = self._places[np.repeat(self._from[words[first:last, 0]] - np.cumsum(n) + n, n) + np.arange(n.sum())].astype(np.int64)
            found, at = self._consecutive(words, order, row, place)
            yield whole[found], at, True
            if within:
                found, at = self._together(words, row, place, within)
                yield whole[found], at, False
            first = last

    def _consecutive(self, words, offsets, row, place) -> tuple[np.ndarray, np.ndarray]:
        size = words.shape[1]
        start = place - offsets[row, 0]
        keep = (start >= 0) & (start + size <= self._n)
        for k in range(1, size):
            row, start = row[keep], start[keep]
            keep = self._word_at[start + offsets[row, k]] == words[row, k]
        row, start = row[keep], start[keep]
        keep = self.document(start) == self.document(start + size - 1)
        return row[keep], start[keep]

    def _around(self, word: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The last place of every word before ``place`` (or -1), and the first from there on (or past the end)."""
        at = np.searchsorted(self._lists, word * self._n + place)
        before = np.where(at > self._from[word], self._places[np.maximum(at - 1, 0)], -1)
        return before, np.where(at < self._from[word + 1], self._places[np.minimum(at, self._n - 1)], self._n)

    def _together(self, words, row, place, within: int) -> tuple[np.ndarray, np.ndarray]:
        """The last stretch around every place that holds all words of the row, if there is one."""
        document = self.document(place)
        lowest, end = np.maximum(self.starts[document], place - within + 1), self.starts[document + 1]
        for k in range(1, words.shape[1]):
            before, after = self._around(words[row, k], place)
            keep = (before >= lowest) | (after < np.minimum(place + within, end))
            row, place, lowest, end = row[keep], place[keep], lowest[keep], end[keep]
        found = []
        low = place
        while len(row):
            first = low
            for k in range(words.shape[1]):
                before, after = self._around(words[row, k], low)
                # a word that comes too late is only in stretches from its place before on
                first = np.where(after < np.minimum(low + within, end), first, np.minimum(first, before))
            found.append((row[first == low], low[first == low]))
            keep = (first < low) & (first >= lowest)
            row, low, lowest, end = row[keep], first[keep], lowest[keep], end[keep]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (row, low)

    def document(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, places, "right") - 1


def _item_blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[str, str]]]:
    """The test items (id, text) in blocks of bounded size."""
    block, size = [], 0
    for r in items.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        block.append((r["item_id"], r["text"]))
        size += len(r["text"])
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search(spark: SparkSession, block, window: int, within: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds a block of items in segments, for ``mapInArrow``."""
    given = spark.sparkContext.broadcast(block)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = split_texts(pa.array([text for _, text in given.value], pa.string()), folded=True)
        hashes, sizes = vocabulary.hashes(), np.diff(vocabulary.starts)
        lengths = np.minimum(window, sizes)
        n = np.where(sizes > 0, sizes - lengths + 1, 0)
        item = np.repeat(np.arange(len(sizes)), n)
        first = vocabulary.starts[item] + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        names = np.array([name for name, _ in given.value], object)
        # windows of one length at a time, in blocks of bounded size
        blocks = [
            (size, of_size[i : i + MOST_WINDOWS])
            for size in np.unique(lengths[item])
            for of_size in [np.flatnonzero(lengths[item] == size)]
            for i in range(0, len(of_size), MOST_WINDOWS)
        ]
        for batch in batches:
            # a batch may hold all segments of a task, so they are copied one by one
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                segment = _Segment(row)
                numbers, counts = segment.numbers(hashes), np.diff(segment.starts)
                ids, keys = (np.array(row["documents"][k], object) for k in ("doc_id", "text_key"))
                for size, windows in blocks:
                    phrases = numbers[first[windows, None] + np.arange(size)]
                    for found, place, exact in segment.matches(phrases, within if size > 1 else 0):
                        owner = segment.document(place)
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(ids[owner], pa.int64()),
                                pa.array(keys[owner], pa.int64()),
                                pa.array(counts[owner], pa.int64()),
                                pa.array(place - segment.starts[owner], pa.int32()),
                                pa.array(np.full(len(found), size if exact else within), pa.int32()),
                                pa.array(names[item[windows[found]]], pa.string()),
                                pa.array(np.full(len(found), exact)),
                            ],
                            names=["doc_id", "text_key", "n_words", "start", "length", "item_id", "exact"],
                        )

    return hits


def find_items(index: DataFrame, items: DataFrame, window: int = WINDOW, within: int = 2 * WINDOW) -> DataFrame:
    """Where ``items`` (item_id, text) occur in the documents of ``index``.

    One row per match: doc_id and text_key of the document, its n_words, the first word's
    place, the length in words, item_id, and exact. Exact matches are occurrences of
    ``window`` consecutive words of an item, or of all words of a shorter one. The others are
    stretches of ``within`` words that hold the words of a window, or all words of a shorter
    item, in any order: the last such stretch around each place of the rarest word. Items
    without words match nothing.
    """
    spark = index.sparkSession
    tables = WorkTables(spark, "decontaminate")
    found = [tables.write(index.mapInArrow(_search(spark, block, window, within), HIT_SCHEMA)) for block in _item_blocks(items, BLOCK_CHARS)]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], HIT_SCHEMA)


def _contaminated_texts(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """text_key of every text that holds a window of any item word for word. Each segment is
    searched in the task that makes it and then let go, so a task holds one at a time."""
    spark = docs.sparkSession
    tables = WorkTables(spark, "decontaminate")

    def found(block: list[tuple[str, str]]) -> DataFrame:
        search = _search(spark, block, window, within=0)
        return _keyed(docs).mapInArrow(lambda batches: search(_segments(batches)), HIT_SCHEMA).select("text_key").distinct()

    blocks = [tables.write(found(block)) for block in _item_blocks(items, BLOCK_CHARS)]
    return reduce(DataFrame.unionByName, blocks) if blocks else spark.createDataFrame([], "text_key long")


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without those that hold a window of any item word for word. Texts decide, so
    equal texts go together, and null texts stay. Only texts that a filter can't clear are
    exchanged to compare them with the contaminated ones."""
    texts = _contaminated_texts(docs, items, window)
    rows = docs.select(F.struct("*").alias("_row"), F.xxhash64("text").alias("_text"))
    marked = rows.withColumn("_suspect", may_be_among(F.col("_text"), texts, F.col("text_key")))
    cleared = marked.where("_suspect").join(texts, F.col("_text") == F.col("text_key"), "left_anti")
    return marked.where("not _suspect").unionByName(cleared).select("_row.*")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in passages of the benchmark, and of which items;
    ``n_near_items`` counts items met only with their words in another order."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    index = WorkTables(spark, "decontaminate").write(build_index(docs))
    hits = find_items(index, items)
    covered = F.array_distinct(F.flatten(F.collect_set(F.when(F.col("exact"), F.sequence("start", F.col("start") + F.col("length") - 1)))))
    exact, near = F.collect_set(F.when(F.col("exact"), F.col("item_id"))), F.collect_set(F.when(~F.col("exact"), F.col("item_id")))
    found = hits.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.size(covered).cast("long").alias("n_hit"), F.array_sort(exact).alias("items"), F.size(F.array_except(near, exact)).alias("n_near_items")
    )
    return _index_documents(index).join(
        found, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("text_key").eqNullSafe(F.col("_key")), "left"
    ).select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")).cast("binary"), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        F.coalesce("n_near_items", F.lit(0)).alias("n_near_items"),
    )


def _index_documents(index: DataFrame) -> DataFrame:
    """doc_id, text_key and n_words of every indexed document."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.diff(np.frombuffer(row["starts"], "<i4")).astype(np.int64)
                ids, keys = (pa.array(row["documents"][k], pa.int64()) for k in ("doc_id", "text_key"))
                yield pa.RecordBatch.from_arrays([ids, keys, pa.array(sizes)], names=["doc_id", "text_key", "n_words"])

    return index.select("documents", "starts").mapInArrow(listed, "doc_id long, text_key long, n_words long")
