"""Token files: all documents' token ids end to end, with Elias-Fano coded document bounds.

A table of token files has one row per block of consecutive documents. ``ids`` is the plain
little-endian array of token ids, two bytes each where the vocabulary allows, which readers
can map without parsing. ``bounds`` codes where each document ends in it in about
2 + log2(ids / documents) bits a document, and finds any bound without decoding the others.
Spark commits the blocks, so files of failed tasks never count.
"""

import os
import re
import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerotrace.llm.word_ids import WordIds
from aerotrace.llm.words import text_slices
from aerotrace.sources.storage import fresh_work_dir

BLOCK_SCHEMA = "part int, block int, start long, first_id long, n_documents long, n_ids long, id_bytes int, doc_ids binary, bounds binary, ids binary"
_HEAD = struct.Struct("<QQB")
_EVERY = 256


class EliasFano:
    """A rising sequence of whole numbers from 0, in near-minimal space.

    The lowest bits of each number are stored as they are. The rest, which rises slowly, is a
    row of bits with a 1 for each number and a 0 for each step up, so the place of the i-th 1
    less i is the i-th number's upper part. ``select`` finds that 1 by counts kept for every
    256 bytes.
    """

    def __init__(self, data: bytes):
        self.n, self.top, self.width = _HEAD.unpack_from(data)
        low_bytes = (self.n * self.width + 7) // 8
        raw = np.frombuffer(data, np.uint8, offset=_HEAD.size)
        self._low, self._high = raw[:low_bytes], raw[low_bytes:]
        ones = np.bitwise_count(self._high)
        ones = np.append(ones.astype(np.int64), np.zeros(-len(ones) % _EVERY, np.int64))
        self._before = np.concatenate([[0], np.cumsum(ones.reshape(-1, _EVERY).sum(axis=1))])

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = np.asarray(values, np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (top // n).bit_length() - 1) if n else 0
        shifts = np.arange(width, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8), bitorder="little")
        high = np.zeros((top >> width) + n, np.uint8)
        high[(values >> np.uint64(width)).astype(np.int64) + np.arange(n)] = 1
        return _HEAD.pack(n, top, width) + low.tobytes() + np.packbits(high, bitorder="little").tobytes()

    def _lows(self, first: int, last: int) -> np.ndarray:
        if not self.width:
            return np.zeros(last - first, np.int64)
        start, end = first * self.width, last * self.width
        bits = np.unpackbits(self._low[start // 8 : (end + 7) // 8], bitorder="little")[start % 8 :][: end - start]
        return bits.reshape(-1, self.width).astype(np.int64) @ (1 << np.arange(self.width, dtype=np.int64))

    def select(self, i: int) -> int:
        """The i-th number."""
        group = int(np.searchsorted(self._before, i, "right")) - 1
        bits = np.unpackbits(self._high[group * _EVERY : (group + 1) * _EVERY], bitorder="little")
        place = group * _EVERY * 8 + int(np.flatnonzero(bits)[i - self._before[group]])
        return (place - i << self.width) + int(self._lows(i, i + 1)[0])

    def all(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))
        return (places - np.arange(self.n) << self.width) + self._lows(0, self.n)


#: Letters, digits and punctuation that ends a word. Apostrophes and the signs of special tokens are
#: no such ends, as the letters beside them may belong to them.
_LETTER, _DIGIT, _MARK = 1, 2, 3
_KINDS = np.zeros(256, np.uint8)
_KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
_KINDS[list(b"0123456789")] = _DIGIT
_KINDS[[c for c in range(0x21, 0x7F) if not _KINDS[c] and c not in b"'<|>"]] = _MARK
_BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def _cut(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each text's first piece, and the number of pieces at the end; and the pieces: words cut at
    digits and between letters and marks, so that fewer are different."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data else np.empty(0, np.uint8)
    ends = ends - ends[0]
    kinds, word = _KINDS[raw], ~_BLANKS[raw]
    first = word.copy()
    before, now = kinds[:-1], kinds[1:]
    first[1:] &= ~word[:-1] | (before == _DIGIT) | (now == _DIGIT) | ((before != now) & (before > 0) & (now > 0))
    heads = ends[:-1][ends[:-1] < ends[1:]]
    first[heads] = word[heads]
    starts = np.flatnonzero(first)
    kept = np.cumsum(word, dtype=np.int32)
    bounds = np.append(kept[starts] - 1, kept[-1:]).astype(np.int64)
    # special tokens are told from ordinary words by their case
    letters = raw[word] if b"<|" in raw.tobytes() else _LOWER[raw[word]]
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(letters)) if len(starts) else pa.array([], pa.large_string())
    return np.searchsorted(starts, ends), pieces


#: Pieces that the tokenizer's normaliser and splitter only lower-case: Latin letters of up to U+00FF,
#: marks, or one digit. The model knows them by the usual printable stand-ins for bytes.
_PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]|[!-&(-/:;=?@\[-`{}~]+").fullmatch
_SHOWN = [c for c in range(256) if 0x20 < c < 0x7F or c > 0xA0 and c != 0xAD]
_STAND_INS = {c: 256 + i for i, c in enumerate(sorted(set(range(256)) - set(_SHOWN)))}


class _WordEncoder:
    """Encodes texts piece by piece, and each different piece once for as long as it is remembered."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer, self._model = tokenizer, tokenizer.model
        self._known = WordIds(self._encode, np.uint32)

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        strange = [p for p in pieces if not _PLAIN(p)]
        found = self._tokenizer.encode(strange, is_pretokenized=True, add_special_tokens=False)
        ends = np.cumsum(np.bincount(np.array(found.word_ids, np.int64), minlength=len(strange))).tolist()
        whole = found.ids
        others = iter([whole[a:b] for a, b in zip([0, *ends], ends)])
        shown = lambda p: p.lower() if p.isascii() else p.lower().encode().decode("latin-1").translate(_STAND_INS)
        ids = [[t.id for t in self._model.tokenize(shown(p))] if _PLAIN(p) else next(others) for p in pieces]
        return np.array([i for own in ids for i in own], np.uint32), np.array([len(own) for own in ids], np.int64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        starts, pieces = _cut(texts)
        ids, each = self._known(pieces)
        return ids, np.diff(np.concatenate([[0], np.cumsum(each)])[starts])


def _encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    found = [e.ids for e in tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
    return np.fromiter((i for ids in found for i in ids), np.uint32), np.array([len(x) for x in found], np.int64)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int, by_word: bool, parts: int | None = None
) -> None:
    """Write the ids of every document of ``docs`` (doc_id, text) and ``end_id`` after each, in
    ascending order of doc_id (null first, repeated ids by text), as token files at ``path``.

    ``tokenizer_json`` is the tokenizer's definition. ``by_word`` encodes each different word once,
    which is right for tokenizers that drop white space and case, take digits one by one and part
    letters from other signs. Otherwise texts are encoded whole. The strings of special tokens
    in a text give their ids. Null and empty texts have the end id alone.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer_json)
    id_bytes = 2 if max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1) <= 1 << 16 else 4

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(definition.value)
        tokenizer.no_truncation()
        done = 0
        # gives the ids of some texts, and how many each text has
        encoded = _WordEncoder(tokenizer) if by_word else partial(_encode_whole, tokenizer)
        for block, rows in enumerate(text_slices(batches)):
            ids, sizes = encoded(rows.column("text"))
            ends = np.cumsum(sizes + 1)
            out = np.full(ends[-1], end_id, f"<u{id_bytes}")
            keep = np.ones(len(out), bool)
            keep[ends - 1] = False
            out[keep] = ids
            doc_ids = rows.column("doc_id").fill_null(-(1 << 63)).to_numpy()
            row = [rows.column("part")[0].as_py(), block, done, int(doc_ids[0]), len(ends), len(out), id_bytes, doc_ids.astype("<i8").tobytes(), EliasFano.encode(ends), out.tobytes()]
            done += len(out)
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, TYPES)], names=NAMES)

    ordered = docs.select(F.col("doc_id").cast("long"), "text")
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        ordered.repartitionByRange(n, "doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(encode, BLOCK_SCHEMA)
        .write.parquet(path)
    )


NAMES = ["part", "block", "start", "first_id", "n_documents", "n_ids", "id_bytes", "doc_ids", "bounds", "ids"]
TYPES = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of token files: doc_id, start (ids of all documents before it), n_tokens
    (with the end id) and ``ids``, its ids as little-endian unsigned 32-bit numbers."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # one row a part, and parts are as many as were asked for when writing
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1) for i in range(batch.num_rows)):
                get = lambda name: row.column(name)[0].as_py()
                ends = EliasFano(get("bounds")).all()
                ids = np.frombuffer(get("ids"), f"<u{get('id_bytes')}").astype("<u4")
                doc_ids = np.frombuffer(get("doc_ids"), "<i8")
                first = np.concatenate([[0], ends[:-1]])
                packed = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(ends), [None, pa.py_buffer(np.concatenate([[0], ends]) * 4), pa.py_buffer(ids)]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids, mask=doc_ids == -(1 << 63)),
                        pa.array(first + get("start")),
                        pa.array(ends - first),
                        packed.cast(pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    placed = blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("base") + F.col("start"))
    return placed.select("start", "id_bytes", "doc_ids", "bounds", "ids").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents into token files and report each document's place in them, as read
    back. ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    path = fresh_work_dir(spark, "token_files")
    write_token_files(docs, path, definition, end_id=1, by_word=True)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
