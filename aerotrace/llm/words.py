"""Words of texts: as Spark columns, and as arrays over Arrow batches for Python tasks."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Runs of anything but ASCII white space.
PLAIN_WORD = r"[^\x20\x09-\x0D]+"
#: Runs of digits, lower-case ASCII letters and non-ASCII characters.
FOLDED_WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"

#: The two characters outside ASCII whose lower case holds an ASCII letter.
_TURN_ASCII = "\u0130\u212a"
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def plain_words(text: Column) -> Column:
    """The white-space separated words of ``text``; none for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PLAIN_WORD), F.lit(0))


def folded_words(text: Column) -> Column:
    """Words of ``text`` in lower case without ASCII punctuation; none for null. Characters
    outside ASCII belong to words and never turn into ASCII letters."""
    kept = F.translate(F.coalesce(text, F.lit("")), _TURN_ASCII, "\u0131\u0138")
    plain = F.when(text.contains(_TURN_ASCII[0]) | text.contains(_TURN_ASCII[1]), kept).otherwise(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(F.lower(plain), F.lit(FOLDED_WORD), F.lit(0))


class Words(NamedTuple):
    """The words of several texts, one text after the other."""

    starts: np.ndarray  #: index of each text's first word, and the number of words at the end
    codes: np.ndarray  #: each word's place in ``vocabulary``
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        own = [xxhash.xxh3_64_intdigest(w) for w in self.vocabulary.cast(pa.binary()).to_pylist()]
        return np.array(own, np.uint64)[self.codes]

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def text_slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices with about ``max_bytes`` of ``text`` (one text at
    least), which bounds the memory of a task; nulls become empty texts."""
    for batch in batches:
        at = batch.schema.get_field_index("text")
        ends = np.cumsum(pc.binary_length(batch.column(at)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            rows = batch.slice(first, last - first)
            yield rows.set_column(at, batch.schema.field(at), rows.column(at).fill_null(""))
            first = last
            # workers wait for further tasks, and would keep what this one used
            pa.default_memory_pool().release_unused()


#: A-Z lower-cased, and blanks for the other ASCII characters that are in no folded word.
_FOLDS = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())


def _folded(texts: pa.Array) -> pa.Array:
    """``texts`` with every byte replaced as in ``_FOLDS``. A slice may share the data of a whole
    batch, of which only its own part is read."""
    _, offsets, data = texts.buffers()
    if data is None or not len(texts):
        return texts
    bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    own = bytes(memoryview(data)[bounds[0] : bounds[-1]]).translate(_FOLDS)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(bounds - bounds[0]), pa.py_buffer(own))


def split_texts(texts: pa.Array, folded: bool = False) -> Words:
    """Words of non-null ``texts``: those of ``plain_words``, or of ``folded_words``."""
    lists = pc.ascii_split_whitespace(_folded(texts) if folded else texts)
    flat = lists.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    coded = flat.filter(real).dictionary_encode()
    return Words(before[offsets], coded.indices.to_numpy(zero_copy_only=False), coded.dictionary)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, each value to its own."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive word hashes, by their first word. Windows
    that span two texts are included; callers pass over them."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    powers = np.cumprod(np.full(len(hashes), _ODD))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mixed((sums[width:] - sums[:n]) * np.cumprod(np.full(n, _ODD_INVERSE)))


def as_long(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit values as Spark's signed ones."""
    return pa.array(values.view(np.int64))
