"""Filters of fixed size for 64-bit hashes, to pass over rows before they are exchanged."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a filter, however many hashes it holds. A fuller one lets more others through as well, and
#: never loses any of its own, so an exact step must follow.
FILTER_BITS = 1 << 26
_BUCKET = 1 << 15


def hash_filter(rows: DataFrame, hashes: Column) -> np.ndarray:
    """A bitmap of all ``hashes`` of ``rows``, built by Spark; the driver gets its 8 MB at most."""
    bit = hashes.bitwiseAND(FILTER_BITS - 1) + 1
    maps = (
        rows.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        .toArrow()
    )
    found = np.zeros((FILTER_BITS // _BUCKET, _BUCKET // 8), np.uint8)
    for bucket, bits in zip(maps.column("bucket").to_pylist(), maps.column("bits").to_pylist()):
        found[bucket - 1] = np.frombuffer(bits, np.uint8)
    return found.ravel()


def in_filter(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``hashes`` may be in the filter; all that are in it, are."""
    bit = hashes & np.uint64(FILTER_BITS - 1)
    return bitmap[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1


def may_be_among(hashes: Column, others: DataFrame, other_hashes: Column) -> Column:
    """False for rows whose 64-bit hash is surely none of ``other_hashes`` of ``others``."""
    bitmap = others.sparkSession.sparkContext.broadcast(hash_filter(others, other_hashes))

    @F.arrow_udf("boolean")
    def test(found: pa.Array) -> pa.Array:
        return pa.array(in_filter(bitmap.value, found.to_numpy(zero_copy_only=False).view(np.uint64)))

    return test(hashes)
