"""Shards of nearly equal size by sampled splitters.

Documents are ordered by a fingerprint of their text, so equal texts lie together, and this
order is cut into many short ranges at a sample of keys drawn in proportion to size. Ranges
that turn out too full (a large group of copies, say) are cut again, by document id within a
text. Texts that take several ranges are placed first, each in one shard unless it is larger than
a shard. The other ranges then fill up one shard after the other.
"""

from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotrace.sources.storage import WorkTables

#: Ranges per shard, which bounds how far sizes of shards lie apart, and the driver's list.
RANGES = 128
_LOWEST = -(1 << 63)


def _with_ranges(keyed: DataFrame, splitters: list[tuple[int, int]]) -> DataFrame:
    """``keyed`` with the number of splitters at or below each row's (text_key, id_key)."""

    texts = np.array([t for t, _ in splitters], np.int64)

    @F.pandas_udf("int")
    def range_of(text_key: pd.Series, id_key: pd.Series) -> pd.Series:
        found = np.searchsorted(texts, text_key, "right").astype(np.int32)
        # only texts with splitters of their own need their ids compared
        for i in np.flatnonzero(np.searchsorted(texts, text_key, "left") < found):
            found[i] = bisect_right(splitters, (text_key[i], id_key[i]))
        return pd.Series(found)

    return keyed.withColumn("range", range_of("text_key", "id_key"))


def _sample(keyed: DataFrame, every: float) -> list[tuple[int, int]]:
    """Keys drawn with probability size / ``every``, by a hash of the row."""
    draw = F.pmod(F.xxhash64("id_key", "text_key", F.lit(7)), F.lit(1 << 52)) / float(1 << 52)
    return [tuple(r) for r in keyed.where(draw * every < F.col("size")).select("text_key", "id_key").distinct().collect()]


def shard_ranges(keyed: DataFrame, shards: int, ranges: int = RANGES) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
    """Splitters of the key order, and for each range between them its (range, shard,
    first slot). ``keyed`` has text_key, id_key and size.

    About ``ranges`` keys per shard are sampled. A range with over twice the usual size beside
    its largest row is cut again, so a hot text spreads over as many ranges as it needs.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    every = max(1.0, total / (shards * ranges))
    splitters = sorted({(text, _LOWEST) for text, _ in _sample(keyed, every)})
    finer = every
    while True:
        sizes = _with_ranges(keyed, splitters).groupBy("range").agg(
            F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"), F.min(F.struct("text_key", "id_key")).alias("low"),
            F.max(F.struct("text_key", "id_key")).alias("high"), F.max("size").alias("largest"),
        ).orderBy("range").collect()
        full = [r["range"] for r in sizes if r["size"] - r["largest"] > 2 * every and r["low"] != r["high"]]
        if not full:
            break
        inside = _with_ranges(keyed, splitters).where(F.col("range").isin(full))
        # the draw is a fixed one, so only a finer one finds new keys
        finer /= 2
        found = set(_sample(inside, finer)) | {tuple(r["high"]) for r in sizes if r["range"] in set(full)}
        splitters = sorted({*splitters, *found, *((text, _LOWEST) for text, _ in found)})
    shard_of = _placed([(r["range"], r["size"], r["low"][0], r["high"][0]) for r in sizes], shards)
    placed, slots = [], [0] * shards
    for r in sizes:
        shard = shard_of[r["range"]]
        placed.append((r["range"], shard, slots[shard]))
        slots[shard] += r["n"]
    return splitters, placed


def _placed(ranges: list[tuple[int, int, int, int]], shards: int) -> dict[int, int]:
    """The shard of each range, given as (range, size, first text, last text) in key order."""
    mean = sum(size for _, size, _, _ in ranges) / shards
    blocks: list[list[tuple[int, int]]] = []
    last = None
    for number, size, low, high in ranges:
        if last is None or low != last:
            blocks.append([])
        blocks[-1].append((number, size))
        last = high
    weight = lambda block: sum(size for _, size in block)
    together = [b for b in blocks if len(b) > 1 and weight(b) <= mean]
    single = sorted(r for b in blocks if len(b) == 1 or weight(b) > mean for r in b)
    shard_of, load = {}, [0] * shards
    for block in sorted(together, key=weight, reverse=True):
        shard = load.index(min(load))
        shard_of |= {number: shard for number, _ in block}
        load[shard] += weight(block)
    shard, done, room = 0, 0, mean - load[0]
    for number, size in single:
        while shard < shards - 1 and done + size / 2 > room:
            shard += 1
            room += mean - load[shard]
        shard_of[number] = shard
        done += size
    return shard_of


def _keyed(docs: DataFrame) -> DataFrame:
    """Sizes are UTF-8 bytes of the text plus 16 for the row, so empty texts count too."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    id_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LOWEST))
    return docs.withColumns({"size": size, "text_key": F.xxhash64("text"), "id_key": id_key})


def _assigned(keyed: DataFrame, splitters, placed) -> DataFrame:
    """``keyed`` with shard and slot."""
    ranges = keyed.sparkSession.createDataFrame(placed, "range int, shard int, first_slot long")
    place = F.row_number().over(Window.partitionBy("range").orderBy("text_key", "id_key"))
    return (
        _with_ranges(keyed, splitters)
        .withColumn("_place", place)
        .join(ranges, "range")
        .withColumn("slot", F.col("first_slot") + F.col("_place") - 1)
        .drop("range", "first_slot", "_place")
    )


def into_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its
    shard without gaps from 0 (columns of these names are replaced).

    Shards hold nearly equal bytes. Equal texts share a shard unless there are too many of
    them. Equal rows, null ids and null texts get places like any other row.
    """
    keys = ("doc_id", "text")
    light = WorkTables(docs.sparkSession, "sharding").write(_keyed(docs.select(*keys)).select("text_key", "id_key", "size"))
    splitters, placed = shard_ranges(light, shards)
    rows = _keyed(docs.select(F.struct(*[c for c in docs.columns if c not in ("shard", "slot")]).alias("_row"), *keys))
    return _assigned(rows.drop(*keys), splitters, placed).select("_row.*", "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In which of 40 shards, and where in it, every document is stored."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    keyed = _keyed(docs.select("doc_id", "text")).withColumn("text_crc32", crc).drop("text")
    light = WorkTables(spark, "sharding").write(keyed)
    return _assigned(light, *shard_ranges(light, 40)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
