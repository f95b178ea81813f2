"""Short codes for vectors: product quantisation, with nearest entries found by Orchard's search.

Components become whole numbers, so all sums and distances are exact and reruns agree. A vector is
cut into parts, and each part is replaced by the number of the nearest entry of its position's
codebook. Every entry keeps the others sorted by their distance from it. A search walks along the
list of the best entry so far, jumps to the list of any better one, never tries an entry twice, and
stops where the list goes beyond twice the current distance, as nothing further can be nearer.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrace.sources.storage import WorkTables

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components become floor(SCALE * x), at most LIMIT away from 0, which keeps squared distances of
#: vectors with up to 512 components within 64 bits.
SCALE, LIMIT = 256, 1 << 26
#: Vectors that a task works on at a time, which bounds its memory.
_SLICE = 20_000


def usable(vector: Column) -> Column:
    """Whether ``vector`` is an array without null, infinite or undefined components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def _whole(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of whole numbers."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * SCALE), -LIMIT, LIMIT).astype(np.int64).reshape(len(vectors), -1)


class Codebooks:
    """``entries`` by part position, entry and component, ready for searches."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        parts, size, _ = entries.shape
        apart = ((entries[:, :, None] - entries[:, None]) ** 2).sum(axis=-1)
        self._near = np.argsort(apart, axis=-1, kind="stable").reshape(parts * size, size)
        self._apart = np.take_along_axis(apart.reshape(parts * size, size), self._near, axis=-1)
        # searches begin at the entry whose components have the nearest sum
        sums = entries.sum(axis=-1)
        self._by_sum = np.argsort(sums, axis=-1, kind="stable")
        self._sums = np.take_along_axis(sums, self._by_sum, axis=-1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per vector and part the nearest entry, the lower one of equals, and its squared distance."""
        parts, size, width = self.entries.shape
        split = vectors.reshape(-1, parts, width)
        begin = np.empty(split.shape[:2], np.int64)
        for p in range(parts):
            at = np.searchsorted(self._sums[p], split[:, p].sum(axis=1))
            begin[:, p] = self._by_sum[p, np.minimum(at, size - 1)]
        points, entries = split.reshape(-1, width), self.entries.reshape(-1, width)
        base = np.tile(np.arange(parts) * size, len(split))
        best = base + begin.ravel()
        distance = ((points - entries[best]) ** 2).sum(axis=1)
        # those still searching: their number, place in the current list, and what they tried
        open_ = np.arange(len(points))
        place = np.zeros(len(points), np.int64)
        tried = np.zeros((len(points), size), bool)
        tried[open_, best - base] = True
        while len(open_):
            now = best[open_]
            going = (place < size) & (self._apart[now, np.minimum(place, size - 1)] <= 4 * distance[open_])
            open_, place, tried, now = open_[going], place[going], tried[going], now[going]
            next_ = self._near[now, place]
            place += 1
            new = np.flatnonzero(~tried[np.arange(len(open_)), next_])
            tried[new, next_[new]] = True
            who, entry = open_[new], base[open_[new]] + next_[new]
            found = ((points[who] - entries[entry]) ** 2).sum(axis=1)
            better = (found < distance[who]) | ((found == distance[who]) & (entry < best[who]))
            best[who[better]], distance[who[better]] = entry[better], found[better]
            place[new[better]] = 0
        return (best - base).reshape(-1, parts), distance.reshape(-1, parts)

    def decode(self, code: str) -> np.ndarray:
        """The vector that ``code`` stands for."""
        return np.concatenate([self.entries[p, i] for p, i in enumerate(bytes.fromhex(code))]) / SCALE

    def sha256(self) -> str:
        """Digest of all components, comma-joined by part, entry and place."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks for ``vectors`` (``vec_id``, ``embedding``; usable ones only), by k-means from the
    ``entries`` smallest ids. Every round assigns all vectors; the driver gets only the sums per
    entry. An entry becomes its parts' mean, rounded down, and stays if it has none. Null if there
    are no vectors."""
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).toArrow().column("embedding").combine_chunks()
    if not len(first):
        return None
    start = _whole(first)
    if start.shape[1] % parts:
        raise ValueError(f"{start.shape[1]} components can't be cut into {parts} equal parts")
    books = Codebooks(start.reshape(len(start), parts, -1).transpose(1, 0, 2))

    for _ in range(rounds):
        used = books

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros(used.entries.shape[:2], np.int64), np.zeros(used.entries.shape, np.int64)
            for batch in batches:
                for at in range(0, batch.num_rows, _SLICE):
                    rows = _whole(batch.column(0).slice(at, _SLICE))
                    nearest, _ = used.nearest(rows)
                    which = (np.arange(parts), nearest)
                    np.add.at(counts, which, 1)
                    np.add.at(sums, which, rows.reshape(len(rows), parts, -1))
            flat = np.concatenate([counts[..., None], sums], axis=-1).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], names=["at", "total"])

        added = vectors.select("embedding").mapInArrow(add_up, "at long, total long").groupBy("at").agg(F.sum("total").alias("total"))
        total = added.orderBy("at").toArrow().column("total").to_numpy().reshape(*books.entries.shape[:2], -1)
        counts, sums = total[..., :1], total[..., 1:]
        books = Codebooks(np.where(counts > 0, sums // np.maximum(counts, 1), books.entries))
    return books


def codes(vector: Column, books: Codebooks) -> Column:
    """The code of ``vector`` (two hexadecimal digits a part) and its ``error``, the squared
    distance from what the code stands for."""

    @F.arrow_udf("code string, error long")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found, errors = [], [np.empty(0, np.int64)]
            for at in range(0, len(batch), _SLICE):
                nearest, distance = books.nearest(_whole(batch.slice(at, _SLICE)))
                found += [row.tobytes().hex() for row in nearest.astype(np.uint8)]
                errors.append(distance.sum(axis=1))
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(np.concatenate(errors))], ["code", "error"])

    return encode(vector)


def compress_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, Codebooks | None]:
    """``vectors`` (``vec_id``, ``embedding`` and any others) with ``code`` and ``error`` (replaced if
    present) in place of ``embedding``, and the codebooks to decode them with.

    Vectors that are null or hold null, infinite or undefined components are left out, and so are
    those of another length than the one with the smallest id. At most 256 ``entries``.
    """
    if entries > 256:
        raise ValueError("codes hold at most 256 entries a part")
    good = vectors.where(usable(F.col("embedding")))
    first = good.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select(F.size("embedding")).head()
    good = good.where(F.size("embedding") == (first[0] if first else 0))
    books = learn_codebooks(good, parts, entries, rounds)
    names = [F.col(c) for c in vectors.columns if c not in ("embedding", "code", "error")]
    if books is None:
        return good.select(*names, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), None
    return good.select(*names, codes(F.col("embedding"), books).alias("_found")).select(*names, "_found.*"), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code every embedding, with the errors of its own and of all embeddings of its label."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    coded, books = compress_vectors(vectors)
    coded = WorkTables(spark, "vector_codes").write(coded)
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["_label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256() if books else None).cast("string").alias("codebooks_sha256")
    )
