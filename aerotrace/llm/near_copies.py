"""Near copies by BagMinHash: classes of documents whose bags of five-word shingles are alike.

Documents are bags: a shingle that stands twice weighs twice. Equal bags are merged first, so a
group of copies is one node from then on. Every bag gets a signature whose entries agree between
two bags with a probability equal to their weighted Jaccard similarity. Bags that agree in a band
of entries are candidates, and candidates are compared exactly.

First every member of a bucket of candidates is compared with one of them, which joins most
groups of near copies. What then lies outside a bucket's largest class is compared with all of the
bucket, in cells of bounded size that return the classes they link, not the pairs they compared.
"""

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrace.llm.filters import hash_filter, in_filter, may_be_among
from aerotrace.llm.words import as_long, mixed, split_texts, text_slices, window_hashes
from aerotrace.sources.storage import WorkTables

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 32, 8
#: Shingles on each side of a cell of comparisons; any number gives the same classes.
CELL = 1 << 17
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _bags(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of every distinct shingle. A text of fewer than five words is one
    shingle, and one without words has none."""
    words = split_texts(rows.column("text"))
    hashes, sizes = words.hashes(), np.diff(words.starts)
    found, owners = window_hashes(hashes, SHINGLE), words.owners()
    whole = np.arange(len(found)) + SHINGLE <= np.repeat(words.starts[1:], sizes)[: len(found)]
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    alone = [window_hashes(hashes[words.starts[i] : words.starts[i + 1]], int(sizes[i]))[0] for i in short]
    owner = np.concatenate([owners[: len(found)][whole], short])
    found = np.concatenate([found[whole], np.array(alone, np.uint64)])
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return owner[first], found[first], np.diff(np.append(first, len(found)))


def signatures(owner: np.ndarray, shingles: np.ndarray, counts: np.ndarray, n: int, size: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash of ``n`` bags, one row of ``size`` entries each.

    A shingle throws points onto the entries in a Poisson process for each unit of weight, and
    an entry keeps its earliest point. Units are grouped in ranges that double (1, 2, 3-4,
    5-8 ...), with one process for a range that labels each point with its unit; a bag takes
    the points whose unit its count reaches. So bags share the points of the weight they share.
    """
    ranges = np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64) + 1
    at = np.repeat(np.arange(len(counts)), ranges)
    k = np.arange(len(at)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    length = np.where(k > 1, 1 << np.maximum(k - 1, 0), 1)
    before, weight, bag = np.where(k > 0, length, 0), counts[at], owner[at]
    state = mixed(shingles[at] + mixed(k.astype(np.uint64) + np.uint64(1)))
    total = np.bincount(owner, counts, n)
    entries = np.full(n * size, np.inf)
    time = np.zeros(len(at))
    until = np.where(total > 0, size * (np.log(size) + 1) / np.maximum(total, 1), 0)
    waiting = np.arange(len(at))
    while len(waiting):
        live = waiting
        while len(live):
            state[live] += _STEP
            draw = mixed(state[live])
            time[live] -= np.log(((draw >> np.uint64(12)).astype(np.float64) + 0.5) / float(1 << 52)) / length[live]
            place = mixed(draw + _STEP)
            unit = before[live] + 1 + ((place >> np.uint64(32)).astype(np.int64) * length[live] >> 32)
            entry = bag[live] * size + (place & np.uint64(0xFFFFFFFF)).astype(np.int64) % size
            taken = unit <= weight[live]
            np.minimum.at(entries, entry[taken], time[live][taken])
            live = live[time[live] <= until[bag[live]]]
        # bags with an entry that is empty, or later than the times all processes have reached
        open_ = (entries.reshape(n, size).max(axis=1) > until) & (total > 0)
        until[open_] *= 2
        waiting = np.flatnonzero(open_[bag])
    return entries.reshape(n, size)


def _signed(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, row, node (one number for equal bags; null without words), size (the
    number of shingles), bands, and the text in compressed form, as it is shuffled later."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, 2 << 20):
            owner, shingles, counts = _bags(rows)
            n = rows.num_rows
            entries = signatures(owner, shingles, counts, n).view(np.uint64).reshape(n, BANDS, ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS)).copy()
            for r in range(ROWS):
                keys = mixed(keys * _STEP + entries[:, :, r])
            node = np.zeros(n, np.uint64)
            np.add.at(node, owner, mixed(shingles ^ mixed(counts.astype(np.uint64))))
            size = np.bincount(owner, counts, n).astype(np.int64)
            offsets = pa.array(np.arange(n + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    rows.column("text_key"),
                    rows.column("row"),
                    pa.array(node.view(np.int64), mask=size == 0),
                    pa.array(size),
                    pa.ListArray.from_arrays(offsets, as_long(keys.ravel())),
                    pa.array([zlib.compress(t, 3) for t in rows.column("text").cast(pa.binary()).to_pylist()], pa.binary()),
                ],
                names=["doc_id", "text_key", "row", "node", "size", "bands", "packed"],
            )

    return docs.mapInArrow(sign, "doc_id long, text_key long, row long, node long, size long, bands array<long>, packed binary")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, text) of compressed texts, one by one or in groups of about a megabyte."""
    nodes, texts, size = [], [], 0
    made = lambda: pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(texts, pa.string())], names=["node", "text"])
    for batch in batches:
        for node, packed in zip(batch.column("node"), batch.column("packed")):
            nodes.append(node.as_py())
            texts.append(zlib.decompress(packed.as_buffer()).decode())
            size += len(texts[-1])
            if size > 1 << 20:
                yield made()
                nodes, texts, size = [], [], 0
    if nodes:
        yield made()


def _shingle_sets(signed: DataFrame) -> DataFrame:
    """(node, shingles): each bag as a set, the k-th copy of a shingle being an element of its
    own, so that sizes of intersections are those of bags."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(_unpacked(batches), 2 << 20):
            owner, shingles, counts = _bags(rows)
            copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            each = mixed(np.repeat(shingles, counts) + mixed(copy.astype(np.uint64)))
            sizes = np.bincount(owner, counts, rows.num_rows).astype(np.int32)
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([rows.column("node"), pa.ListArray.from_arrays(offsets, as_long(each))], names=["node", "shingles"])

    return signed.select("node", "packed").mapInArrow(listed, "node long, shingles array<long>")


def _packed_texts(signed: DataFrame, candidates: DataFrame) -> DataFrame:
    """(row, packed) of the rows of ``signed`` that ``candidates`` name, and few others. The texts
    of all other rows stay where they are."""
    wanted = signed.sparkSession.sparkContext.broadcast(hash_filter(candidates, F.xxhash64("row")))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = in_filter(wanted.value, batch.column("hash").to_numpy().view(np.uint64))
            yield batch.select(["row", "packed"]).filter(pa.array(found))

    return signed.select("row", F.xxhash64("row").alias("hash"), "packed").mapInArrow(pick, "row long, packed binary")


def _merged(tables: WorkTables, classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """``classes`` (node, class) with the classes of each pair (a, b) made one, under the
    smallest number. Every pass hooks each class to its smallest neighbour."""
    pairs = tables.write(pairs.distinct())
    while True:
        low, high = F.least("a", "b"), F.greatest("a", "b")
        moves = tables.write(pairs.where(low != high).groupBy(high.alias("old")).agg(F.min(low).alias("new")))
        if moves.isEmpty():
            return classes
        now = lambda df, c: df.join(moves.withColumnRenamed("old", c), c, "left").withColumn(c, F.coalesce("new", c)).drop("new")
        classes = tables.write(now(classes, "class").select("node", "class"))
        pairs = tables.write(now(now(pairs, "a"), "b").select("a", "b").where("a != b").distinct())


def _compare_cell(similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Compares the rows of a cell marked ``stray`` with the others. Returns pairs (a, b) of
    classes that join all those with a link between them, fewer than there are classes."""

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        stray, groups = cell["stray"].to_numpy(), cell["class"].to_numpy()
        sizes = cell["shingles"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
        flat = cell["shingles"].combine_chunks().flatten().to_numpy()
        known, codes = np.unique(flat, return_inverse=True)
        ends = np.cumsum(sizes)
        others = np.flatnonzero(~stray)
        pairs, root = [], {c: c for c in groups.tolist()}

        def top(c: int) -> int:
            while root[c] != c:
                root[c] = c = root[root[c]]
            return c

        if len(others):
            other_codes = codes[np.repeat(~stray, sizes)]
            starts = np.cumsum(sizes[others]) - sizes[others]
            marked = np.zeros(len(known), np.int32)
            for i in np.flatnonzero(stray):
                own = codes[ends[i] - sizes[i] : ends[i]]
                marked[own] = 1
                both = np.add.reduceat(marked[other_codes], starts)
                marked[own] = 0
                linked = both >= similarity * (sizes[i] + sizes[others] - both)
                for c in np.unique(groups[others[linked]]).tolist():
                    a, b = top(int(groups[i])), top(c)
                    if a != b:
                        root[a] = b
                        pairs.append((int(groups[i]), c))
        a, b = zip(*pairs) if pairs else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def _cells(placed: DataFrame) -> DataFrame:
    """Deals members of buckets (band, node, size, class) that hold several classes into cells
    (band, i, j): those outside the bucket's largest class, marked ``stray``, meet all others."""
    totals = placed.groupBy("band", "class").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    buckets = (
        totals.groupBy("band")
        .agg(F.max(F.struct("n", "class", "size")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"))
        .where(F.col("main.n") < F.col("n"))
        .select(
            "band",
            F.col("main.class").alias("main"),
            F.least("n", F.ceil(F.col("size") / CELL)).alias("wide"),
            F.least(F.col("n") - F.col("main.n"), F.ceil((F.col("size") - F.col("main.size")) / CELL)).alias("high"),
        )
    )
    dealt = placed.join(buckets, "band")
    number = lambda count: F.pmod(F.xxhash64("node"), F.col(count))
    all_of = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    rows = dealt.select("band", "node", "class", all_of("high").alias("i"), number("wide").alias("j"), F.lit(False).alias("stray"))
    strays = dealt.where("class != main").select(
        "band", "node", "class", number("high").alias("i"), all_of("wide").alias("j"), F.lit(True).alias("stray")
    )
    return rows.unionByName(strays)


def near_copy_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, text_key (a hash of the text) and ``class``, equal for rows whose texts are
    linked by a chain of pairs with at least ``similarity``.

    Texts with the same shingles are in one class, whatever their ids; repeated rows, too. Texts
    without words belong to no class (null). At a similarity of 0.8 a pair shares a band with a
    probability of 99.7 %, of 0.85 with 99.99 %, and larger groups have many such pairs.
    """
    tables = WorkTables(docs.sparkSession, "near_copies")
    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    signed = tables.write(_signed(keyed.withColumn("row", F.monotonically_increasing_id())))
    # copies of a text give equal bags, of which any one serves
    nodes = tables.write(signed.where("node is not null").groupBy("node").agg(*[F.min(c).alias(c) for c in ("row", "size", "bands")]))
    members = nodes.select("node", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("pivot")).where("n > 1")
    members = tables.write(members.join(buckets, "band"))
    candidates = tables.write(nodes.select("node", "row", "size").join(members.select("node").distinct(), "node"))
    # exchanged even if there are few: a task that picked texts and listed shingles would hold two Python workers
    picked = _packed_texts(signed, candidates).join(candidates.hint("merge"), "row")
    sets = tables.write(_shingle_sets(picked))
    both = F.size(F.array_intersect("a_set", "b_set"))
    links = (
        members.where("node != pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
        .join(sets.withColumnsRenamed({"node": "a", "shingles": "a_set"}), "a")
        .join(sets.withColumnsRenamed({"node": "b", "shingles": "b_set"}), "b")
        .where(both >= F.lit(similarity) * (F.size("a_set") + F.size("b_set") - both))
        .select("a", "b")
    )
    classes = _merged(tables, candidates.select("node", F.col("node").alias("class")), links)
    # pivots have met all of their buckets
    rest = members.where("n > 2 and node != pivot").select("band", "node")
    cells = _cells(tables.write(rest.join(classes, "node").join(candidates.select("node", "size"), "node")))
    links = cells.join(sets, "node").groupBy("band", "i", "j").applyInArrow(_compare_cell(similarity), "a long, b long")
    classes = _merged(tables, classes, links)
    return signed.select("doc_id", "text_key", "node").join(classes, "node", "left").select("doc_id", "text_key", F.coalesce("class", "node").alias("class"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every class of near copies, that with the smallest doc_id (null
    last, then by text); of rows with the same id and text, one. Texts without words all stay.
    Only rows that a filter can't clear are exchanged, to drop them or their repeats."""
    classes = near_copy_classes(docs).where("class is not null")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    first = classes.groupBy("class").agg(F.min(order).alias("first")).select("first.doc_id", "first.text_key", F.lit(True).alias("kept"))
    counts = classes.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.count(F.lit(1)).alias("n"))
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    surplus = WorkTables(docs.sparkSession, "near_copies").write(
        counts.join(first, same("doc_id", "_id") & same("text_key", "_key"), "left")
        .select("_id", "_key", F.coalesce("kept", F.lit(False)).alias("kept"), "n")
        .where("not kept or n > 1")
    )
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").cast("long").alias("_doc"), F.xxhash64("text").alias("_text"))
    may_be_in = lambda only: may_be_among(F.xxhash64("_doc", "_text"), only, F.xxhash64("_id", "_key"))
    met = lambda some, only, how: some.join(only, same("_doc", "_id") & same("_text", "_key"), how)
    marked = rows.withColumn("_suspect", may_be_in(surplus))
    once = marked.where("not _suspect").unionByName(met(marked.where("_suspect"), surplus, "left_anti")).drop("_suspect")
    repeats = surplus.where("kept")
    repeated = met(rows.where(may_be_in(repeats)), repeats, "left_semi").dropDuplicates(["_doc", "_text"])
    return once.unionByName(repeated).select("_row.*")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies of every document, named by its smallest doc_id, and how many
    documents it has. Documents without words are classes of their own."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    classes = WorkTables(spark, "near_copies").write(near_copy_classes(docs))
    named = classes.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return classes.join(named, "class", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_size", F.lit(1).cast("long")).alias("class_size")
    )
