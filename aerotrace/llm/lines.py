"""Removing runs of lines that an earlier document already has, by sorting suffixes.

All documents' lines form one sequence of line numbers. Its suffixes are sorted by their first
line, then by the first two, three and so on: the rank of a longer prefix is that of the pair of
ranks of the two overlapping prefixes that make it up. Suffixes that share a rank are an interval
of the suffix array with that longest common prefix, so they start the same run of lines. Short
runs count if they have many words or are whole documents. Suffixes alone with their prefix drop
out at once, and sorting ends at the length from which all runs are removed, since the order
beyond it can't change them; longer runs are chains of overlapping ones.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrace.llm.words import PLAIN_WORD
from aerotrace.sources.storage import WorkTables

#: Runs of so many lines, or of fewer with so many words, are removed.
MIN_LINES, MIN_WORDS = 3, 50
_NO_ID = -(1 << 63)


def _ranked(tables: WorkTables, suffixes: DataFrame, *prefix: str) -> DataFrame:
    """``suffixes`` whose ``prefix`` others share, with its rank in sort order."""
    shared = suffixes.groupBy(*prefix).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*prefix)
    # ids rise along the sorted partitions, so they keep the order without counting it out
    ordered = shared.repartitionByRange(*prefix).sortWithinPartitions(*prefix)
    ranks = tables.write(ordered.withColumn("rank", F.monotonically_increasing_id()))
    return tables.write(suffixes.join(ranks, list(prefix)).select("document", "place", "line", "last", "words", "last_words", "n_lines", "rank"))


def _later(tables: WorkTables, suffixes: DataFrame) -> DataFrame:
    """The runs that an earlier one of the same rank precedes."""
    # written first, so that the join can divide the rows of a frequent rank
    earliest = tables.write(suffixes.groupBy("rank").agg(F.min(F.struct("document", "place")).alias("first")))
    return suffixes.join(earliest, "rank").where(F.struct("document", "place") != F.col("first")).select("document", "line", "last")


def _documents(docs: DataFrame) -> DataFrame:
    """``docs`` with ``document``, which orders them by id (null first) and then by text."""
    order = F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), F.xxhash64("text").alias("text"))
    return docs.withColumn("document", order)


def repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """(document, line, last): every stretch of lines, from ``line`` to ``last``, that repeats
    lines of an earlier place: ``min_lines`` of them, fewer with ``min_words`` words in all, or
    all lines of an earlier document that are also all of this one. Lines without a word neither
    count nor break a run. ``docs`` has ``document`` and ``text``; equal documents count as one."""
    tables = WorkTables(docs.sparkSession, "lines")
    line = lambda x, i: F.when(
        x.rlike(r"[^\x20\x09-\x0D]"), F.struct(F.xxhash64(x).alias("id"), i.alias("line"), F.regexp_count(x, F.lit(PLAIN_WORD)).cast("long").alias("words"))
    )
    lines = F.filter(F.transform(F.split("text", "\n"), line), lambda x: x.isNotNull())
    first = (
        docs.select("document", lines.alias("lines"))
        .select("document", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("place", "at"))
        .select("document", "place", F.col("at.line"), F.col("at.line").alias("last"), F.col("at.words"), F.col("at.words").alias("last_words"), "n_lines", F.col("at.id"))
    )
    single = tables.write(first.dropDuplicates(["document", "place"]))
    suffixes, length = _ranked(tables, single, "id"), 1
    tables.drop(single)
    found = []
    while length < min_lines:
        # equal runs have equally many words: either all of a rank have enough, or only whole documents stay
        whole = (F.col("place") == 0) & (F.col("n_lines") == length)
        found.append(tables.write(_later(tables, suffixes.where((F.col("words") >= min_words) | whole))))
        later = suffixes.select(
            "document", (F.col("place") - 1).alias("place"), F.col("last").alias("end"), F.col("last_words").alias("more"), F.col("rank").alias("then")
        )
        halves = suffixes.withColumnRenamed("rank", "now").join(later, ["document", "place"])
        halves = halves.withColumns({"last": F.col("end"), "words": F.col("words") + F.col("more"), "last_words": F.col("more")})
        shorter, suffixes = suffixes, _ranked(tables, halves, "now", "then")
        tables.drop(shorter)
        length += 1
    return reduce(DataFrame.unionByName, found, _later(tables, suffixes))


def remove_repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with ``text`` less the lines of every run of ``min_lines`` or ``min_words`` or
    more that an earlier document or place has, and less all lines of a document that an earlier
    one equals; and with n_lines and n_removed (replaced if present).

    A document is earlier if its doc_id is smaller (null first). Null and empty texts stay, and
    equal rows lose the same lines.
    """
    rows = _documents(docs.select(F.struct(*[c for c in docs.columns if c not in ("n_lines", "n_removed")]).alias("_row"), "doc_id", "text"))
    runs = repeated_runs(rows.select("document", "text"), min_lines, min_words)
    gone = runs.groupBy("document").agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("line", "last")))).alias("gone"))
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("gone"))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n"))
    joined = rows.join(gone, "document", "left").withColumn("_lines", lines).withColumn("_kept", text)
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    return joined.select(
        *[F.col("_kept").alias("text") if c == "text" else F.col("_row")[c].alias(c) for c in names],
        F.coalesce(F.size("_lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without runs of lines that earlier documents have."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_runs(docs)
