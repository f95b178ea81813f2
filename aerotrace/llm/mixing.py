"""Mixing sources of documents to target weights by repeating or thinning their documents."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotrace.llm.words import PLAIN_WORD
from aerotrace.sources.storage import WorkTables

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
#: Hash seeds tried per source for the last, partial repetition.
SEEDS = 32


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size) with each source's ``target``.

    Sources in code-point order, null last, take ``weights`` in turn and share the sum of all
    sizes. A target stops at ``most`` times its source's size, and what that leaves goes to
    the other sources by weight: every target is min(most * size, level * weight) for the one
    ``level`` at which they add up.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = (
        sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", weight.cast("double"))
        .withColumn("most", (most * F.col("source_size")).cast("double"))
    )
    # the sources that reach their bound come first in this order
    before = Window.orderBy(F.col("most") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything)
    left = total - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    others = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levelled = sources.withColumn("level", left / others)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most") * (1 + 1e-12), F.col("level"))
    return levelled.withColumn("level", F.max(fits).over(everything)).select(
        "source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target")
    )


def _draw(row_hash: Column, seed: int | Column) -> Column:
    """A number from 0 to 1 that only the row and the seed decide."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.pmod(F.xxhash64(row_hash, seed), F.lit(1 << 52)) / float(1 << 52)


def repetitions(docs: DataFrame, **options) -> DataFrame:
    """Per source how its documents repeat: ``whole`` times each, and once more where a draw
    with ``seed`` falls below ``part``; with source_size and target.

    ``docs`` has source, size and row_hash. Each document's last copy is a draw with
    probability ``part``; of ``SEEDS`` seeds every source takes the one whose words add up
    nearest to its target, so that long documents don't carry small sources off it.
    """
    targets = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), **options)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = (
        targets.withColumn("whole", F.floor(rate + 1e-9))
        .withColumn("part", F.greatest(F.lit(0.0), rate - F.col("whole")))
        .withColumnRenamed("source", "_source")
    )
    drawn = docs.join(rates, F.col("source").eqNullSafe(F.col("_source"))).groupBy(*rates.columns).agg(
        *[F.sum(F.when(_draw(F.col("row_hash"), k) < F.col("part"), F.col("size")).otherwise(0)).alias(f"s{k}") for k in range(SEEDS)]
    )
    off = lambda k: F.abs(F.col(f"s{k}") - F.col("part") * F.col("source_size"))
    best = reduce(F.least, [F.struct(off(k).alias("off"), F.lit(k).alias("seed")) for k in range(SEEDS)])
    return drawn.select(*rates.columns, best["seed"].alias("seed"))


def copies(row_hash: Column) -> Column:
    """How often the mix holds a document, by the columns of ``repetitions``."""
    return F.col("whole") + (_draw(row_hash, F.col("seed")) < F.col("part")).cast("long")


def _sized(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumns(
        {"size": F.regexp_count(text, F.lit(PLAIN_WORD)).cast("long"), "row_hash": F.xxhash64("doc_id", "text")}
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row as often as the mix holds it, none or several times.

    Rows keep their columns. A null source is a source of its own, null and empty texts have
    no size and repeat like the rest of their source, and equal rows repeat alike.
    """
    sized = _sized(docs.select("doc_id", "text", "source")).drop("text")
    tables = WorkTables(docs.sparkSession, "mixing")
    rates = tables.write(repetitions(tables.write(sized), **options))
    rows = docs.select(F.struct("*").alias("_row"), "source", F.xxhash64("doc_id", "text").alias("row_hash"))
    times = rows.join(rates, F.col("source").eqNullSafe(F.col("_source"))).withColumn("n", copies(F.col("row_hash")))
    return times.where("n > 0").select("_row", F.explode(F.sequence(F.lit(1), "n"))).select("_row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a training mix with weighted sources."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    tables = WorkTables(spark, "mixing")
    sized = tables.write(_sized(docs).drop("text"))
    rates = tables.write(repetitions(sized))
    return (
        sized.join(rates, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", copies(F.col("row_hash")))
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
    )
