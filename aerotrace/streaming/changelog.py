"""A keyed table on plain Parquet that streaming jobs upsert through ``foreachBatch``.

Each micro-batch writes its rows into its own ``batch_id=<n>`` partition with dynamic
partition overwrite, so a batch replayed after a failure replaces exactly what it wrote
before. The current table is, per key, the row of the highest batch. Derived counters are
kept as delta logs in the same layout: a batch that revises a key writes -1 for the group
of its previous value and +1 for the new one, and the counter is the sum of deltas.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType


class KeyedChangelog:
    def __init__(self, spark: SparkSession, path: str, key, schema: StructType):
        self.spark = spark
        self.path = path
        self.key = [key] if isinstance(key, str) else list(key)
        self.schema = schema
        self.stored_schema = StructType(list(schema.fields) + [StructField("batch_id", LongType())])

    def create(self) -> "KeyedChangelog":
        """Make the (empty) table folder so readers never see a missing path."""
        self.spark.createDataFrame([], self.stored_schema).write.mode("append").partitionBy("batch_id").parquet(self.path)
        return self

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        (
            rows.select(*[f.name for f in self.schema.fields])
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path)
        )

    def history(self, before_batch=None) -> DataFrame:
        df = self.spark.read.schema(self.stored_schema).parquet(self.path)
        if before_batch is not None:
            df = df.where(F.col("batch_id") < F.lit(before_batch))
        return df

    def current(self, before_batch=None) -> DataFrame:
        """Per key the row written by the highest batch (below ``before_batch`` if given)."""
        cols = [f.name for f in self.schema.fields if f.name not in self.key]
        best = F.max(F.struct(F.col("batch_id"), F.struct(*[F.col(c) for c in cols]).alias("_r"))).alias("_b")
        return self.history(before_batch).groupBy(*self.key).agg(best).select(*self.key, "_b._r.*")


DELTA_FIELD = StructField("delta", IntegerType())


class DeltaLog:
    """Counts per group, kept as +1/-1 deltas per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, group_schema: StructType):
        self.spark = spark
        self.path = path
        self.groups = [f.name for f in group_schema.fields]
        self.log = KeyedChangelog(spark, path, self.groups, StructType(list(group_schema.fields) + [DELTA_FIELD]))

    def create(self) -> "DeltaLog":
        self.log.create()
        return self

    def write_batch(self, previous: DataFrame, current: DataFrame, batch_id: int) -> None:
        deltas = previous.select(*self.groups, F.lit(-1).alias("delta")).unionByName(
            current.select(*self.groups, F.lit(1).alias("delta"))
        ).groupBy(*self.groups).agg(F.sum("delta").cast("int").alias("delta")).where(F.col("delta") != 0)
        self.log.write_batch(deltas, batch_id)

    def totals(self, name: str = "count") -> DataFrame:
        return (
            self.log.history()
            .groupBy(*self.groups)
            .agg(F.sum("delta").cast("long").alias(name))
            .where(F.col(name) > 0)
        )
