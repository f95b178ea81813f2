"""Where jobs keep checkpoints and intermediate tables.

Stream checkpoints, stream sinks and lineage cuts of iterative jobs must live on storage
that every executor and a restarted driver can reach: the folder the cluster names in
``spark.checkpoint.dir`` (or the one set with ``SparkContext.setCheckpointDir``). A local
session without either gets a fresh folder of its own; on a cluster a missing setting is an
error, since each machine would write to its own disk.
"""

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="aerotrace-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/aerotrace/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet into a new folder under the shared checkpoint root and return
    the table read back, so its plan starts at the files.

    Iterative jobs call this every few rounds so plans stay small and a lost executor
    recomputes from the last written round, not from the first. Unlike
    ``DataFrame.checkpoint`` this computes ``df`` once. The folder is left in place, as the
    returned frame reads from it; ``WorkTables`` also removes tables that are done with.
    """
    return WorkTables(df.sparkSession, "lineage").write(df)


def finished_or_written(spark: SparkSession, folder: str, table: Callable[[], DataFrame]) -> DataFrame:
    """The Parquet table that an earlier run finished under ``folder``, else that of ``table()``, written there.

    Every attempt writes to a new folder of its own, so what a stopped run left behind is neither
    read nor touched.
    """
    sc = spark.sparkContext
    marks = sc._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/*/_SUCCESS")
    finished = marks.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(marks)
    if finished:
        return spark.read.parquet(finished[0].getPath().getParent().toString())
    rows, path = table(), f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class WorkTables:
    """Intermediate Parquet tables of one run, in a fresh folder under the checkpoint root."""

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._root = fresh_work_dir(spark, job)
        self._paths: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` once and return it read back."""
        path = f"{self._root}/{len(self._paths)}"
        writer = df.write.mode("errorifexists")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete the files of tables that this object wrote and nothing reads any more."""
        sc = self._spark.sparkContext
        for table, path in self._paths:
            if any(table is t for t in tables):
                folder = sc._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)
