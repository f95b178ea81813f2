"""Replacing whole tables of the catalog in one commit."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def publish_table(spark: SparkSession, name: str, rows: DataFrame, root: str, partition_by: str | None = None) -> None:
    """Make ``rows`` the content of the catalog table ``name`` (``rows`` may read from that table).

    The rows are written to a new folder under ``root``. Then the table's location is switched
    there in a single catalog change, so a run that fails before it leaves the old table as it
    was, and readers see either all old or all new rows. Earlier folders stay, for readers that are
    still at work; drop them by your own rules.
    """
    folder = f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"
    writer = rows.write.mode("errorifexists")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(folder)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        return
    # partitions are found in the folder, not listed in the catalog, where each would need a change of its own
    listed = "spark.sql.hive.manageFilesourcePartitions"
    before = spark.conf.get(listed)
    spark.conf.set(listed, "false")
    try:
        fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields]
        parts = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
        spark.sql(f"CREATE TABLE {name} ({', '.join(fields)}) USING PARQUET {parts} LOCATION '{folder}'")
    finally:
        spark.conf.set(listed, before)
