"""Batch pipelines that write: feed to reports, the daily load and reports, rewrites of the log and
of the fact table, quarantines and envelope replay.

Each reads its inputs, derives the rows with the operators of :mod:`aerotrace.operators`,
and writes with one Spark job per target, so a failure leaves no half-written table and
a rerun over the same input leaves the same rows.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrace.operators import feed, landings, reports, routes, snapshots
from aerotrace.schemas import FACT_COLUMNS, FACT_SCHEMA, TYPED_SNAPSHOT_COLUMNS
from aerotrace.sources.catalog import publish_table
from aerotrace.sources.sinks import write_report_csv
from aerotrace.sources.storage import cut_lineage
from aerotrace.sources.topics import publish

REPORT_FILES = {
    "delayed_status_distribution": "delayed_status_distribution.csv",
    "top_5_airlines": "top_5_airlines.csv",
    "top_10_late_ratio_airlines": "top_10_late_ratio_airlines.csv",
}


def stored_facts(spark: SparkSession, facts_path: str, older_facts: DataFrame = None) -> DataFrame:
    """The fact table at ``facts_path`` and, if given, facts kept elsewhere."""
    facts = spark.read.schema(FACT_SCHEMA).parquet(facts_path)
    return facts if older_facts is None else facts.unionByName(older_facts.select(*FACT_COLUMNS))


def load_new_facts(spark: SparkSession, snapshot_log: DataFrame, facts_path: str, older_facts: DataFrame = None) -> int:
    """Append the first landing of every flight not yet in the fact table at ``facts_path`` (made if
    missing) nor in ``older_facts``.

    The new rows are materialized before the append (the table being read is the table being
    written); a rerun over the same log finds every flight stored and appends nothing.
    Stored facts are never changed. Returns the number of rows appended.
    """
    spark.createDataFrame([], FACT_SCHEMA).write.mode("append").parquet(facts_path)
    added = cut_lineage(landings.new_facts(snapshot_log, stored_facts(spark, facts_path, older_facts)))
    n = added.count()
    if n:
        added.select(*FACT_COLUMNS).write.mode("append").parquet(facts_path)
    return n


def write_reports(spark: SparkSession, facts: DataFrame, reports_dir: str) -> DataFrame:
    """Overwrite the three report CSV files (header row, no index, report order)."""
    stacked = cut_lineage(reports.daily_reports(facts))
    for name, file_name in REPORT_FILES.items():
        write_report_csv(
            reports.report_frame(stacked, name), os.path.join(reports_dir, file_name), reports.REPORT_HEADERS[name]
        )
    return stacked


def run_daily_batch(spark: SparkSession, log_path: str, facts_path: str, reports_dir: str, older_facts: DataFrame = None) -> DataFrame:
    """The daily batch: load newly landed flights, then write the reports over the enlarged
    fact table. An error in the load raises before any report is written; rerunning adds no
    facts and rewrites identical reports."""
    log = spark.read.parquet(log_path)  # times as text, or typed as the ingest writes them
    load_new_facts(spark, log, facts_path, older_facts)
    return write_reports(spark, stored_facts(spark, facts_path, older_facts), reports_dir)


def append_records(spark: SparkSession, records: DataFrame, log_path: str) -> None:
    """Decode feed records into the typed snapshot log at ``log_path``, partitioned by observed_date.

    Each log row carries the partition and offset of its record, and records that the log already
    has are passed over. So a rerun adds nothing, rows stay when the topic has dropped their
    records, and batch runs and the streaming ingest can share a log.
    """
    rows = feed.decode_snapshots(records, *feed.RECORD_KEY)
    rows.limit(0).write.mode("append").partitionBy("observed_date").parquet(log_path)
    oldest = records.agg(F.min("message_offset")).first()[0]
    stored = spark.read.schema(rows.schema).parquet(log_path).where(F.col("message_offset") >= F.lit(oldest)).select(*feed.RECORD_KEY)
    added = feed.distinct_records(records).join(stored.distinct(), feed.RECORD_KEY, "left_anti")
    feed.decode_snapshots(added, *feed.RECORD_KEY).write.mode("append").partitionBy("observed_date").parquet(log_path)


def recover_cut_off_records(spark: SparkSession, records: DataFrame, log_path: str) -> DataFrame:
    """Append the flights that are still whole in payloads cut off in transit to the typed snapshot
    log at ``log_path``, as :func:`append_records` does with other records: a rerun adds nothing.
    Returns the recovered rows with their place in the payload."""
    recovered = cut_lineage(feed.recovered_records(records))
    append_records(spark, recovered, log_path)
    return feed.recovered_snapshots(recovered)


def run_feed_to_reports(spark: SparkSession, records: DataFrame, log_path: str, facts_path: str, reports_dir: str,
                        older_facts: DataFrame = None) -> DataFrame:
    """From feed records to reports: append them to the snapshot log, load the log's landed
    flights as facts, and write the reports. A step that fails stops the later ones, and a rerun
    takes up what is missing. Facts kept elsewhere can be given as ``older_facts``."""
    append_records(spark, records, log_path)
    return run_daily_batch(spark, log_path, facts_path, reports_dir, older_facts)


def normalize_log(spark: SparkSession, log: DataFrame, out_path: str) -> None:
    """Rewrite the text snapshot log with typed times, partitioned by observed_date; junk
    time text becomes null without failing the job."""
    typed = feed.type_snapshot_times(log).withColumn("observed_date", F.to_date("observed_at"))
    typed.select(*TYPED_SNAPSHOT_COLUMNS).write.mode("overwrite").partitionBy("observed_date").parquet(out_path)


def dedup_log(spark: SparkSession, log: DataFrame, out_path: str) -> None:
    """Rewrite the snapshot log without replayed copies, partitioned by observed date."""
    log.distinct().withColumn("observed_date", F.to_date("observed_at")).write.mode("overwrite").partitionBy(
        "observed_date"
    ).parquet(out_path)


def reclassify_facts(spark: SparkSession, table: str, root: str, slight=15, late=30) -> DataFrame:
    """Replace the catalog table ``table`` with its facts reclassified, in one commit; its files go
    under ``root``. Returns the facts with their old label in ``previous_status``."""
    rows = cut_lineage(landings.reclassify(spark.table(table), slight, late))
    publish_table(spark, table, rows.select(*FACT_COLUMNS), root)
    return rows


def restate_facts(spark: SparkSession, table: str, snapshot_log: DataFrame, root: str) -> DataFrame:
    """Replace the catalog table ``table`` with its facts restated from the log, in one commit.
    Returns the facts with the landings that were replaced in ``previous_landed_time``."""
    rows = cut_lineage(landings.restate(spark.table(table), snapshot_log))
    publish_table(spark, table, rows.select(*FACT_COLUMNS), root)
    return rows


def compact_log(spark: SparkSession, table: str, root: str) -> None:
    """Replace the catalog table ``table``, a snapshot log partitioned by observed_date, with its
    compacted rows, in one commit."""
    rows = snapshots.compact_landed(spark.table(table)).withColumn("observed_date", F.to_date("observed_at"))
    publish_table(spark, table, rows, root, partition_by="observed_date")


def restore_log_ids(spark: SparkSession, table: str, schedule: DataFrame, airports: DataFrame, root: str) -> None:
    """Replace the catalog table ``table``, a snapshot log partitioned by observed_date, with its
    rows after lost flight ids are restored from the schedule, in one commit."""
    rows = snapshots.restore_flight_ids(spark.table(table), routes.route_plans(schedule, airports))
    publish_table(spark, table, rows.withColumn("observed_date", F.to_date("observed_at")), root, partition_by="observed_date")


def quarantine_schedule(spark: SparkSession, schedule: DataFrame, airports: DataFrame, quarantine_path: str) -> DataFrame:
    """Write every scheduled flight that can't be planned, with each rule it breaks, as the quarantine
    table at ``quarantine_path`` (replaced); return the other flights, which go on to planning."""
    issues = cut_lineage(routes.schedule_issues(schedule, airports))
    schedule.join(issues, "flight_id").write.mode("overwrite").parquet(quarantine_path)
    return schedule.join(issues, "flight_id", "left_anti")


def quarantine_feed(spark: SparkSession, records: DataFrame, quarantine_path: str) -> DataFrame:
    """Append records that cannot yield flights, value and reason included, to the quarantine
    table, each once however often it is read; return the passing records, unchanged, for the
    ingest."""
    distinct = feed.distinct_records(records)
    failing = feed.quarantine(distinct)
    failing.limit(0).write.mode("append").parquet(quarantine_path)
    known = spark.read.schema(failing.schema).parquet(quarantine_path).select(*feed.RECORD_KEY)
    added = cut_lineage(failing.join(known, feed.RECORD_KEY, "left_anti"))
    added.write.mode("append").parquet(quarantine_path)
    return feed.relayable_records(distinct)


def replay_envelopes(spark: SparkSession, log: DataFrame, path: str = None, kafka_options: dict = None,
                     max_flights: int = 500) -> None:
    """Pack the snapshot log into feed envelopes and publish each as one unkeyed message."""
    publish(feed.pack_envelopes(log, max_flights), path=path, kafka_options=kafka_options)


def read_facts_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
                    partition_column: str = None, lower_bound=None, upper_bound=None, num_partitions: int = None) -> DataFrame:
    """The fact table from a database over JDBC. With ``partition_column`` and its bounds the
    read is split into ``num_partitions`` range queries run in parallel; reports select only
    the columns they use, and Spark pushes those and simple filters into the queries."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def load_new_facts_jdbc(spark: SparkSession, snapshot_log: DataFrame, url: str, table: str, properties: dict,
                        batch_size: int = 10_000) -> int:
    """:func:`load_new_facts` for a fact table in a database: only flight ids are read back, the
    new rows are materialized first, then appended in JDBC batches. Spark commits per
    partition, so a failed load can leave part of the rows; rerunning completes it without
    duplicates because stored flight ids are skipped."""
    existing = spark.read.jdbc(url, f"(SELECT flight_id FROM {table} WHERE flight_id IS NOT NULL) stored_ids",
                               properties=properties)
    added = cut_lineage(landings.new_facts(snapshot_log, existing))
    n = added.count()
    if n:
        added.select(*FACT_COLUMNS).write.option("batchsize", batch_size).jdbc(url, table, mode="append",
                                                                                properties=properties)
    return n
