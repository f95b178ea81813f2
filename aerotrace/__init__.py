"""aerotrace: flight-telemetry analytics on Apache Spark.

The package turns a flight-tracking feed into tables and reports:

* ``sources``   read and write the feed topic, the snapshot log, the fact table and CSV reports;
* ``functions`` Column expressions: ISO and HTTP-date parsing, exact delay arithmetic,
  great-circle geometry and delay classes;
* ``operators`` DataFrame -> DataFrame steps (decode envelopes, first landing, latest state,
  route plans, flight estimates, reports, graph metrics, skew-safe ordered scans);
* ``plans``     named jobs over a folder of tables, each ``job(spark, tables_dir) -> DataFrame``;
* ``streaming`` Structured Streaming jobs (relay, ingest, live state, streaming fact load).

Everything is built from Spark SQL expressions so plans stay inside whole-stage code
generation; no Python UDF sits on a hot path.
"""

__version__ = "0.1.0"
