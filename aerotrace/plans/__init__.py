"""Named jobs. Each job is ``job(spark, tables_dir) -> DataFrame`` over the Parquet tables of
``tables_dir``; the upper-case ``*_SQL`` constants beside a job state the same result in
plain SQL over views named like the tables, and the test suite compares the two."""
