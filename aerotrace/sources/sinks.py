"""Table and report writers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_report_csv(report: DataFrame, path: str, headers, order_col: str = "rank") -> None:
    """Overwrite one CSV report: a header row, no index column, rows in report order.

    Reports are small (a handful of rows), so they are gathered into one partition; the
    rows are sorted within it by ``order_col`` and that column is not written.
    """
    cols = [c for c in report.columns if c != order_col]
    renamed = [F.col(c).alias(h) for c, h in zip(cols, headers)]
    (
        report.coalesce(1)
        .sortWithinPartitions(order_col)
        .select(*renamed)
        .write.mode("overwrite")
        .option("header", True)
        .csv(path)
    )
