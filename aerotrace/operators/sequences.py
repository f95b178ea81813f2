"""Ordered scans within a key that stay balanced when one key holds a large share of rows.

A ranking window ``partitionBy(key).orderBy(t)`` sends every row of a key to one task. Here
rows are also split by a *bucket* (usually the day of the ordering time), so windows run per
(key, bucket). Each bucket is then reduced to a one-row summary, and a window over those
summaries (a few rows per key per day) links neighbouring buckets. A bucket must never
decrease as the order columns increase: later rows are never in earlier buckets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def _null_safe_on(left: DataFrame, right: DataFrame, cols):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def _order(cols):
    return [F.col(c).asc_nulls_last() for c in cols]


def running_sum(df: DataFrame, keys, bucket: str, order_cols, value: str, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over all rows of the same ``keys`` up to and including
    this one, in ``order_cols`` order (ascending, nulls last; ties in an arbitrary but fixed order).
    ``bucket`` names a column of ``df``."""
    return running_agg(df, keys, bucket, order_cols, value, out, "sum", True)


def running_agg(df: DataFrame, keys, bucket: str, order_cols, value: str, out: str, how: str = "sum",
                include_current: bool = True) -> DataFrame:
    """Adds ``out``: ``how`` ('sum' or 'max') of ``value`` over the rows of the same ``keys`` before
    this one (and this one when ``include_current``) in ``order_cols`` order. Runs per (key,
    bucket) plus an offset from a window over per-bucket totals. Null when no row precedes
    (for 'max'), 0 (for 'sum')."""
    keys = list(keys)
    agg = {"sum": F.sum, "max": F.max}[how]
    combine = (lambda a, b: a + b) if how == "sum" else (lambda a, b: F.greatest(a, b))
    end = Window.currentRow if include_current else -1
    within = Window.partitionBy(*keys, bucket).orderBy(*_order(order_cols)).rowsBetween(Window.unboundedPreceding, end)
    local = df.withColumn("_local", agg(value).over(within))
    totals = df.groupBy(*keys, bucket).agg(agg(value).alias("_bucket_total"))
    across = Window.partitionBy(*keys).orderBy(F.col(bucket).asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(*keys, bucket, agg("_bucket_total").over(across).alias("_offset"))
    joined = local.join(offsets, _null_safe_on(local, offsets, keys + [bucket]))
    lv, ov = local["_local"], offsets["_offset"]
    if how == "sum":
        result = F.coalesce(lv, F.lit(0)) + F.coalesce(ov, F.lit(0))
    else:
        result = F.when(lv.isNull(), ov).when(ov.isNull(), lv).otherwise(combine(lv, ov))
    return joined.select(*[local[c] for c in df.columns], result.alias(out))


def previous_in_order(
    df: DataFrame, keys, bucket: str, order_col: str, value_cols, prefix: str = "prev_", reverse: bool = False
) -> DataFrame:
    """Adds ``prefix + c`` for ``order_col`` and each of ``value_cols``: the values of the previous
    row of the same ``keys`` in ``order_col`` order (null for the first row); with ``reverse``
    the next row instead. ``order_col`` should be unique within a key and non-null; ``bucket``
    names a column of ``df``."""
    keys = list(keys)
    carried = [order_col] + [c for c in value_cols if c != order_col]
    packed = F.struct(*[F.col(c) for c in carried])
    direction = F.col(order_col).desc() if reverse else F.col(order_col).asc()
    within = Window.partitionBy(*keys, bucket).orderBy(direction)
    local = df.withColumn("_prev_local", F.lag(packed).over(within))
    edge = F.min if reverse else F.max
    lasts = df.groupBy(*keys, bucket).agg(edge(F.struct(F.col(order_col).alias("_o"), packed.alias("_v"))).alias("_last"))
    bucket_order = F.col(bucket).desc_nulls_first() if reverse else F.col(bucket).asc_nulls_last()
    across = Window.partitionBy(*keys).orderBy(bucket_order)
    prev_bucket = lasts.select(*keys, bucket, F.lag(F.col("_last._v")).over(across).alias("_prev_bucket"))
    joined = local.join(prev_bucket, _null_safe_on(local, prev_bucket, keys + [bucket]))
    prev = F.coalesce(local["_prev_local"], prev_bucket["_prev_bucket"])
    return joined.select(
        *[local[c] for c in df.columns],
        *[prev[c].alias(prefix + c) for c in carried],
    )


def longest_runs(
    df: DataFrame,
    key: str,
    order_cols,
    bucket: Column,
    member: Column,
    end_value: str,
    length_name: str = "longest_run",
    end_name: str = "run_end",
) -> DataFrame:
    """Per ``key``, the longest run of consecutive rows (in ``order_cols`` order, ascending, nulls
    last) for which ``member`` is true, and ``end_value`` of the last row of the earliest-ending
    longest run. Keys without such rows get length 0 and a null end.

    Gaps and islands: every non-member row opens a new group; the group number is a running
    count of non-members (see :func:`running_sum`), and the members sharing a group number
    form one run, aggregated map-side.
    """
    rows = df.select(
        F.col(key).alias("_k"),
        bucket.alias("_b"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
        member.alias("_m"),
        F.col(end_value).alias("_e"),
    ).withColumn("_brk", F.when(F.col("_m"), F.lit(0)).otherwise(F.lit(1)))
    order = [f"_o{i}" for i in range(len(order_cols))]
    numbered = running_sum(rows, ["_k"], "_b", order, "_brk", "_grp")
    within = Window.partitionBy("_k", "_b").orderBy(*_order(order))
    numbered = numbered.withColumn("_pos", F.row_number().over(within))
    runs = (
        numbered.where(F.col("_m"))
        .groupBy("_k", "_grp")
        .agg(
            F.count(F.lit(1)).alias("_len"),
            F.max(F.struct(F.col("_b").isNull().alias("_bn"), "_b", "_pos", "_e")).alias("_last"),
        )
    )
    best = runs.groupBy("_k").agg(
        F.max(F.struct(F.col("_len"), (-F.col("_grp")).alias("_g"), F.col("_last._e").alias("_e"))).alias("_best")
    )
    all_keys = df.select(F.col(key).alias("_k")).distinct()
    joined = all_keys.join(best, all_keys["_k"].eqNullSafe(best["_k"]), "left")
    return joined.select(
        all_keys["_k"].alias(key),
        F.coalesce(F.col("_best._len"), F.lit(0)).cast("long").alias(length_name),
        F.col("_best._e").alias(end_name),
    )
