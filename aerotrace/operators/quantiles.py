"""Exact order statistics without gathering a whole group into one task.

``percentile``/``median`` buffer every value of a group in one task. Here a quantile sketch
(``percentile_approx``, merged across tasks) first brackets the middle ranks of each group;
exact counts below the bracket then fix the offset, and only the values inside the bracket
(about ``2 * margin`` of the group) are sorted. A group whose bracket misses the middle
ranks (the sketch's error bound makes this unexpected) falls back to sorting its values.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_on_groups(left: DataFrame, right: DataFrame, groups) -> DataFrame:
    """Inner join on ``groups`` with nulls matching nulls; the right side's copies are dropped."""
    renamed = right.select(*[F.col(g).alias(f"_rg{i}") for i, g in enumerate(groups)],
                           *[c for c in right.columns if c not in groups])
    cond = None
    for i, g in enumerate(groups):
        e = F.col(g).eqNullSafe(F.col(f"_rg{i}"))
        cond = e if cond is None else cond & e
    return left.join(renamed, cond).drop(*[f"_rg{i}" for i in range(len(groups))])


def exact_median(df: DataFrame, groups, value: str, out: str, accuracy: int = 10000, margin: float = None) -> DataFrame:
    """Per group, the exact median of non-null ``value``: the middle value, or the mean of the
    two middle values when the count is even."""
    groups = list(groups)
    if margin is None:
        margin = 4.0 / accuracy
    vals = df.select(*groups, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    stats = vals.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_q"),
    ).select(*groups, "_n", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"))
    counted = (
        join_on_groups(vals, stats, groups)
        .groupBy(*groups, "_n", "_lo", "_hi")
        .agg(
            F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
            F.count_if((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))).alias("_inside"),
        )
        .withColumn("_k1", F.floor((F.col("_n") + 1) / 2))
        .withColumn("_k2", F.floor(F.col("_n") / 2) + 1)
    )
    counted = counted.withColumn(
        "_ok", (F.col("_below") < F.col("_k1")) & (F.col("_below") + F.col("_inside") >= F.col("_k2"))
    )
    keep = (
        join_on_groups(vals, counted, groups)
        .where(~F.col("_ok") | ((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))))
        .withColumn("_base", F.when(F.col("_ok"), F.col("_below")).otherwise(F.lit(0)))
    )
    w = Window.partitionBy(*groups).orderBy("_v")
    ranked = keep.withColumn("_rank", F.col("_base") + F.row_number().over(w))
    picked = ranked.where((F.col("_rank") == F.col("_k1")) | (F.col("_rank") == F.col("_k2")))
    return picked.groupBy(*groups).agg(F.avg("_v").alias(out))
