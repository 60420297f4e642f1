"""Operators over the time order of events within a group.

``gap_stats`` measures the time between consecutive events of each group
without sorting a whole group in one task: events are first cut into
time buckets, gaps inside a bucket come from a window partitioned by
(group, bucket), and the gap across each pair of neighbouring non-empty
buckets comes from the per-bucket first and last times, of which there
is at most one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def gap_stats(df: DataFrame, group: str, time_ms: str, bucket_ms: int = DAY_MS) -> DataFrame:
    """Per group with at least two events: ``gaps`` (events - 1),
    ``mean_gap_s`` and ``max_gap_s`` between consecutive times."""
    rows = df.select(group, time_ms).where(F.col(time_ms).isNotNull())
    rows = rows.withColumn("_b", F.floor(F.col(time_ms) / F.lit(bucket_ms)))
    within = Window.partitionBy(group, "_b").orderBy(time_ms)
    inner = (
        rows.withColumn("_gap", F.col(time_ms) - F.lag(time_ms).over(within))
        .groupBy(group, "_b")
        .agg(F.count(F.lit(1)).alias("_n"), F.min(time_ms).alias("_first"), F.max(time_ms).alias("_last"),
             F.max("_gap").alias("_inner_max"))
    )
    across = Window.partitionBy(group).orderBy("_b")
    per_bucket = inner.withColumn("_cross", F.col("_first") - F.lag("_last").over(across))
    out = per_bucket.groupBy(group).agg(
        F.sum("_n").alias("_events"),
        F.min("_first").alias("_t0"),
        F.max("_last").alias("_t1"),
        F.greatest(F.max("_inner_max"), F.max("_cross")).alias("_max"),
    )
    return out.where(F.col("_events") >= 2).select(
        group,
        (F.col("_events") - 1).cast("long").alias("gaps"),
        ((F.col("_t1") - F.col("_t0")) / F.lit(1000.0) / (F.col("_events") - 1)).alias("mean_gap_s"),
        (F.coalesce(F.col("_max"), F.lit(0)) / F.lit(1000.0)).alias("max_gap_s"),
    )


def trailing_sum(df: DataFrame, group: str, index: str, value: str, lower: int, upper: int) -> DataFrame:
    """Add ``trailing`` = sum of ``value`` over rows of the same group whose
    ``index`` lies in [index + lower, index + upper].  Missing index values
    count as zero, as a range frame does."""
    w = Window.partitionBy(group).orderBy(index).rangeBetween(lower, upper)
    return df.withColumn("trailing", F.coalesce(F.sum(value).over(w), F.lit(0)))
