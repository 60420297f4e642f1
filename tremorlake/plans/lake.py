"""The exploration job: transformed staged batches appended to a folder
partitioned by year and month, read back and summarised per month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.config import run_dir
from tremorlake.operators.transform import epoch_ms_to_timestamp, extract_region, strip_column_prefix, true_axes
from tremorlake.plans import common
from tremorlake.plans.sqltext import ms_ts
from tremorlake.schemas import WAREHOUSE

MONTHLY_COLUMNS = [f.name for f in WAREHOUSE.fields] + ["window_start"]


def monthly_batch(staged: DataFrame) -> DataFrame:
    """One staged batch as warehouse-style columns plus year and month of
    its time, every row kept.  Whatever prefix state the batch arrives in,
    the result has the same columns."""
    df = staged
    if "properties_time" in df.columns:
        df = epoch_ms_to_timestamp(true_axes(df), ["properties_time", "properties_updated"])
        df = extract_region(df)
        df = strip_column_prefix(df)
    out = df.select(*[F.col(f.name).cast(f.dataType) for f in WAREHOUSE.fields], "window_start")
    return out.withColumns({"year": F.year("time"), "month": F.month("time")})


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """UNION ALL of staged batches, some still prefixed and some already renamed."""
    return reduce(DataFrame.unionByName, map(monthly_batch, batches))


def append_monthly(batches: DataFrame, path: str) -> None:
    """Append batches to ``path``, partitioned by year and month of time.

    All batches go in one append: grouping by the batch column inside one
    write is the distributed form of appending them one after another."""
    monthly_batch(batches).hint("rebalance", "year", "month").write.mode("append").partitionBy(
        "year", "month"
    ).parquet(path)


def month_summary(lake: DataFrame) -> DataFrame:
    return lake.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("time").alias("min_time"), F.max("time").alias("max_time")
    )


def notebook_monthly_batches(spark: SparkSession, base: str) -> DataFrame:
    path = run_dir(spark, "notebook_monthly_batches") + "/monthly"
    append_monthly(common.staged(spark, base), path)
    lake = spark.read.schema(
        ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in WAREHOUSE.fields)
        + ", window_start date, year int, month int"
    ).parquet(path)
    return month_summary(lake).select("year", "month", "row_count", "min_time", "max_time")


NOTEBOOK_MONTHLY_BATCHES_SQL = f"""
SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, count(*) AS row_count,
       min(t) AS min_time, max(t) AS max_time
FROM (SELECT {ms_ts('properties_time')} AS t FROM staged_events) GROUP BY 1, 2
"""
