"""Replacing partitions of a Parquet table without losing rows to a crash.

When a job overwrites partitions, Spark deletes their old files and moves the
new ones into place at its end.  If the driver dies in between, rows that only
those partitions held are gone.  So the new content is written beside the table
first and noted in a log; only then are the partitions replaced.  The next
writer repeats what the log shows as begun but not done, which gives the same
partitions however far the first attempt came.

A table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "change string, at timestamp, done boolean"
#: Puts new rows in the place of the given partitions of the table at a path.
Replace = Callable[[DataFrame, DataFrame, str], int]


def _beside(path: str) -> str:
    return path.rstrip("/") + "-replacements"


def _note(spark: SparkSession, path: str, change: str, done: bool) -> None:
    row = spark.range(1).select(F.lit(change).alias("change"), F.current_timestamp().alias("at"), F.lit(done).alias("done"))
    row.coalesce(1).write.mode("append").parquet(_beside(path) + "/log")


def _carry_out(spark: SparkSession, path: str, change: str, replace: Replace) -> int:
    rows, partitions = (spark.read.parquet(f"{_beside(path)}/{change}/{part}") for part in ("rows", "partitions"))
    result = replace(rows, partitions, path)
    _note(spark, path, change, done=True)
    return result


def replace_partitions(rows: DataFrame, partitions: DataFrame, path: str, replace: Replace) -> int:
    """Let ``rows`` be all that ``partitions`` of the table at ``path`` hold.

    ``rows`` may be computed from the table itself.  ``replace`` does the
    writing and must give the same result when repeated; what it returns is
    returned."""
    spark, change = rows.sparkSession, uuid.uuid4().hex
    rows.write.parquet(f"{_beside(path)}/{change}/rows")
    partitions.write.parquet(f"{_beside(path)}/{change}/partitions")
    _note(spark, path, change, done=False)
    result = _carry_out(spark, path, change, replace)
    # The table holds the rows now, so their copy gives its room back.
    spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(f"{_beside(path)}/{change}/rows")
    return result


def finish_replacements(spark: SparkSession, path: str, replace: Replace) -> int:
    """Repeat replacements of the table at ``path`` that were interrupted, oldest
    first, and return their number.  Call it before reading a table to change it."""
    log = _beside(path) + "/log"
    spark.createDataFrame([], _LOG).write.mode("ignore").parquet(log)
    changes = spark.read.schema(_LOG).parquet(log).groupBy("change").agg(F.min("at").alias("at"), F.bool_or("done").alias("done"))
    begun = changes.where(~F.col("done")).orderBy("at").collect()
    for change in begun:
        _carry_out(spark, path, change["change"], replace)
    return len(begun)
