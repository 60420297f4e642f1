"""Restartable stream from the raw zone to the warehouse.

Fetch attempts arrive as files.  Each micro-batch:

1. decodes the attempts once and appends them to an attempt log;
2. writes the features of usable attempts to a store partitioned by
   feed, window and attempt (a replayed batch rewrites the same folders);
3. takes each window's current attempt from the log: the latest by
   fetched_at, whatever order the files arrived in;
4. rebuilds every warehouse day touched by the batch's windows from the
   current usable attempts of all windows overlapping those days, with a
   day-level replace.

A window's rows are thereby replaced as a unit when it is fetched again,
a current attempt that cannot be loaded contributes no rows and is
reported in the log, and a rerun without new input changes nothing.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.config import broadcast_if_small, run_dir
from tremorlake.operators.flatten import stage_documents
from tremorlake.operators.transform import to_warehouse_rows
from tremorlake.operators.windows import window_days
from tremorlake.plans import common
from tremorlake.plans.ingest import FEED_BACKFILL_SQL, replace_folders, spread
from tremorlake.plans.warehouse import read_warehouse, replace_days
from tremorlake.schemas import STAGED_FIELDS
from tremorlake.sources.feed import WINDOW_KEY, attempt_reason, parse_documents
from tremorlake.streaming.common import run_until_caught_up, stream_table

ATTEMPT_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("feed_id", T.LongType()),
    T.StructField("window_start", T.DateType()), T.StructField("window_end", T.DateType()),
    T.StructField("request_url", T.StringType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

LOG_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("feed_id", T.LongType()),
    T.StructField("window_start", T.DateType()), T.StructField("window_end", T.DateType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])

STORE_KEY = WINDOW_KEY + ["fetch_id"]
STORE_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in STAGED_FIELDS]
    + [T.StructField("feed_id", T.LongType()), T.StructField("window_start", T.DateType()),
       T.StructField("window_end", T.DateType()), T.StructField("fetch_id", T.LongType())]
)


def day_spans(days: DataFrame) -> list[tuple[date, date]]:
    """First and last day of each stretch of ``days`` (event_date).

    A stretch goes on over gaps of up to a month, so the calendar bounds
    their number, however many windows a batch touches."""
    months = days.groupBy(F.trunc("event_date", "month").alias("m")).agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    spans: list[tuple[date, date]] = []
    for r in months.where(F.col("m").isNotNull()).orderBy("m").collect():
        joined = bool(spans) and (r["first"] - spans[-1][1]).days <= 31
        spans.append((spans.pop()[0] if joined else r["first"], r["last"]))
    return spans


class RawLoader:
    """The per-batch work of the raw-zone stream, over four locations."""

    def __init__(self, root: str, max_broadcast_days: int = 2_000_000):
        self.log = root + "/attempts"
        self.store = root + "/store"
        self.warehouse = root + "/warehouse"
        self.max_broadcast_days = max_broadcast_days

    def current_attempts(self, spark: SparkSession) -> DataFrame:
        log = spark.read.schema(LOG_SCHEMA).parquet(self.log)
        newest = log.groupBy(*WINDOW_KEY).agg(F.max(F.struct("fetched_at", "fetch_id", "reason")).alias("c"))
        return newest.select(*WINDOW_KEY, F.col("c.fetch_id").alias("fetch_id"), F.col("c.reason").alias("reason"))

    def process(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        docs = parse_documents(spread(batch.select(*[f.name for f in ATTEMPT_SCHEMA.fields]), STORE_KEY))
        docs = docs.withColumn("reason", attempt_reason()).persist()
        try:
            docs.select(*[f.name for f in LOG_SCHEMA.fields]).write.mode("append").parquet(self.log)
            rows = stage_documents(docs.where(F.col("reason").isNull()), keep=STORE_KEY)
            replace_folders(rows, self.store, STORE_KEY)
            windows = docs.select(*WINDOW_KEY).distinct()
            self.rebuild_days(spark, windows)
        finally:
            docs.unpersist()

    def rebuild_days(self, spark: SparkSession, windows: DataFrame) -> None:
        days = window_days(windows, "feed_id").select(F.col("day").alias("event_date")).distinct()
        spans = day_spans(days)
        if not spans:
            return
        current = self.current_attempts(spark).where(F.col("reason").isNull()).drop("reason")
        # These are partition columns, so other windows' folders aren't read.
        reaches = [(F.col("window_start") <= F.lit(last)) & (F.col("window_end") > F.lit(first)) for first, last in spans]
        store = spark.read.schema(STORE_SCHEMA).parquet(self.store).where(reduce(or_, reaches))
        live = store.join(current, STORE_KEY, "left_semi")
        out = to_warehouse_rows(live, window_start=F.col("window_start"), window_end=F.col("window_end"))
        out = out.join(broadcast_if_small(days, self.max_broadcast_days), "event_date", "left_semi")
        replace_days(out, self.warehouse, days.withColumn("year", F.year("event_date")))

    def failures(self, spark: SparkSession) -> DataFrame:
        """Windows whose current attempt cannot be loaded, with the reason."""
        return self.current_attempts(spark).where(F.col("reason").isNotNull())


def start_raw_stream(attempts: DataFrame, root: str, available_now: bool = True):
    loader = RawLoader(root)
    w = attempts.writeStream.foreachBatch(loader.process).option("checkpointLocation", root + "/checkpoint")
    return (w.trigger(availableNow=True) if available_now else w).start(), loader


def raw_stream_load(spark: SparkSession, base: str) -> DataFrame:
    """Stream the fetch attempts table into a fresh warehouse and read it back."""
    root = run_dir(spark, "raw_stream_load")
    query, loader = start_raw_stream(stream_table(spark, base, common.FEED_BODIES, ATTEMPT_SCHEMA), root)
    run_until_caught_up(query)
    return read_warehouse(spark, loader.warehouse)


RAW_STREAM_LOAD_SQL = FEED_BACKFILL_SQL
