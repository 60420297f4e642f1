"""Live views over staged rows as they stream in.

stream_region_counts      running rows per region
stream_latest_revision    always-current newest revision per event id
stream_significant_alerts one alert per event reaching a magnitude
stream_watermark_counts   hourly counts per region over event time, with
                          a watermark that drops rows arriving too late

All state lives in the streaming state store under the checkpoint, and
results are written with idempotent sinks (whole-result overwrite for
the small region table, bucketed upserts keyed by event id), so a
restart from the checkpoint gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.config import run_dir
from tremorlake.functions.text import region_of
from tremorlake.functions.timefn import epoch_ms_to_ntz
from tremorlake.plans import common
from tremorlake.plans.sqltext import ms_ts, region_sql
from tremorlake.schemas import STAGED_WITH_WINDOW
from tremorlake.streaming.common import read_upserted, run_until_caught_up, stream_table, upsert_by_key


def staged_stream(spark: SparkSession, base: str) -> DataFrame:
    return stream_table(spark, base, common.STAGED, STAGED_WITH_WINDOW)


def region_counts_query(rows: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    counts = (rows.select(region_of("properties_place").alias("region")).where(F.col("region").isNotNull())
              .groupBy("region").agg(F.count(F.lit(1)).alias("events")))

    def sink(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    w = counts.writeStream.outputMode("complete").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


REGION_COUNTS_SCHEMA = T.StructType([T.StructField("region", T.StringType()), T.StructField("events", T.LongType())])


def stream_region_counts(spark: SparkSession, base: str) -> DataFrame:
    root = run_dir(spark, "stream_region_counts")
    run_until_caught_up(region_counts_query(staged_stream(spark, base), root + "/result", root + "/checkpoint"))
    return spark.read.schema(REGION_COUNTS_SCHEMA).parquet(root + "/result")


STREAM_REGION_COUNTS_SQL = f"""
SELECT region, count(*) AS events FROM (SELECT {region_sql()} AS region FROM staged_events)
WHERE region IS NOT NULL GROUP BY region
"""

LATEST_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("updated", T.TimestampNTZType()),
    T.StructField("status", T.StringType()), T.StructField("mag", T.DoubleType()),
    T.StructField("window_start", T.DateType()), T.StructField("_bucket", T.IntegerType()),
])


def latest_revision_query(rows: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Newest revision per id as a streaming aggregation; each batch's
    changed ids are upserted into the result table."""
    best = F.max(F.struct("properties_updated", "metadata_generated", "window_start", "properties_status",
                          "properties_mag")).alias("b")
    latest = rows.where(F.col("properties_time").isNotNull()).groupBy("id").agg(best).select(
        "id", epoch_ms_to_ntz("b.properties_updated").alias("updated"), F.col("b.properties_status").alias("status"),
        F.col("b.properties_mag").alias("mag"), F.col("b.window_start").alias("window_start"),
    )

    def sink(batch: DataFrame, epoch: int) -> None:
        upsert_by_key(batch, out, "id")

    w = latest.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def stream_latest_revision(spark: SparkSession, base: str) -> DataFrame:
    root = run_dir(spark, "stream_latest_revision")
    run_until_caught_up(latest_revision_query(staged_stream(spark, base), root + "/result", root + "/checkpoint"))
    return read_upserted(spark, root + "/result", LATEST_SCHEMA).drop("_bucket")


STREAM_LATEST_REVISION_SQL = f"""
SELECT id, {ms_ts('properties_updated')} AS updated, properties_status AS status, properties_mag AS mag, window_start
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY properties_updated DESC NULLS LAST,
             metadata_generated DESC NULLS LAST, window_start DESC NULLS LAST, properties_status DESC NULLS LAST,
             properties_mag DESC NULLS LAST) AS rn
      FROM staged_events WHERE properties_time IS NOT NULL) WHERE rn = 1
"""

ALERT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("first_updated", T.TimestampNTZType()),
    T.StructField("max_mag", T.DoubleType()), T.StructField("_bucket", T.IntegerType()),
])


def significant_alert_queries(rows: DataFrame, out: str, alerts_out: str, checkpoint: str, min_mag: float = 5.0,
                              available_now: bool = True):
    """Two queries over qualifying rows: a summary per id (first revision
    time and largest magnitude, upserted by id) and an alert log that
    emits each id once, deduplicated in streaming state."""
    q = rows.where(F.col("properties_time").isNotNull() & (F.col("properties_mag") >= min_mag))
    summary = q.groupBy("id").agg(
        F.min("properties_updated").alias("_first"), F.max("properties_mag").alias("max_mag")
    ).select("id", epoch_ms_to_ntz("_first").alias("first_updated"), "max_mag")

    def sink(batch: DataFrame, epoch: int) -> None:
        upsert_by_key(batch, out, "id")

    w1 = summary.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint + "/summary")
    alerts = q.select("id", epoch_ms_to_ntz("properties_updated").alias("alerted_revision"),
                      F.col("properties_mag").alias("mag")).dropDuplicates(["id"])
    w2 = alerts.writeStream.outputMode("append").format("parquet").option("path", alerts_out).option(
        "checkpointLocation", checkpoint + "/alerts")
    if available_now:
        w1, w2 = w1.trigger(availableNow=True), w2.trigger(availableNow=True)
    return w1.start(), w2.start()


def stream_significant_alerts(spark: SparkSession, base: str) -> DataFrame:
    root = run_dir(spark, "stream_significant_alerts")
    for query in significant_alert_queries(staged_stream(spark, base), root + "/result", root + "/alerts",
                                           root + "/checkpoint"):
        run_until_caught_up(query)
    return read_upserted(spark, root + "/result", ALERT_SCHEMA).drop("_bucket")


STREAM_SIGNIFICANT_ALERTS_SQL = f"""
SELECT id, {ms_ts('min(properties_updated)')} AS first_updated, max(properties_mag) AS max_mag FROM staged_events
WHERE properties_time IS NOT NULL AND properties_mag >= 5.0 GROUP BY id
"""


def watermark_counts_query(rows: DataFrame, out: str, checkpoint: str, delay: str = "2 days",
                           available_now: bool = True):
    """Hourly event counts per region over event time.  Rows whose event
    time is older than the watermark (``delay`` behind the latest event
    time seen) are dropped.  Every batch updates the counts it changes, so the
    current hour is visible at once; the table is kept by day, and a batch
    rewrites only the days it counts events of."""
    ev = rows.where(F.col("properties_time").isNotNull()).select(
        F.timestamp_millis("properties_time").alias("event_time"), region_of("properties_place").alias("region")
    ).where(F.col("region").isNotNull())
    counts = ev.withWatermark("event_time", delay).groupBy(F.window("event_time", "1 hour"), "region").agg(
        F.count(F.lit(1)).alias("events")
    )
    hour = F.timestamp_add("MICROSECOND", F.unix_micros(F.col("window.start")), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    out_rows = counts.select("region", hour.alias("hour_start"), "events")

    def sink(batch: DataFrame, epoch: int) -> None:
        upsert_by_key(batch, out, ["region", "hour_start"], bucket=F.unix_date(F.to_date("hour_start")))

    w = out_rows.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


WATERMARK_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()), T.StructField("hour_start", T.TimestampNTZType()),
    T.StructField("events", T.LongType()), T.StructField("_bucket", T.IntegerType()),
])


def stream_watermark_counts(spark: SparkSession, base: str) -> DataFrame:
    root = run_dir(spark, "stream_watermark_counts")
    run_until_caught_up(watermark_counts_query(staged_stream(spark, base), root + "/result", root + "/checkpoint"))
    return read_upserted(spark, root + "/result", WATERMARK_SCHEMA).drop("_bucket")
