"""Requesting windows from the feeds as they fall due.

The stream brings windows to fetch; each is requested until its response is
good or its retries are used up, while the others of its batch go on.  Every
response is landed in the raw zone and every request, answered or not, noted
in a log beside it.  After a stop, the log says which windows are finished and how many
requests the others have had, so nothing that is there is asked for again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tremorlake.config import cut_lineage, run_dir
from tremorlake.plans import common
from tremorlake.plans.ingest import Transport, land_raw, spread
from tremorlake.plans.scheduling import feed_windows
from tremorlake.sources.feed import WINDOW_KEY, attempt_reason, parse_documents, request_url
from tremorlake.streaming.common import run_until_caught_up, stream_files

_KEY_FIELDS = [T.StructField("feed_id", T.LongType()), T.StructField("window_start", T.DateType()), T.StructField("window_end", T.DateType())]
DUE_SCHEMA = T.StructType([*_KEY_FIELDS, T.StructField("request_url", T.StringType()), T.StructField("retries", T.IntegerType())])
#: One row per request made; ``reason`` says why a response was not good.
LOG_SCHEMA = T.StructType([
    *_KEY_FIELDS, T.StructField("request", T.IntegerType()), T.StructField("fetch_id", T.LongType()), T.StructField("reason", T.StringType()),
])


def due_windows(spark: SparkSession, base: str) -> DataFrame:
    """Every window planned for an enabled feed, once, with the most retries of its schedules."""
    retries = common.table(spark, base, common.SCHEDULES).select("schedule_id", "retries")
    planned = feed_windows(spark, base).join(retries, "schedule_id")
    return planned.groupBy(*WINDOW_KEY).agg(
        F.min(request_url("base_url", "window_start", "window_end")).alias("request_url"), F.max("retries").cast("int").alias("retries"),
    )


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """``requests`` made for every window so far, and the good response's ``fetch_id``, if there is one."""
    log = spark.read.schema(LOG_SCHEMA).parquet(root + "/requests")
    good = F.col("reason").isNull()
    return log.groupBy(*WINDOW_KEY).agg(
        F.count(F.lit(1)).alias("requests"), F.max(F.when(good, F.col("fetch_id"))).alias("fetch_id"), F.bool_or(good).alias("finished"),
    )


def feed_fetch_query(due: DataFrame, transport: Transport, root: str, available_now: bool = True) -> StreamingQuery:
    """Fetch the windows of the stream ``due`` into ``root``.

    ``transport`` answers rows of ``due`` with their responses; it also gets
    ``request``, which counts a window's requests from 1."""

    def fetch(batch: DataFrame, epoch: int) -> None:
        spark, wanted = batch.sparkSession, cut_lineage(batch)
        while True:
            so_far = wanted.join(read_log(spark, root), WINDOW_KEY, "left")
            made = F.coalesce("requests", F.lit(0))
            open_ = so_far.where(~F.coalesce("finished", F.lit(False)) & (made <= F.col("retries")))
            asked = cut_lineage(open_.select(*WINDOW_KEY, "request_url", (made + 1).cast("int").alias("request")))
            if asked.isEmpty():
                return
            # Kept before they are used, as reading a response twice would request it twice.
            answers = cut_lineage(spread(transport(asked)))
            # Most failed requests have no response, so there is nothing to land.
            land_raw(answers.where(F.col("http_status").isNotNull() | F.col("body").isNotNull()), root + "/raw")
            judged = parse_documents(answers).select(*WINDOW_KEY, "request", "fetch_id", attempt_reason().alias("reason"))
            judged.write.mode("append").parquet(root + "/requests")

    due.sparkSession.createDataFrame([], LOG_SCHEMA).write.mode("ignore").parquet(root + "/requests")
    w = due.writeStream.foreachBatch(fetch).option("checkpointLocation", root + "/checkpoint")
    return (w.trigger(availableNow=True) if available_now else w).start()


def recorded_in_turn(attempts: DataFrame) -> Transport:
    """A transport that answers a window's n-th request with its n-th recorded attempt."""
    turn = F.row_number().over(Window.partitionBy(*WINDOW_KEY).orderBy("fetched_at", "fetch_id")).alias("request")
    numbered = attempts.select(*WINDOW_KEY, "fetch_id", "fetched_at", "http_status", "content_type", "body", turn)
    return lambda asked: asked.join(numbered, [*WINDOW_KEY, "request"], "left")


def stream_feed_fetch(spark: SparkSession, base: str) -> DataFrame:
    """Requests made for every planned window and the response that was good.

    The recorded attempts stand in for the feeds."""
    root = run_dir(spark, "stream_feed_fetch")
    due_windows(spark, base).orderBy("window_end").write.parquet(root + "/due")
    due = stream_files(spark, root + "/due", DUE_SCHEMA)
    run_until_caught_up(feed_fetch_query(due, recorded_in_turn(common.table(spark, base, common.FEED_BODIES)), root))
    return read_log(spark, root).select(*WINDOW_KEY, "requests", "fetch_id")
