"""Who writes the folders of fetched windows, and which windows get one."""

import datetime
import re

from pyspark.sql import functions as F

from tests.builders import document, feature
from tremorlake.plans import ingest
from tremorlake.streaming import feed_stream
from tremorlake.streaming.common import stream_files
from tremorlake.streaming.raw_stream import RawLoader

START = datetime.date(2021, 1, 1)


def _attempts(spark, n: int):
    """Made-up responses for ``n`` windows of one day, all in one partition."""
    body = document([feature("xx1", [1.0, 2.0, 3.0])])
    days = [START + datetime.timedelta(days=k) for k in range(n)]
    rows = [(k, 1, d, d + datetime.timedelta(days=1), "u", datetime.datetime(2022, 1, 1), 200, "application/json", body) for k, d in enumerate(days)]
    return spark.createDataFrame(
        rows, "fetch_id long, feed_id long, window_start date, window_end date, request_url string, "
              "fetched_at timestamp_ntz, http_status int, content_type string, body string").coalesce(1)


def _tasks(spark, path: str) -> set[str]:
    files = spark.read.parquet(path).select(F.input_file_name()).distinct().collect()
    return {re.search(r"/part-(\d+)", f[0])[1] for f in files}


def test_many_tasks_land_windows(spark, scratch):
    attempts = _attempts(spark, 24)
    # Joined by window, as recorded answers are.
    ingest.land_raw(attempts.join(attempts.select(*ingest.WINDOW_KEY).hint("merge"), ingest.WINDOW_KEY), scratch + "/raw")
    assert ingest.read_raw(spark, scratch + "/raw").count() == 24
    assert len(_tasks(spark, scratch + "/raw")) > 2


def test_landing_again_replaces_only_those_windows(spark, scratch):
    ingest.land_raw(_attempts(spark, 6), scratch + "/raw")
    again = _attempts(spark, 2).withColumn("fetch_id", F.col("fetch_id") + 100)
    ingest.land_raw(again, scratch + "/raw")
    assert sorted(r.fetch_id for r in ingest.read_raw(spark, scratch + "/raw").collect()) == [2, 3, 4, 5, 100, 101]


def test_many_tasks_decode_a_batch(spark, scratch):
    loader = RawLoader(scratch)
    loader.process(_attempts(spark, 24), 0)
    assert len(_tasks(spark, loader.store)) > 2


def test_unanswered_requests_are_logged_without_a_folder(spark, scratch):
    attempts = _attempts(spark, 3)
    due = _attempts(spark, 9).select(*ingest.WINDOW_KEY, "request_url", F.lit(1).alias("retries"))
    due.write.parquet(scratch + "/due")
    stream = stream_files(spark, scratch + "/due", feed_stream.DUE_SCHEMA)
    feed_stream.feed_fetch_query(stream, feed_stream.recorded_in_turn(attempts), scratch + "/fetched").awaitTermination()
    assert sorted(r.requests for r in feed_stream.read_log(spark, scratch + "/fetched").collect()) == [1, 1, 1, 2, 2, 2, 2, 2, 2]
    assert {r.fetch_id for r in ingest.read_raw(spark, scratch + "/fetched/raw").collect()} == {0, 1, 2}
