"""Differences between wall-clock times in the hour that the session zone skips."""

import datetime

from tremorlake.functions.timefn import ntz_to_epoch_us, seconds_between
from tremorlake.plans import scheduling

SKIPPED = datetime.datetime(2021, 3, 14, 2, 30)
AFTER = datetime.datetime(2021, 3, 14, 3, 30, 0, 1)


def test_skipped_hour_counts(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
    rows = spark.createDataFrame([(SKIPPED, AFTER), (AFTER, SKIPPED), (None, AFTER)], "a timestamp_ntz, b timestamp_ntz")
    found = rows.select(seconds_between("a", "b").cast("double"), ntz_to_epoch_us("a")).collect()
    epoch = datetime.datetime(1970, 1, 1)
    micro = datetime.timedelta(microseconds=1)
    assert [tuple(r) for r in found] == [(3600.000001, (SKIPPED - epoch) // micro), (-3600.000001, (AFTER - epoch) // micro), (None, None)]


def test_run_duration_over_the_skipped_hour(spark, scratch):
    rows = [(1, 1, datetime.date(2021, 3, 1), "load_warehouse", "success", SKIPPED, AFTER)]
    schema = "feed_id long, schedule_id long, window_start date, task_name string, state string, started_at timestamp_ntz, ended_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/task_runs.parquet")
    assert scheduling.task_run_durations(spark, scratch).first().mean_s == 3600.000001
