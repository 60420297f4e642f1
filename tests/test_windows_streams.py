"""Calendar windows, streaming views and physical plans."""

import datetime
import os

from pyspark.sql import functions as F

from tremorlake.operators.windows import schedule_windows
from tremorlake.plans import common, dashboard, profile, scheduling
from tremorlake.schemas import STAGED_WITH_WINDOW
from tremorlake.streaming import staged_stream
from tremorlake.streaming.common import read_upserted, run_until_caught_up, stream_files


def test_monthly_and_split_schedules(spark):
    d = datetime.date
    sched = spark.createDataFrame([
        (1, [1], d(2013, 1, 1), d(2023, 11, 1)),
        (2, [1, 15], d(2018, 6, 1), d(2018, 7, 15)),
        (3, [1, 7, 15], d(2019, 7, 1), d(2019, 7, 7)),
        (4, [1, 15], d(2020, 5, 1), d(2020, 6, 15)),
    ], "schedule_id long, cut_days array<int>, start_date date, end_date date")
    w = schedule_windows(sched).orderBy("schedule_id", "window_start").collect()
    by = {}
    for r in w:
        by.setdefault(r.schedule_id, []).append((r.window_start, r.window_end))
    assert {k: len(v) for k, v in by.items()} == {1: 131, 2: 4, 3: 2, 4: 4}
    assert by[1][0][0] == d(2013, 1, 1) and by[1][-1][1] == d(2023, 12, 1)
    assert by[3][-1] == (d(2019, 7, 7), d(2019, 7, 15))
    for v in by.values():
        assert all(a[1] == b[0] for a, b in zip(v, v[1:]))


def test_event_assignment_one_window_per_schedule(spark, sf001):
    out = scheduling.event_window_assignment(spark, sf001)
    assert out.groupBy("schedule_id", "id").count().where("count > 1").count() == 0


def _split_staged(spark, sf001, folder):
    rows = common.staged(spark, sf001)
    months = sorted(r.window_start for r in rows.select("window_start").distinct().collect())
    cut = months[len(months) // 2]
    rows.where(F.col("window_start") < cut).coalesce(1).write.parquet(folder + "/a")
    rows.where(F.col("window_start") >= cut).coalesce(1).write.parquet(folder + "/b")


def test_stream_results_do_not_depend_on_batches(spark, sf001, scratch):
    src = scratch + "/src"
    _split_staged(spark, sf001, src)

    def stream():
        return stream_files(spark, src, STAGED_WITH_WINDOW, "*.parquet", max_files_per_trigger=1, recursive=True)

    q = staged_stream.region_counts_query(stream(), scratch + "/rc", scratch + "/rc_ck")
    run_until_caught_up(q)
    got = {r.region: r.events for r in spark.read.parquet(scratch + "/rc").collect()}
    want = {r.region: r.events for r in profile.region_counts(spark, sf001).collect()}
    assert got == want

    q = staged_stream.latest_revision_query(stream(), scratch + "/lr", scratch + "/lr_ck")
    run_until_caught_up(q)
    first = sorted(tuple(r) for r in read_upserted(spark, scratch + "/lr", staged_stream.LATEST_SCHEMA).drop("_bucket").collect())
    whole = sorted(tuple(r) for r in staged_stream.stream_latest_revision(spark, sf001).collect())
    assert first == whole
    q = staged_stream.latest_revision_query(stream(), scratch + "/lr", scratch + "/lr_ck")
    run_until_caught_up(q)
    again = sorted(tuple(r) for r in read_upserted(spark, scratch + "/lr", staged_stream.LATEST_SCHEMA).drop("_bucket").collect())
    assert again == first


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(profile.preview_rows(spark, sf001))
    assert "ReadSchema: struct<id:string,properties_mag:double,properties_place:string,properties_time:bigint" in plan
    rows = common.staged(spark, sf001).where(F.col("properties_time") >= 1_500_000_000_000).select("id")
    assert "PushedFilters: [IsNotNull(properties_time), GreaterThanOrEqual(properties_time,1500000000000)]" in _plan(rows)


def test_dashboard_stays_in_the_jvm(spark, sf001):
    for fn in (dashboard.daily_event_counts, dashboard.largest_events_per_year, dashboard.inter_event_gaps):
        plan = _plan(fn(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_per_year_limits_before_the_shuffle(spark, sf001):
    plan = _plan(dashboard.largest_events_per_year(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_odd_tables_load(spark, data_root):
    base = os.path.join(data_root, "odd")
    assert dashboard.latest_revision_view(spark, base).count() > 0
    assert profile.region_counts(spark, base).where(F.col("region").isNull()).count() == 0
