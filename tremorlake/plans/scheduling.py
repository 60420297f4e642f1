"""Scheduling jobs: which windows exist, which requests to send, what a
restart still has to run, and how the scheduled runs went.

calendar_windows        windows of every schedule
fetch_plan              the request of every window of every enabled feed
pending_windows         windows still lacking a successful warehouse load
schedule_overlaps       windows of different schedules covering the same time
event_window_assignment current events matched to each schedule's window
task_run_durations      whole-run durations of successful window loads
retry_report            runs that needed retries or did not succeed
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.functions.timefn import seconds_between
from tremorlake.operators.windows import assign_windows, overlapping_windows, schedule_windows
from tremorlake.plans import common
from tremorlake.plans.sqltext import current_events_sql
from tremorlake.sources.feed import request_url

RUN_KEY = ["feed_id", "schedule_id", "window_start"]


def windows_of(spark: SparkSession, base: str) -> DataFrame:
    return schedule_windows(common.table(spark, base, common.SCHEDULES))


def calendar_windows(spark: SparkSession, base: str) -> DataFrame:
    return windows_of(spark, base).select("schedule_id", "window_start", "window_end", F.col("days").cast("int"))


WINDOW_ROWS = """
(SELECT schedule_id, window_start, window_end FROM (
   SELECT schedule_id, end_date, CAST(d AS DATE) AS window_start,
          CAST(lead(d) OVER (PARTITION BY schedule_id ORDER BY d) AS DATE) AS window_end
   FROM (SELECT schedule_id, end_date, cut_days,
                unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP) + INTERVAL 1 MONTH,
                                       INTERVAL 1 DAY)) AS d FROM load_schedules)
   WHERE list_contains(cut_days, day(d)))
 WHERE window_start <= end_date AND window_end IS NOT NULL)
"""

CALENDAR_WINDOWS_SQL = f"""
SELECT schedule_id, window_start, window_end, CAST(window_end - window_start AS INTEGER) AS days FROM {WINDOW_ROWS}
"""


def feed_windows(spark: SparkSession, base: str) -> DataFrame:
    """Every window of every schedule of every enabled feed."""
    feeds = common.table(spark, base, common.FEEDS).where(F.col("enabled")).select(
        "feed_id", "base_url", F.explode(F.array_distinct("schedule_ids")).alias("schedule_id")
    )
    return feeds.join(windows_of(spark, base), "schedule_id")


def fetch_plan(spark: SparkSession, base: str) -> DataFrame:
    return feed_windows(spark, base).select(
        "feed_id", "schedule_id", "window_start", "window_end",
        request_url("base_url", "window_start", "window_end").alias("request_url"),
    )


FEED_WINDOW_ROWS = f"""
(SELECT f.feed_id, f.base_url, w.* FROM
   (SELECT DISTINCT feed_id, base_url, unnest(schedule_ids) AS schedule_id FROM feeds WHERE enabled) f
   JOIN {WINDOW_ROWS} w USING (schedule_id))
"""

FETCH_PLAN_SQL = f"""
SELECT feed_id, schedule_id, window_start, window_end,
       base_url || '?format=geojson&starttime=' || strftime(window_start, '%Y-%m-%d') || '&endtime='
       || strftime(window_end, '%Y-%m-%d') AS request_url FROM {FEED_WINDOW_ROWS}
"""


def unloaded_windows(spark: SparkSession, base: str) -> DataFrame:
    """Windows of enabled feeds without a successful warehouse load, with the feed's URL."""
    runs = common.table(spark, base, common.TASK_RUNS)
    done = runs.where((F.col("task_name") == "load_warehouse") & (F.col("state") == "success")).select(*RUN_KEY)
    return feed_windows(spark, base).join(done, RUN_KEY, "left_anti")


def pending_windows(spark: SparkSession, base: str) -> DataFrame:
    """Windows still to load, and whether a run of them was ever started."""
    started = common.table(spark, base, common.TASK_RUNS).select(*RUN_KEY).distinct().withColumn("started", F.lit(True))
    return unloaded_windows(spark, base).join(started, RUN_KEY, "left").select(
        "feed_id", "schedule_id", "window_start", "window_end", F.coalesce("started", F.lit(False)).alias("started")
    )


PENDING_WINDOWS_SQL = f"""
SELECT w.feed_id, w.schedule_id, w.window_start, w.window_end,
       EXISTS (SELECT 1 FROM task_runs t WHERE t.feed_id = w.feed_id AND t.schedule_id = w.schedule_id
               AND t.window_start = w.window_start) AS started
FROM {FEED_WINDOW_ROWS} w
WHERE NOT EXISTS (SELECT 1 FROM task_runs t WHERE t.feed_id = w.feed_id AND t.schedule_id = w.schedule_id
                  AND t.window_start = w.window_start AND t.task_name = 'load_warehouse' AND t.state = 'success')
"""


def schedule_overlaps(spark: SparkSession, base: str) -> DataFrame:
    return overlapping_windows(windows_of(spark, base))


SCHEDULE_OVERLAPS_SQL = f"""
SELECT a.schedule_id AS schedule_a, a.window_start AS window_start_a, b.schedule_id AS schedule_b,
       b.window_start AS window_start_b, greatest(a.window_start, b.window_start) AS overlap_start,
       least(a.window_end, b.window_end) AS overlap_end
FROM {WINDOW_ROWS} a JOIN {WINDOW_ROWS} b ON a.schedule_id < b.schedule_id
 AND a.window_start < b.window_end AND b.window_start < a.window_end
"""


def event_window_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Each current event in the window of each schedule containing its time."""
    ev = common.current(spark, base, columns=["id", "time"]).select("id", F.to_date("time").alias("event_day"))
    return assign_windows(ev, windows_of(spark, base), "event_day").select("schedule_id", "id", "window_start")


EVENT_WINDOW_ASSIGNMENT_SQL = f"""
SELECT w.schedule_id, e.id, w.window_start FROM {current_events_sql()} e JOIN {WINDOW_ROWS} w
  ON e.time >= CAST(w.window_start AS TIMESTAMP) AND e.time < CAST(w.window_end AS TIMESTAMP)
"""


def task_run_durations(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, min and max whole-run duration per schedule, over runs
    whose warehouse load succeeded."""
    runs = common.table(spark, base, common.TASK_RUNS)
    ok = F.max(F.when((F.col("task_name") == "load_warehouse") & (F.col("state") == "success"), 1)).alias("_ok")
    per_run = runs.groupBy(*RUN_KEY).agg(ok, F.min("started_at").alias("_s"), F.max("ended_at").alias("_e"))
    dur = seconds_between("_s", "_e").cast("double")
    per_run = per_run.where(F.col("_ok") == 1).withColumn("_d", dur)
    return per_run.groupBy("schedule_id").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("_d").alias("mean_s"), F.min("_d").alias("min_s"), F.max("_d").alias("max_s")
    )


TASK_RUN_DURATIONS_SQL = """
SELECT schedule_id, count(*) AS runs, avg(d) AS mean_s, min(d) AS min_s, max(d) AS max_s FROM (
  SELECT schedule_id, epoch_us(max(ended_at)) / 1e6 - epoch_us(min(started_at)) / 1e6 AS d
  FROM task_runs GROUP BY feed_id, schedule_id, window_start
  HAVING bool_or(task_name = 'load_warehouse' AND state = 'success')) GROUP BY schedule_id
"""


def retry_report(spark: SparkSession, base: str) -> DataFrame:
    """Runs with any attempt that did not succeed, with retries, failed
    tasks and the run's outcome."""
    runs = common.table(spark, base, common.TASK_RUNS)
    st = F.col("state")
    per_run = runs.groupBy(*RUN_KEY).agg(
        F.max(F.when(st != "success", 1)).alias("_bad"),
        F.countDistinct(F.when(st == "up_for_retry", F.col("task_run_id"))).alias("retries"),
        F.countDistinct(F.when(st == "failed", F.col("task_name"))).alias("failed_tasks"),
        F.max(F.when((F.col("task_name") == "load_warehouse") & (st == "success"), 1)).alias("_ok"),
        F.max(F.when(st == "running", 1)).alias("_running"),
    )
    outcome = F.when(F.col("_ok") == 1, "success").when(F.col("_running") == 1, "running").otherwise("failed")
    return per_run.where(F.col("_bad") == 1).select(*RUN_KEY, "retries", "failed_tasks", outcome.alias("outcome"))


RETRY_REPORT_SQL = """
SELECT feed_id, schedule_id, window_start,
       count(DISTINCT task_run_id) FILTER (WHERE state = 'up_for_retry') AS retries,
       count(DISTINCT task_name) FILTER (WHERE state = 'failed') AS failed_tasks,
       CASE WHEN bool_or(task_name = 'load_warehouse' AND state = 'success') THEN 'success'
            WHEN bool_or(state = 'running') THEN 'running' ELSE 'failed' END AS outcome
FROM task_runs GROUP BY feed_id, schedule_id, window_start HAVING bool_or(state <> 'success')
"""
