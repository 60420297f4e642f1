"""Load windows: cutting time at fixed days of the month.

A schedule starts a window on every date from its start date to its end
date (inclusive) whose day of month is one of its cut days; each window
ends where the next one of that schedule starts, searching one month
past the end date for the last end.  Windows of one schedule therefore
neither overlap nor leave gaps.

Spark's ``window`` function has no calendar-month unit, so windows are
built as a small table from the schedule definitions and events are
matched to them through an equi-join on the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.config import broadcast_if_small


def schedule_windows(schedules: DataFrame, key: str = "schedule_id") -> DataFrame:
    """One row per window: ``key``, window_start, window_end, days."""
    days = schedules.select(
        key, "cut_days", "end_date",
        F.explode(F.sequence("start_date", F.add_months("end_date", 1), F.expr("INTERVAL 1 DAY"))).alias("d"),
    ).where(F.array_contains("cut_days", F.dayofmonth("d")))
    w = Window.partitionBy(key).orderBy("d")
    cuts = days.withColumn("window_end", F.lead("d").over(w))
    return cuts.where((F.col("d") <= F.col("end_date")) & F.col("window_end").isNotNull()).select(
        key,
        F.col("d").alias("window_start"),
        "window_end",
        F.datediff("window_end", "d").alias("days"),
    )


def window_days(windows: DataFrame, key: str = "schedule_id") -> DataFrame:
    """Every day of every window, for equi-joins on the day."""
    return windows.select(
        key, "window_start", "window_end",
        F.explode(F.sequence("window_start", F.date_sub("window_end", 1), F.expr("INTERVAL 1 DAY"))).alias("day"),
    )


def assign_windows(events: DataFrame, windows: DataFrame, day_col: str, key: str = "schedule_id",
                   max_broadcast_days: int = 2_000_000) -> DataFrame:
    """Match each event to the window of each schedule holding its day.

    The day table grows with the calendar span of the schedules, not with
    the events; it is broadcast only after its size is checked."""
    days = broadcast_if_small(window_days(windows, key), max_broadcast_days)
    return events.join(days, events[day_col] == days["day"]).drop("day")


def overlapping_windows(windows: DataFrame, key: str = "schedule_id") -> DataFrame:
    """Pairs of windows of different schedules whose ranges overlap.

    Candidate pairs meet through the months they touch, so the self-join
    is an equi-join; touching windows do not overlap."""
    months = windows.select(
        key, "window_start", "window_end",
        F.explode(F.sequence(F.trunc("window_start", "month"), F.trunc(F.date_sub("window_end", 1), "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("m"),
    )
    a = months.select(*[F.col(c).alias(f"{c}_a") for c in (key, "window_start", "window_end")], "m")
    b = months.select(*[F.col(c).alias(f"{c}_b") for c in (key, "window_start", "window_end")], "m")
    pairs = a.join(b, "m").where(
        (F.col(f"{key}_a") < F.col(f"{key}_b"))
        & (F.col("window_start_a") < F.col("window_end_b"))
        & (F.col("window_start_b") < F.col("window_end_a"))
    ).drop("m").distinct()
    return pairs.select(
        F.col(f"{key}_a").alias("schedule_a"), "window_start_a",
        F.col(f"{key}_b").alias("schedule_b"), "window_start_b",
        F.greatest("window_start_a", "window_start_b").alias("overlap_start"),
        F.least("window_end_a", "window_end_b").alias("overlap_end"),
    )
