"""Table access shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.operators.revisions import current_events, staged_events_union
from tremorlake.sources.staged import conform
from tremorlake.sources.tables import read_table, table_path

STAGED = "staged_events"
LEGACY = "staged_events_legacy"
WAREHOUSE = "warehouse_events"
FEED_BODIES = "feed_bodies"
FEEDS = "feeds"
SCHEDULES = "load_schedules"
TASK_RUNS = "task_runs"


def staged(spark: SparkSession, base: str) -> DataFrame:
    """The current staged files, on the fixed staged schema."""
    return conform(read_table(spark, base, STAGED))


def legacy(spark: SparkSession, base: str) -> DataFrame:
    """The older staged files, their drifted types conformed."""
    return conform(read_table(spark, base, LEGACY))


def staged_all(spark: SparkSession, base: str) -> DataFrame:
    """Both staged file groups, NaN read as null."""
    return staged_events_union(staged(spark, base), legacy(spark, base))


def current(spark: SparkSession, base: str, keep_deleted: bool = False, columns: list[str] | None = None) -> DataFrame:
    """One row per event, its newest staged revision (see ``current_events``);
    ``columns`` limits what is read to the event columns a job uses."""
    return current_events(staged_all(spark, base), keep_deleted, columns)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


__all__ = ["current", "legacy", "staged", "staged_all", "table", "table_path"]
