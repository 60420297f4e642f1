"""The warehouse: one table of events, partitioned by year and day and
sorted by region inside each day.

write_warehouse        append rows, or replace the days present in them
read_warehouse         read the table back under its declared schema
load_staged            staged files -> warehouse rows -> table, with a
                       report of rows the window filter dropped
dedup_warehouse        collapse exact repeats, rewriting only their days
upsert_latest          keep one row per event id, its newest revision

Writes are idempotent where the job calls for it: a day replace writes
whole days with dynamic partition overwrite, so a retried or rerun job
leaves the same table.  Jobs that rewrite days from their own old rows keep
a copy until they are done, so that a crash in between loses nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.config import cut_lineage, run_dir
from tremorlake.operators.revisions import newest_revision
from tremorlake.operators.transform import AFTER, BEFORE, KEPT, NULL_TIME, to_warehouse_rows
from tremorlake.plans import common
from tremorlake.plans.sqltext import WAREHOUSE_COLUMN_LIST, staged_union_sql, warehouse_rows_sql
from tremorlake.replacement import finish_replacements, replace_partitions
from tremorlake.schemas import (
    STAGED_WITH_WINDOW,
    WAREHOUSE,
    WAREHOUSE_COMPAT_PARTITIONED,
    WAREHOUSE_PARTITIONED,
)
from tremorlake.sources.staged import nan_to_null

PARTITIONS = ["year", "event_date"]
APPEND = "append"
REPLACE = "replace"


def _writer(rows: DataFrame, mode: str, max_records_per_file: int):
    # Rebalance by day lets adaptive execution split a heavy day over
    # several tasks while keeping each day's rows together; the sort keeps
    # one region's rows adjacent so row-group statistics skip the rest.
    laid_out = rows.hint("rebalance", *PARTITIONS).sortWithinPartitions(*PARTITIONS, "region")
    w = laid_out.write.partitionBy(*PARTITIONS).option("maxRecordsPerFile", max_records_per_file)
    if mode == APPEND:
        return w.mode("append")
    if mode == REPLACE:
        return w.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    raise ValueError(f"unknown write mode {mode!r}")


def write_warehouse(rows: DataFrame, path: str, mode: str = APPEND, max_records_per_file: int = 1_000_000) -> None:
    """Write warehouse rows (31 columns plus ``year`` and ``event_date``).

    ``append`` adds rows as they are, without deduplication.  ``replace``
    rewrites every day present in ``rows`` and leaves other days alone."""
    _writer(rows, mode, max_records_per_file).parquet(path)


def read_warehouse(spark: SparkSession, path: str, compat: bool = False, start: date | None = None, end: date | None = None) -> DataFrame:
    """The warehouse at ``path``; of a period from ``start`` to before ``end``
    only the day partitions inside it are listed and read."""
    schema = WAREHOUSE_COMPAT_PARTITIONED if compat else WAREHOUSE_PARTITIONED
    rows = spark.read.schema(schema).parquet(path)
    if start is not None:
        rows = rows.where((F.col("year") >= start.year) & (F.col("event_date") >= F.lit(start)))
    if end is not None:
        rows = rows.where((F.col("year") <= end.year) & (F.col("event_date") < F.lit(end)))
    return rows


def warehouse_days(spark: SparkSession, path: str) -> DataFrame | None:
    """The (year, event_date) partitions holding rows, or None when the
    table does not exist yet."""
    try:
        return read_warehouse(spark, path).select(*PARTITIONS).distinct()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def clear_partitions(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], parts: list) -> int:
    """Empty the given partitions (rows with ``keys``, dates or numbers) of the
    Parquet table at ``path``.

    A dynamic partition overwrite only replaces partitions it writes rows
    to, so one whose rows all went away is cleared with Spark SQL's
    static-partition ``INSERT OVERWRITE`` of no rows, through a temporary
    external table over the same folder (dropping it keeps the data)."""
    if not parts:
        return 0
    name = f"tremorlake_parts_{uuid.uuid4().hex}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY ({', '.join(keys)}) LOCATION '{path}'")
    try:
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in schema.fields if f.name not in keys)
        for part in parts:
            where = ", ".join(f"{k}=DATE'{part[k]}'" if isinstance(schema[k].dataType, T.DateType) else f"{k}={int(part[k])}" for k in keys)
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({where}) SELECT {nothing} WHERE false")
    finally:
        spark.sql(f"DROP TABLE {name}")
    return len(parts)


def clear_days(spark: SparkSession, path: str, days: list) -> int:
    """Empty the given (year, event_date) partitions of the warehouse."""
    return clear_partitions(spark, path, WAREHOUSE_PARTITIONED, PARTITIONS, days)


def replace_days(rows: DataFrame, path: str, days: DataFrame) -> int:
    """Write ``rows`` replacing the days they hold, then clear every day
    of ``days`` (year, event_date) that still holds old rows but received
    none.  Returns the number of days cleared."""
    spark = rows.sparkSession
    write_warehouse(rows, path, REPLACE)
    existing = warehouse_days(spark, path)
    if existing is None:
        return 0
    emptied = (days.select(*PARTITIONS).distinct().join(existing, PARTITIONS, "left_semi")
               .join(rows.select(*PARTITIONS).distinct(), PARTITIONS, "left_anti"))
    return clear_days(spark, path, emptied.collect())


def swap_days(rows: DataFrame, days: DataFrame, path: str) -> int:
    """Let ``rows`` be all that ``days`` (year, event_date) of the warehouse at
    ``path`` hold.  Returns the number of days left without rows."""
    write_warehouse(rows, path, REPLACE)
    emptied = days.join(rows.select(*PARTITIONS).distinct(), PARTITIONS, "left_anti")
    return clear_days(rows.sparkSession, path, emptied.collect())


@dataclass
class LoadReport:
    """Rows written and rows the window filter dropped, by reason."""

    loaded: int
    null_time: int
    before_window: int
    at_or_after_end: int

    @property
    def dropped(self) -> int:
        return self.null_time + self.before_window + self.at_or_after_end

    def save(self, spark: SparkSession, path: str) -> None:
        """Append this report as one row of a small Parquet table."""
        spark.createDataFrame(
            [(self.loaded, self.null_time, self.before_window, self.at_or_after_end)],
            "loaded long, null_time long, before_window long, at_or_after_end long",
        ).withColumn("reported_at", F.current_timestamp()).write.mode("append").parquet(path)


def load_rows(staged: DataFrame, output: str, compat: bool = False, mode: str = APPEND) -> LoadReport:
    """Transform staged rows, drop those outside their window, and write
    the rest to the warehouse at ``output``.  The drop counts are gathered
    while the rows are written, without a second pass."""
    checked = to_warehouse_rows(staged, compat=compat, keep_check=True)
    obs = Observation("window_filter")
    c = F.col("window_check")
    observed = checked.observe(
        obs,
        F.count(F.when(c == KEPT, 1)).alias(KEPT),
        F.count(F.when(c == NULL_TIME, 1)).alias(NULL_TIME),
        F.count(F.when(c == BEFORE, 1)).alias(BEFORE),
        F.count(F.when(c == AFTER, 1)).alias(AFTER),
    )
    write_warehouse(observed.where(c == KEPT).drop("window_check"), output, mode)
    m = obs.get
    return LoadReport(int(m[KEPT]), int(m[NULL_TIME]), int(m[BEFORE]), int(m[AFTER]))


def load_staged(spark: SparkSession, input_path: str, output: str, compat: bool = False, mode: str = APPEND,
                report_path: str | None = None) -> LoadReport:
    """Load staged Parquet at ``input_path`` into the warehouse at ``output``,
    reading the files under the fixed staged schema.  The counts of loaded
    and dropped rows are returned and, with ``report_path``, appended to a
    report table there."""
    staged = spark.read.schema(STAGED_WITH_WINDOW).parquet(input_path)
    report = load_rows(staged, output, compat, mode)
    if report_path:
        report.save(spark, report_path)
    return report


def staged_to_warehouse(spark: SparkSession, base: str) -> DataFrame:
    """Append the staged table to a fresh warehouse and read it back."""
    root = run_dir(spark, "staged_to_warehouse")
    out = root + "/warehouse"
    load_staged(spark, common.table_path(base, common.STAGED), out, report_path=root + "/load_report")
    return read_warehouse(spark, out)


STAGED_TO_WAREHOUSE_SQL = f"SELECT * FROM {warehouse_rows_sql('staged_events')}"


def staged_to_warehouse_compat(spark: SparkSession, base: str) -> DataFrame:
    """The same load in the original layout: staged coordinate names,
    coordinates as text, year of the window start."""
    root = run_dir(spark, "staged_to_warehouse_compat")
    out = root + "/warehouse"
    load_staged(spark, common.table_path(base, common.STAGED), out, compat=True, report_path=root + "/load_report")
    return read_warehouse(spark, out, compat=True)


def existing_warehouse(spark: SparkSession, base: str, job: str) -> str:
    """Lay the earlier warehouse load out as a warehouse table under a
    fresh folder and return its path."""
    path = run_dir(spark, job) + "/warehouse"
    write_warehouse(common.table(spark, base, common.WAREHOUSE).select(*WAREHOUSE_PARTITIONED.fieldNames()), path)
    return path


def warehouse_replace_rerun(spark: SparkSession, base: str) -> DataFrame:
    """Reload staged history into the warehouse, replacing whole days."""
    path = existing_warehouse(spark, base, "warehouse_replace_rerun")
    load_rows(common.staged_all(spark, base), path, mode=REPLACE)
    return read_warehouse(spark, path)


WAREHOUSE_REPLACE_RERUN_SQL = f"""
WITH n AS (SELECT * FROM {warehouse_rows_sql(staged_union_sql())})
SELECT {WAREHOUSE_COLUMN_LIST} FROM warehouse_events WHERE event_date NOT IN (SELECT event_date FROM n)
UNION ALL SELECT * FROM n
"""


def repeat_days(table: DataFrame) -> DataFrame:
    """Days holding at least one row that repeats another exactly."""
    counted = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_n"))
    return counted.where(F.col("_n") > 1).select(*PARTITIONS).distinct()


def dedup_warehouse(spark: SparkSession, path: str) -> int:
    """Collapse exact repeats in the warehouse at ``path``, rewriting only
    the days that held them.  Returns the number of days rewritten."""
    finish_replacements(spark, path, swap_days)
    table = read_warehouse(spark, path)
    days = cut_lineage(repeat_days(table))
    n = days.count()
    if n:
        replace_partitions(table.join(days, PARTITIONS, "left_semi").distinct(), days, path, swap_days)
    return n


def warehouse_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Compact the earlier warehouse load after its retried appends."""
    path = existing_warehouse(spark, base, "warehouse_dedup")
    dedup_warehouse(spark, path)
    return read_warehouse(spark, path)


WAREHOUSE_DEDUP_SQL = f"SELECT DISTINCT {WAREHOUSE_COLUMN_LIST} FROM warehouse_events"


@dataclass
class UpsertReport:
    days_rewritten: int
    days_emptied: int


def upsert_latest(spark: SparkSession, path: str, staged: DataFrame) -> UpsertReport:
    """Upsert staged revisions into the warehouse at ``path`` by event id.

    Candidates are the warehouse rows and the staged rows inside their
    window.  The result holds one row per id: the candidate with the
    greatest ``updated``; on a tie a staged row beats a warehouse row,
    then the newer document, then the later window.

    Ids that are neither staged nor repeated in the warehouse keep their
    rows: only the days holding other ids are read whole, and only days whose
    content changes are rewritten.

    A day whose every row was superseded by a revision on another day is
    cleared; such days are counted in the report."""
    finish_replacements(spark, path, swap_days)
    cols = WAREHOUSE_PARTITIONED.fieldNames()
    old = read_warehouse(spark, path)
    order = ["updated", "_src", "metadata_generated", "window_start"]
    new = to_warehouse_rows(staged, carry=["metadata_generated", "window_start"]).withColumn("_src", F.lit(1))
    new = cut_lineage(newest_revision(new.select(*cols, "_src", "metadata_generated", "window_start"), ["id"], order))
    places = old.select("id", *PARTITIONS)
    repeated = places.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    touched = cut_lineage(new.select("id").unionByName(repeated.select("id")).distinct())
    held = cut_lineage(places.join(touched, "id", "left_semi").groupBy(*PARTITIONS).agg(F.count(F.lit(1)).alias("_old")))
    replaced = old.join(held.select(*PARTITIONS), PARTITIONS, "left_semi").join(touched, "id", "left_semi")
    candidates = replaced.select(
        *cols, F.lit(0).alias("_src"), F.lit(None).cast("long").alias("metadata_generated"),
        F.lit(None).cast("date").alias("window_start"),
    ).unionByName(new)
    best = cut_lineage(newest_revision(candidates, ["id"], order))
    kept = best.groupBy(*PARTITIONS).agg(
        F.count(F.when(F.col("_src") == 0, 1)).alias("_kept"), F.count(F.when(F.col("_src") == 1, 1)).alias("_new")
    )
    days = held.join(kept, PARTITIONS, "full").na.fill(0, ["_old", "_kept", "_new"])
    changed = cut_lineage(days.where((F.col("_old") != F.col("_kept")) | (F.col("_new") > 0)).select(*PARTITIONS))
    rewritten = changed.count()
    if not rewritten:
        return UpsertReport(0, 0)
    others = old.join(changed, PARTITIONS, "left_semi").join(touched, "id", "left_anti").select(*cols)
    rows = others.unionByName(best.join(changed, PARTITIONS, "left_semi").select(*cols))
    return UpsertReport(rewritten, replace_partitions(rows, changed, path, swap_days))


def latest_revision_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Upsert both staged groups into the earlier warehouse load."""
    path = existing_warehouse(spark, base, "latest_revision_upsert")
    upsert_latest(spark, path, common.staged_all(spark, base))
    return read_warehouse(spark, path)


LATEST_REVISION_UPSERT_SQL = f"""
WITH c AS (
  SELECT {WAREHOUSE_COLUMN_LIST}, 0 AS src, NULL::BIGINT AS gen, NULL::DATE AS win FROM warehouse_events
  UNION ALL
  SELECT * FROM {warehouse_rows_sql(staged_union_sql(), ", 1 AS src, metadata_generated AS gen, window_start AS win")})
SELECT {WAREHOUSE_COLUMN_LIST} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, src DESC,
                               gen DESC NULLS LAST, win DESC NULLS LAST) AS rn FROM c) WHERE rn = 1
"""


def compare_with_year_before(spark: SparkSession, path: str, start: date, end: date) -> DataFrame:
    """Events and largest magnitude per region from ``start`` to before ``end``
    and in the same period a year earlier.

    In each period an event counts by its newest revision, unless that is
    deleted.  Only the days of the two periods are read."""
    year_before = [F.add_months(F.lit(d), -12) for d in (start, end)]
    rows = read_warehouse(spark, path, start=date(start.year - 1, 1, 1), end=end)
    day = F.col("event_date")
    now, before = (day >= F.lit(start)) & (day < F.lit(end)), (day >= year_before[0]) & (day < year_before[1])
    # Periods of over a year overlap, so a row may count in both.
    in_periods = rows.where(now | before).withColumn("current", F.explode(F.array_compact(F.array(F.when(now, True), F.when(before, False)))))
    events = nan_to_null(in_periods.select("current", "id", "updated", "mag", "region", "status"))
    newest = newest_revision(events, ["current", "id"], ["updated", "mag", "region", "status"]).where(~F.col("status").eqNullSafe("deleted"))
    current = F.col("current")
    return newest.groupBy("region").agg(
        F.count_if(current).alias("events"), F.count_if(~current).alias("previous_events"),
        (F.count_if(current) - F.count_if(~current)).alias("change"),
        F.max(F.when(current, F.col("mag"))).alias("max_mag"), F.max(F.when(~current, F.col("mag"))).alias("previous_max_mag"),
    )


def warehouse_period_comparison(spark: SparkSession, base: str, start: date = date(2015, 4, 1), end: date = date(2015, 7, 1)) -> DataFrame:
    """Activity per region in a period against the same period a year before."""
    return compare_with_year_before(spark, existing_warehouse(spark, base, "warehouse_period_comparison"), start, end)


WAREHOUSE_PERIOD_COMPARISON_SQL = """
WITH e AS (
  SELECT event_date >= DATE '2015-04-01' AS now, id, region, status, CASE WHEN isnan(mag) THEN NULL ELSE mag END AS mag
  FROM warehouse_events
  WHERE event_date >= DATE '2015-04-01' AND event_date < DATE '2015-07-01'
     OR event_date >= DATE '2014-04-01' AND event_date < DATE '2014-07-01'
  QUALIFY row_number() OVER (PARTITION BY now, id ORDER BY updated DESC NULLS LAST, CASE WHEN isnan(mag) THEN NULL ELSE mag END DESC NULLS LAST,
                             region DESC NULLS LAST, status DESC NULLS LAST) = 1)
SELECT region, count(*) FILTER (now) AS events, count(*) FILTER (NOT now) AS previous_events,
       count(*) FILTER (now) - count(*) FILTER (NOT now) AS change,
       max(mag) FILTER (now) AS max_mag, max(mag) FILTER (NOT now) AS previous_max_mag
FROM e WHERE status IS DISTINCT FROM 'deleted' GROUP BY region
"""
