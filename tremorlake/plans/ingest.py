"""Fetching, landing and staging feed windows, and loading them.

``ingest_windows`` runs a set of windows as one job: it builds each
window's request, asks a transport for the responses, lands every
response in the raw zone (one folder per feed and window, replaced on
rerun) before anything reads it, decodes the documents under the
declared feed schema, reports windows whose response cannot be loaded,
and writes the features of the others as gzip Parquet in the staged
layout, again one folder per feed and window.

``load_windows`` turns staged windows into warehouse rows.  A rerun of a
window must replace its earlier rows, while windows of overlapping
schedules share days; so the days the windows touch are rebuilt as a
whole from every staged window that overlaps them, written with a
day-level replace, and days left without rows are cleared.

``catch_up`` does both for the windows not loaded yet and records those
that it loaded.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.config import broadcast_if_small, cut_lineage, run_dir
from tremorlake.operators.flatten import stage_documents
from tremorlake.operators.transform import to_warehouse_rows
from tremorlake.operators.windows import window_days
from tremorlake.plans import common
from tremorlake.plans.scheduling import PENDING_WINDOWS_SQL, unloaded_windows
from tremorlake.plans.sqltext import latest_usable_features_sql, ms_ts, region_sql
from tremorlake.plans.warehouse import PARTITIONS, clear_partitions, read_warehouse, replace_days
from tremorlake.schemas import STAGED_FIELDS, WAREHOUSE_PARTITIONED
from tremorlake.sources.feed import WINDOW_KEY, attempt_reason, parse_documents, recorded_transport, request_url
from tremorlake.sources.feed_keys import KEPT, with_undeclared

RAW_SCHEMA = T.StructType([
    T.StructField("request_url", T.StringType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("window_start", T.DateType()),
    T.StructField("window_end", T.DateType()),
])

# Beside the staged columns, what the feed sent under keys outside the declared schema.
STAGED_ZONE_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in STAGED_FIELDS]
    + [T.StructField("undeclared", KEPT),
       T.StructField("feed_id", T.LongType()), T.StructField("window_start", T.DateType()),
       T.StructField("window_end", T.DateType())]
)

Transport = Callable[[DataFrame], DataFrame]


@dataclass
class IngestResult:
    raw_path: str
    staged_path: str
    failures: DataFrame


def spread(df: DataFrame, key: list[str] = WINDOW_KEY) -> DataFrame:
    """Deal ``df`` out over many tasks by ``key``.

    Decoding bodies and opening a folder for every window take far longer than
    their bytes suggest, so Spark by itself would leave them to a task or two.
    It drops a repartition by the plain columns if a join has shuffled by them."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64(*key))


def replace_folders(df: DataFrame, path: str, key: list[str] = WINDOW_KEY) -> None:
    """Write ``df`` as gzip Parquet to ``path``, one folder for each ``key``, in place of
    the folders there; the rows of a key should lie in one task, which then writes one file.

    Tasks put the files of a new table in place themselves, whole, as they end.
    Where there may be folders to replace, the driver does so at the end, one by one."""
    try:
        df.sparkSession.read.schema(df.schema).parquet(path)
        mode = "overwrite"
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        mode = "append"
    (df.write.mode(mode).option("partitionOverwriteMode", "dynamic").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
     .option("compression", "gzip").partitionBy(*key).parquet(path))


def land_raw(responses: DataFrame, raw_path: str) -> None:
    """Land every response in one folder per feed and window; a rerun
    replaces the window's folder.  Parquet keeps bodies of any size unchanged."""
    cols = [f.name for f in RAW_SCHEMA.fields]
    replace_folders(spread(responses.select(*cols)), raw_path)


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMA).parquet(raw_path)


def ingest_windows(
    spark: SparkSession,
    windows: DataFrame,
    transport: Transport,
    raw_path: str,
    staged_path: str,
    failures_path: str,
) -> IngestResult:
    """Fetch, land and stage a set of windows in one job.

    ``windows`` has feed_id, window_start, window_end and base_url.  A
    window fails alone when its response has no status, a status other
    than 200, or a body that is not a FeatureCollection; failures are
    written to ``failures_path`` with the window and the reason."""
    requests = windows.select(*WINDOW_KEY, request_url("base_url", "window_start", "window_end").alias("request_url")).distinct()
    responses = transport(requests)
    if "fetch_id" not in responses.columns:
        responses = responses.withColumn("fetch_id", F.lit(None).cast("long"))
    land_raw(responses, raw_path)

    asked = requests.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi")).first()
    landed = read_raw(spark, raw_path).where(F.col("window_start").between(F.lit(asked["lo"]), F.lit(asked["hi"]))).join(requests.select(*WINDOW_KEY), WINDOW_KEY, "left_semi")
    # Decoded once, used by the failure report and the staged write.
    docs = parse_documents(landed).withColumn("reason", attempt_reason()).persist(StorageLevel.MEMORY_AND_DISK)
    failures = docs.where(F.col("reason").isNotNull()).select(
        *WINDOW_KEY, "request_url", "fetch_id", "http_status", "reason"
    )
    failures.write.mode("overwrite").parquet(failures_path)

    good = with_undeclared(docs.where(F.col("reason").isNull()))
    staged = stage_documents(good, keep=WINDOW_KEY)
    replace_folders(staged, staged_path)
    # A window whose newest response has no features keeps no rows of an earlier one.
    empty = docs.where(F.col("reason").isNotNull() | (F.size("doc.features") == 0)).select(*WINDOW_KEY)
    stale = read_staged_zone(spark, staged_path).select(*WINDOW_KEY).distinct().join(empty, WINDOW_KEY, "left_semi")
    clear_partitions(spark, staged_path, STAGED_ZONE_SCHEMA, WINDOW_KEY, stale.collect())
    docs.unpersist()
    return IngestResult(raw_path, staged_path, spark.read.parquet(failures_path))


def read_staged_zone(spark: SparkSession, staged_path: str) -> DataFrame:
    return spark.read.schema(STAGED_ZONE_SCHEMA).parquet(staged_path)


def recorded_feed_windows(spark: SparkSession, base: str) -> DataFrame:
    """Every window that has fetch attempts, with its feed's base URL."""
    attempts = common.table(spark, base, common.FEED_BODIES)
    feeds = common.table(spark, base, common.FEEDS).select("feed_id", "base_url")
    windows = attempts.select(*WINDOW_KEY).distinct()
    return windows.join(feeds, "feed_id", "left")


def recorded(spark: SparkSession, base: str) -> Transport:
    attempts = common.table(spark, base, common.FEED_BODIES)
    return lambda requests: recorded_transport(requests, attempts)


def window_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Ingest every fetched window, answering requests from the recorded
    attempts, and return the staged rows read back from the staged zone."""
    root = run_dir(spark, "window_ingest")
    result = ingest_windows(
        spark, recorded_feed_windows(spark, base), recorded(spark, base),
        root + "/raw", root + "/staged", root + "/failures",
    )
    return read_staged_zone(spark, result.staged_path).select(*[n for n, _ in STAGED_FIELDS], "window_start")


WINDOW_INGEST_SQL = f"SELECT * EXCLUDE (window_end, feed_id) FROM {latest_usable_features_sql()}"


def load_windows(spark: SparkSession, staged_path: str, warehouse_path: str, windows: DataFrame,
                 max_broadcast_days: int = 2_000_000) -> None:
    """Rebuild in the warehouse every day touched by ``windows`` from all
    staged windows overlapping those days, with a day-level replace."""
    days = window_days(windows.select(*WINDOW_KEY).distinct(), "feed_id").select(F.col("day").alias("event_date"))
    days = days.distinct()
    bounds = days.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return
    staged = read_staged_zone(spark, staged_path).where(
        (F.col("window_start") <= F.lit(bounds["hi"])) & (F.col("window_end") > F.lit(bounds["lo"]))
    )
    rows = to_warehouse_rows(staged, window_start=F.col("window_start"), window_end=F.col("window_end"))
    rows = rows.join(broadcast_if_small(days, max_broadcast_days), "event_date", "left_semi")
    replace_days(rows, warehouse_path, days.withColumn("year", F.year("event_date")))


def feed_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Catch-up load of every fetched window, raw response to warehouse,
    in one job; returns the warehouse read back."""
    root = run_dir(spark, "feed_backfill")
    windows = recorded_feed_windows(spark, base)
    result = ingest_windows(spark, windows, recorded(spark, base), root + "/raw", root + "/staged", root + "/failures")
    load_windows(spark, result.staged_path, root + "/warehouse", windows)
    return read_warehouse(spark, root + "/warehouse")


FEED_BACKFILL_SQL = f"""
SELECT id, properties_mag AS mag, properties_place AS place, {ms_ts('properties_time')} AS time,
       {ms_ts('properties_updated')} AS updated, CAST(properties_tz AS VARCHAR) AS tz, properties_url AS url,
       properties_detail AS detail, properties_felt AS felt, properties_cdi AS cdi, properties_mmi AS mmi,
       properties_alert AS alert, properties_status AS status, properties_tsunami AS tsunami,
       properties_sig AS sig, properties_net AS net, properties_code AS code, properties_ids AS ids,
       properties_sources AS sources, properties_types AS types, properties_nst AS nst,
       properties_dmin AS dmin, properties_rms AS rms, properties_gap AS gap, properties_magType AS magType,
       properties_type AS type, properties_title AS title,
       geometry_coordinates_longitude AS geometry_coordinates_latitude,
       geometry_coordinates_latitude AS geometry_coordinates_longitude, geometry_coordinates_depth,
       {region_sql()} AS region, CAST(year({ms_ts('properties_time')}) AS INTEGER) AS year,
       CAST({ms_ts('properties_time')} AS DATE) AS event_date
FROM {latest_usable_features_sql()}
WHERE properties_time IS NOT NULL AND properties_time >= epoch_ms(CAST(window_start AS TIMESTAMP))
  AND properties_time < epoch_ms(CAST(window_end AS TIMESTAMP))
"""


DONE_SCHEMA = T.StructType([T.StructField("feed_id", T.LongType()), T.StructField("window_start", T.DateType()), T.StructField("window_end", T.DateType())])


def catch_up(spark: SparkSession, pending: DataFrame, transport: Transport, root: str) -> IngestResult:
    """Take every pending window from its request to warehouse rows.

    ``pending`` has feed_id, window_start, window_end and base_url.  The zones,
    the warehouse and the list of loaded windows (``done``) lie under ``root``;
    a later run with the same ``root`` requests only windows not on that list.
    A window whose response cannot be loaded is reported and stays pending."""
    done, warehouse = root + "/done", root + "/warehouse"
    spark.createDataFrame([], DONE_SCHEMA).write.mode("ignore").parquet(done)
    spark.createDataFrame([], WAREHOUSE_PARTITIONED).write.mode("ignore").partitionBy(*PARTITIONS).parquet(warehouse)
    # Two schedules of a feed may share a window.
    windows = pending.groupBy(*WINDOW_KEY).agg(F.min("base_url").alias("base_url"))
    todo = cut_lineage(windows.join(spark.read.schema(DONE_SCHEMA).parquet(done), WINDOW_KEY, "left_anti"))
    result = ingest_windows(spark, todo, transport, root + "/raw", root + "/staged", root + "/failures")
    loaded = todo.select(*WINDOW_KEY).join(result.failures, WINDOW_KEY, "left_anti")
    load_windows(spark, result.staged_path, warehouse, loaded)
    loaded.write.mode("append").parquet(done)
    return result


def catch_up_load(spark: SparkSession, base: str) -> DataFrame:
    """Load all windows that the task log shows as pending, answering requests
    from the recorded attempts; returns the warehouse read back."""
    root = run_dir(spark, "catch_up_load")
    catch_up(spark, unloaded_windows(spark, base), recorded(spark, base), root)
    return read_warehouse(spark, root + "/warehouse")


CATCH_UP_LOAD_SQL = f"""{FEED_BACKFILL_SQL}
  AND (feed_id, window_start, window_end) IN (SELECT (feed_id, window_start, window_end) FROM ({PENDING_WINDOWS_SQL}))
"""
