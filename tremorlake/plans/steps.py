"""Each step of the loader as a job of its own over the given tables, so
a step can be run, inspected and timed in isolation.

Source and sink steps       feed_fetch, raw_json_land, geojson_scan,
                            staged_parquet_write, parquet_scan,
                            warehouse_append, warehouse_day_partition,
                            warehouse_region_cluster, warehouse_year_route,
                            monthly_parquet_append
Row and column steps        explode_features, flatten_structs,
                            unpack_coordinates, flatten_metadata,
                            cast_nullable_ints, epoch_ms_to_timestamp,
                            extract_region, strip_column_prefix,
                            select_event_columns, conform_schema,
                            window_filter, union_batches
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.config import run_dir
from tremorlake.operators import flatten, transform
from tremorlake.plans import common, ingest, lake, warehouse
from tremorlake.schemas import STAGED_WITH_WINDOW, WAREHOUSE, WAREHOUSE_COLUMNS
from tremorlake.sources.feed import attempt_reason, parse_documents


def _recorded_responses(spark: SparkSession, base: str) -> DataFrame:
    windows = ingest.recorded_feed_windows(spark, base)
    requests = windows.select("feed_id", "window_start", "window_end",
                              ingest.request_url("base_url", "window_start", "window_end").alias("request_url"))
    return ingest.recorded(spark, base)(requests)


def feed_fetch(spark: SparkSession, base: str) -> DataFrame:
    """The response to every window's request, answered from recorded attempts."""
    return _recorded_responses(spark, base).select(
        "feed_id", "window_start", "window_end", "request_url", "fetch_id", "fetched_at", "http_status",
        "content_type", F.length("body").alias("body_chars"),
    )


def raw_json_land(spark: SparkSession, base: str) -> DataFrame:
    """Land every window's response in the raw zone and read it back."""
    path = run_dir(spark, "raw_json_land") + "/raw"
    ingest.land_raw(_recorded_responses(spark, base), path)
    return ingest.read_raw(spark, path)


def _documents(spark: SparkSession, base: str) -> DataFrame:
    attempts = common.table(spark, base, common.FEED_BODIES).select("fetch_id", "window_start", "http_status", "body")
    return parse_documents(attempts).withColumn("reason", attempt_reason())


def geojson_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every fetch attempt decoded under the feed schema."""
    d = _documents(spark, base)
    return d.select(
        "fetch_id", "http_status", F.col("doc.type").alias("type"), F.col("doc.metadata.count").alias("declared_count"),
        F.size("doc.features").alias("features"), F.col("doc._corrupt_record").isNotNull().alias("corrupt"), "reason",
    )


def _usable(spark: SparkSession, base: str) -> DataFrame:
    return _documents(spark, base).where(F.col("reason").isNull())


def explode_features(spark: SparkSession, base: str) -> DataFrame:
    """One row per feature of every usable document, with its metadata."""
    return flatten.explode_features(_usable(spark, base), keep=["fetch_id"])


def flatten_structs(spark: SparkSession, base: str) -> DataFrame:
    rows = flatten.explode_features(_usable(spark, base), keep=["fetch_id"])
    return flatten.flatten_structs(rows, "_", only=["properties", "geometry"])


def unpack_coordinates(spark: SparkSession, base: str) -> DataFrame:
    return flatten.unpack_coordinates(flatten_structs(spark, base))


def flatten_metadata(spark: SparkSession, base: str) -> DataFrame:
    return flatten.flatten_metadata(unpack_coordinates(spark, base))


def cast_nullable_ints(spark: SparkSession, base: str) -> DataFrame:
    """The older staged files' double counts as exact bigints."""
    raw = common.table(spark, base, common.LEGACY).select("id", "window_start", "properties_felt", "properties_nst")
    return flatten.cast_nullable_ints(raw, ["properties_felt", "properties_nst"])


def staged_parquet_write(spark: SparkSession, base: str) -> DataFrame:
    """Write the staged table as gzip Parquet, one folder per window,
    replacing a window's folder on rerun, and read it back."""
    path = run_dir(spark, "staged_parquet_write") + "/staged"
    (common.staged(spark, base).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "gzip").partitionBy("window_start").parquet(path))
    return spark.read.schema(STAGED_WITH_WINDOW).parquet(path)


def parquet_scan(spark: SparkSession, base: str) -> DataFrame:
    """The staged table read under the fixed staged schema."""
    return spark.read.schema(STAGED_WITH_WINDOW).parquet(common.table_path(base, common.STAGED))


def epoch_ms_to_timestamp(spark: SparkSession, base: str) -> DataFrame:
    return transform.epoch_ms_to_timestamp(common.staged(spark, base), ["properties_time", "properties_updated"])


def extract_region(spark: SparkSession, base: str) -> DataFrame:
    return transform.extract_region(common.staged(spark, base)).select("id", "properties_place", "region")


def strip_column_prefix(spark: SparkSession, base: str) -> DataFrame:
    return transform.strip_column_prefix(common.staged(spark, base))


def select_event_columns(spark: SparkSession, base: str) -> DataFrame:
    staged = transform.true_axes(common.staged(spark, base))
    renamed = transform.strip_column_prefix(transform.extract_region(staged))
    return transform.select_event_columns(renamed)


def conform_schema(spark: SparkSession, base: str) -> DataFrame:
    staged = transform.epoch_ms_to_timestamp(transform.true_axes(common.staged(spark, base)), ["properties_time", "properties_updated"])
    renamed = transform.strip_column_prefix(transform.extract_region(staged))
    return transform.conform_schema(renamed, WAREHOUSE)


def window_filter(spark: SparkSession, base: str) -> DataFrame:
    """Staged rows whose time lies inside their window."""
    staged = common.staged(spark, base)
    check = transform.window_check(F.col("properties_time"), F.col("window_start"), transform.staged_window_end())
    return staged.where(check == transform.KEPT)


def warehouse_append(spark: SparkSession, base: str) -> DataFrame:
    """Append the staged table's rows to a fresh warehouse and read it back."""
    return warehouse.staged_to_warehouse(spark, base)


def _loaded(spark: SparkSession, base: str, job: str) -> DataFrame:
    path = run_dir(spark, job) + "/warehouse"
    warehouse.load_staged(spark, common.table_path(base, common.STAGED), path)
    return warehouse.read_warehouse(spark, path).withColumn("_file", F.input_file_name())


def warehouse_day_partition(spark: SparkSession, base: str) -> DataFrame:
    """Day partitions of a fresh load: rows and files per (year, event_date)."""
    return _loaded(spark, base, "warehouse_day_partition").groupBy("year", "event_date").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("_file").alias("files")
    )


def warehouse_region_cluster(spark: SparkSession, base: str) -> DataFrame:
    """Per warehouse file: rows, distinct regions and the region range it
    holds, the statistics region clustering lets readers skip on."""
    return _loaded(spark, base, "warehouse_region_cluster").groupBy("year", "event_date", "_file").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("region").alias("regions"),
        F.min("region").alias("min_region"), F.max("region").alias("max_region"),
    ).drop("_file")


def warehouse_year_route(spark: SparkSession, base: str) -> DataFrame:
    """The per-year tables as filtered views of one table: rows and day
    range per year."""
    return _loaded(spark, base, "warehouse_year_route").groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"), F.min("event_date").alias("first_day"), F.max("event_date").alias("last_day")
    )


def monthly_parquet_append(spark: SparkSession, base: str) -> DataFrame:
    """Append transformed staged batches to a year/month folder; read it back."""
    path = run_dir(spark, "monthly_parquet_append") + "/monthly"
    lake.append_monthly(common.staged(spark, base), path)
    return spark.read.parquet(path)


def union_batches(spark: SparkSession, base: str) -> DataFrame:
    """UNION ALL of two batches in different states: the current staged
    files transformed and renamed, the older files still prefixed.  Both
    are conformed to the same warehouse-style columns first."""
    renamed = lake.monthly_batch(common.staged(spark, base))
    return lake.union_batches([renamed, common.legacy(spark, base)]).select(*WAREHOUSE_COLUMNS, "window_start")
