"""Profiling jobs over the staged and raw zones: what a fetched window
really holds before it is loaded.

region_counts          rows per region, most frequent first
time_range             earliest and latest event time per staged document
column_profile         type and non-null count of every staged column
feed_extent            computed count and extent of each raw document vs declared
feed_key_inventory     every key of the raw documents with its types, declared or not
preview_rows           the first rows of the staged table in a defined order
window_size_profile    size of each staged window, to spot oversized ones
staged_datetime_columns readable timestamps beside the epoch-ms columns
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.functions.text import region_of
from tremorlake.functions.timefn import epoch_ms_to_ntz
from tremorlake.operators.flatten import stage_documents
from tremorlake.operators.transform import add_datetime_columns
from tremorlake.plans import common
from tremorlake.plans.sqltext import ms_ts, region_sql
from tremorlake.schemas import STAGED_WITH_WINDOW
from tremorlake.sources.feed import attempt_reason, parse_documents
from tremorlake.sources.feed_keys import is_feature_collection, key_inventory, with_json


def count_regions(rows: DataFrame, place: str = "properties_place") -> DataFrame:
    """Rows per region (null region left out), most frequent first."""
    return (
        rows.select(region_of(place).alias("region"))
        .where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.col("events").desc(), F.col("region"))
    )


def region_counts(spark: SparkSession, base: str) -> DataFrame:
    """Staged rows per region, repeats and revisions each counted."""
    return count_regions(common.staged(spark, base))


REGION_COUNTS_SQL = f"""
SELECT region, count(*) AS events
FROM (SELECT {region_sql()} AS region FROM staged_events)
WHERE region IS NOT NULL GROUP BY region ORDER BY events DESC, region
"""


def region_counts_from_documents(documents: DataFrame, body: str = "body") -> DataFrame:
    """Parse FeatureCollection texts, flatten their features and count
    events per region: the smallest end-to-end slice of the loader."""
    docs = parse_documents(documents, body)
    return count_regions(stage_documents(docs))


def time_range(spark: SparkSession, base: str) -> DataFrame:
    """Earliest and latest event time of each staged document."""
    t = F.col("properties_time")
    agg = common.staged(spark, base).groupBy("metadata_url", "window_start").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(t.isNull(), 1)).alias("null_time_rows"),
        F.min(t).alias("_min"),
        F.max(t).alias("_max"),
    )
    return agg.select(
        "metadata_url", "window_start", "row_count", "null_time_rows",
        epoch_ms_to_ntz("_min").alias("min_time"), epoch_ms_to_ntz("_max").alias("max_time"),
    )


TIME_RANGE_SQL = f"""
SELECT metadata_url, window_start, count(*) AS row_count,
       count(*) FILTER (WHERE properties_time IS NULL) AS null_time_rows,
       {ms_ts('min(properties_time)')} AS min_time, {ms_ts('max(properties_time)')} AS max_time
FROM staged_events GROUP BY metadata_url, window_start
"""


def profile_columns(df: DataFrame) -> DataFrame:
    """Position, name, type and non-null count of every column, with the
    row count: one aggregation pass, then an unpivot."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("total_rows")] + [
        F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)
    ]
    counts = df.agg(*aggs)
    meta = df.sparkSession.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString(), f"c{i}") for i, f in enumerate(fields)],
        "position int, column_name string, data_type string, slot string",
    )
    stacked = counts.select(
        "total_rows",
        F.explode(F.map_from_arrays(
            F.array(*[F.lit(f"c{i}") for i in range(len(fields))]),
            F.array(*[F.col(f"c{i}") for i in range(len(fields))]),
        )).alias("slot", "non_null"),
    )
    return meta.join(F.broadcast(stacked), "slot").select(
        "position", "column_name", "data_type", F.col("non_null").cast("long"), F.col("total_rows").cast("long")
    )


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Profile of the staged table as read."""
    return profile_columns(common.table(spark, base, common.STAGED))


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"count({f.name}) AS non_null, count(*) AS total_rows FROM staged_events"
    for i, f in enumerate(STAGED_WITH_WINDOW.fields)
)


def document_extent(docs: DataFrame, doc: str = "doc") -> DataFrame:
    """Per decoded document: declared and actual feature count, and the
    min/max of each coordinate position over complete positions, compared
    with the declared bounding box.  Higher-order functions on the
    feature array keep this a per-row projection, with no explode."""
    feats = F.col(f"{doc}.features")
    full = F.filter(feats, lambda f: F.coalesce(F.size(f["geometry"]["coordinates"]) >= 3, F.lit(False)))

    def axis(i: int):
        return F.transform(full, lambda f: f["geometry"]["coordinates"][i])

    ext = {}
    for i, name in enumerate(["longitude", "latitude", "depth"]):
        ext[f"min_{name}"] = F.array_min(axis(i))
        ext[f"max_{name}"] = F.array_max(axis(i))
    out = docs.select(
        "*",
        F.col(f"{doc}.metadata.count").alias("declared_count"),
        F.coalesce(F.size(feats), F.lit(0)).cast("long").alias("feature_count"),
        *[v.alias(k) for k, v in ext.items()],
    )
    computed = F.array(*[F.col(k) for k in [
        "min_longitude", "min_latitude", "min_depth", "max_longitude", "max_latitude", "max_depth"]])
    bbox = F.col(f"{doc}.bbox")
    bbox_absent = bbox.isNull() | (F.size(bbox) == 0)
    ext_absent = F.col("min_longitude").isNull()
    bbox_ok = (
        F.when(bbox_absent & ext_absent, True)
        .when(bbox_absent | ext_absent, False)
        .otherwise(F.coalesce(bbox == computed, F.lit(False)))
    )
    return out.withColumns({
        "count_matches": F.coalesce(F.col("declared_count") == F.col("feature_count"), F.lit(False)),
        "bbox_matches": bbox_ok,
    })


def feed_extent(spark: SparkSession, base: str) -> DataFrame:
    """Computed versus declared count and extent of every usable raw document."""
    attempts = parse_documents(common.table(spark, base, common.FEED_BODIES).select("fetch_id", "http_status", "body"))
    usable = attempts.where(attempt_reason().isNull())
    return document_extent(usable).select(
        "fetch_id", "declared_count", "feature_count",
        "min_longitude", "min_latitude", "min_depth", "max_longitude", "max_latitude", "max_depth",
        "count_matches", "bbox_matches",
    )


def feed_key_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Every key of the usable feed documents with its JSON types."""
    good = common.table(spark, base, common.FEED_BODIES).where("http_status = 200")
    documents = with_json(good.select(F.col("fetch_id").alias("document"), "body")).where(is_feature_collection(F.col("json")))
    return key_inventory(documents.select("document", "json"))


def preview_rows(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The first ``n`` staged rows by time (nulls last), id, window, document."""
    return (
        common.staged(spark, base)
        .select("id", "properties_time", "properties_mag", "properties_place", "window_start", "metadata_url")
        .orderBy(F.col("properties_time").asc_nulls_last(), "id", "window_start", "metadata_url")
        .limit(n)
        .drop("metadata_url")
    )


PREVIEW_ROWS_SQL = """
SELECT id, properties_time, properties_mag, properties_place, window_start FROM staged_events
ORDER BY properties_time ASC NULLS LAST, id, window_start, metadata_url LIMIT 20
"""


def window_size_profile(spark: SparkSession, base: str) -> DataFrame:
    """Documents, rows, largest document and distinct ids per staged window."""
    rows = common.staged(spark, base).select("window_start", "metadata_url", "id")
    per_doc = rows.groupBy("window_start", "metadata_url").agg(F.count(F.lit(1)).alias("n"))
    sizes = per_doc.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("n").alias("row_count"),
        F.max("n").alias("max_document_rows"),
    )
    ids = rows.groupBy("window_start").agg(F.countDistinct("id").alias("distinct_ids"))
    return sizes.join(ids, "window_start").select(
        "window_start", "documents", "row_count", "max_document_rows", "distinct_ids"
    )


WINDOW_SIZE_PROFILE_SQL = """
SELECT window_start, count(DISTINCT metadata_url) AS documents, count(*) AS row_count,
       max(n) AS max_document_rows, count(DISTINCT id) AS distinct_ids
FROM (SELECT *, count(*) OVER (PARTITION BY window_start, metadata_url) AS n FROM staged_events)
GROUP BY window_start
"""


def staged_datetime_columns(spark: SparkSession, base: str) -> DataFrame:
    """Every staged row with ``*_datetime`` timestamps for its three epoch-ms columns."""
    return add_datetime_columns(
        common.staged(spark, base), ["metadata_generated", "properties_time", "properties_updated"]
    )


STAGED_DATETIME_COLUMNS_SQL = f"""
SELECT *, {ms_ts('metadata_generated')} AS metadata_generated_datetime,
       {ms_ts('properties_time')} AS properties_time_datetime,
       {ms_ts('properties_updated')} AS properties_updated_datetime
FROM staged_events
"""
