"""Stream sources and sinks shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tremorlake.config import cut_lineage
from tremorlake.replacement import finish_replacements, replace_partitions


def stream_files(spark: SparkSession, folder: str, schema: T.StructType, pattern: str = "*.parquet",
                 max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """Parquet files arriving in ``folder`` (and its subfolders when
    ``recursive``) whose names match ``pattern``, as a stream under a
    declared schema."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, base: str, name: str, schema: T.StructType, **kw) -> DataFrame:
    """The named table under ``base`` read as a file stream, be it one file or
    a folder of part files: a pattern in the path matches either."""
    return stream_files(spark, f"{base.rstrip('/')}/{name}.parque[t]", schema, **kw)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process what had arrived."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def bucket_of(key: str | list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*([key] if isinstance(key, str) else key)), F.lit(buckets)).cast("int")


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty Parquet table at ``path`` unless one is there."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def swap_buckets(rows: DataFrame, buckets: DataFrame, path: str) -> int:
    """Let ``rows`` be all that their buckets of the table at ``path`` hold.

    Adaptive execution splits a large bucket over several tasks and files."""
    (rows.hint("rebalance", "_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_bucket").parquet(path))
    return 0


def upsert_by_key(changed: DataFrame, path: str, key: str | list[str], buckets: int = 64, bucket: Column | None = None) -> None:
    """Merge ``changed`` rows into the Parquet table at ``path`` by ``key``.

    The table is partitioned into ``buckets`` hash buckets of the key, or by
    the integer ``bucket``, which suits keys that change together.  Only
    buckets holding changed keys are read, merged and rewritten, so replaying
    a batch gives the same table, also after a crash while writing."""
    spark = changed.sparkSession
    changed = cut_lineage(changed.withColumn("_bucket", bucket_of(key, buckets) if bucket is None else bucket))
    ensure_table(spark, path, changed.schema)
    finish_replacements(spark, path, swap_buckets)
    old = spark.read.schema(changed.schema).parquet(path)
    touched = changed.select("_bucket").distinct()
    kept = old.join(touched, "_bucket", "left_semi").join(changed.select(key), key, "left_anti")
    replace_partitions(kept.unionByName(changed), touched, path, swap_buckets)


def read_upserted(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)
