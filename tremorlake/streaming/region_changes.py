"""Events per region, kept right while revisions of them arrive.

A running count of rows counts an event again with every revision, and keeps
it after it was deleted or moved.  Here each batch writes signed changes: one
less for the region that an event leaves, one more for the one it enters.
The sum of all changes is what a full recount would give, and a batch costs
as much as the events in it.

For each event the newest revision is kept, with the region it was counted in
before its last batch.  A batch that is processed again after a crash starts
from that region, so it writes the same changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.config import cut_lineage, run_dir
from tremorlake.functions.text import region_of
from tremorlake.operators.revisions import REVISION_ORDER, newest_revision
from tremorlake.plans import common
from tremorlake.plans.sqltext import region_sql, staged_union_sql
from tremorlake.replacement import finish_replacements
from tremorlake.streaming.common import ensure_table, run_until_caught_up, swap_buckets, upsert_by_key
from tremorlake.streaming.staged_stream import staged_stream

STATE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("properties_updated", T.LongType()),
    T.StructField("metadata_generated", T.LongType()), T.StructField("window_start", T.DateType()),
    T.StructField("region", T.StringType()), T.StructField("region_before", T.StringType()),
    T.StructField("batch", T.LongType()), T.StructField("_bucket", T.IntegerType()),
])
#: Batch number of rows that were there before the stream began.
HISTORY = -1


class RegionCounter:
    """Counts of events per region below ``root``, changed batch by batch."""

    def __init__(self, root: str):
        self.events = root + "/events"
        self.changes = root + "/changes"

    def process(self, batch: DataFrame, epoch: int) -> None:
        """Count staged rows in.  Events without an id or a time don't count."""
        spark = batch.sparkSession
        ensure_table(spark, self.events, STATE_SCHEMA)
        finish_replacements(spark, self.events, swap_buckets)
        counted = F.when(~F.col("properties_status").eqNullSafe("deleted"), region_of("properties_place"))
        known = batch.where(F.col("id").isNotNull() & F.col("properties_time").isNotNull())
        new = newest_revision(known.select("id", *REVISION_ORDER, counted.alias("region")), ["id"], REVISION_ORDER)
        held = spark.read.schema(STATE_SCHEMA).parquet(self.events).join(new.select("id"), "id", "left_semi")
        before = F.when(F.col("batch") == epoch, F.col("region_before")).otherwise(F.col("region"))
        newest = newest_revision(new.unionByName(held.select(*new.columns)), ["id"], REVISION_ORDER)
        newest = newest.join(held.select("id", before.alias("region_before")), "id", "left").withColumn("batch", F.lit(epoch).cast("long"))
        newest = cut_lineage(newest)
        upsert_by_key(newest, self.events, "id")
        steps = F.array(F.struct(F.col("region_before").alias("region"), F.lit(-1).alias("change")), F.struct("region", F.lit(1).alias("change")))
        moved = newest.where(~F.col("region").eqNullSafe(F.col("region_before"))).select(F.inline(steps))
        changes = moved.where(F.col("region").isNotNull()).groupBy("region").agg(F.sum("change").alias("change"))
        changes.write.mode("overwrite").parquet(f"{self.changes}/batch={epoch}")

    def counts(self, spark: SparkSession) -> DataFrame:
        """``region`` and ``events`` after all batches so far."""
        changes = spark.read.schema("region string, change long, batch long").parquet(self.changes)
        return changes.groupBy("region").agg(F.sum("change").alias("events")).where(F.col("events") > 0)


def revised_region_counts_query(rows: DataFrame, root: str, available_now: bool = True):
    """Follow staged ``rows`` as they stream in; returns the query and its counter."""
    counter = RegionCounter(root)
    w = rows.writeStream.foreachBatch(counter.process).option("checkpointLocation", root + "/checkpoint")
    return (w.trigger(availableNow=True) if available_now else w).start(), counter


def stream_revised_region_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per region: those of the older staged files first, then changes
    by the staged rows that stream in."""
    root = run_dir(spark, "stream_revised_region_counts")
    RegionCounter(root).process(common.legacy(spark, base), HISTORY)
    query, counter = revised_region_counts_query(staged_stream(spark, base), root)
    run_until_caught_up(query)
    return counter.counts(spark)


STREAM_REVISED_REGION_COUNTS_SQL = f"""
WITH r AS (
  SELECT id, properties_updated, metadata_generated, window_start,
         CASE WHEN properties_status IS DISTINCT FROM 'deleted' THEN {region_sql()} END AS region
  FROM {staged_union_sql()} WHERE id IS NOT NULL AND properties_time IS NOT NULL)
SELECT region, count(*) AS events FROM (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY id ORDER BY properties_updated DESC NULLS LAST,
    metadata_generated DESC NULLS LAST, window_start DESC NULLS LAST, region DESC NULLS LAST) = 1)
WHERE region IS NOT NULL GROUP BY region
"""
