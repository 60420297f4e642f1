"""Following up alerts while an event's revisions stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.config import run_dir
from tremorlake.sources.staged import nan_to_null
from tremorlake.streaming.common import read_upserted, run_until_caught_up, stream_table, upsert_by_key

REVISION_SCHEMA = T.StructType([
    T.StructField("revision_id", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("updated", T.TimestampNTZType()), T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()), T.StructField("mag", T.DoubleType()),
])

CORRECTION_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("alert_updated", T.TimestampNTZType()),
    T.StructField("updated", T.TimestampNTZType()), T.StructField("status", T.StringType()),
    T.StructField("mag", T.DoubleType()), T.StructField("state", T.StringType()), T.StructField("_bucket", T.IntegerType()),
])


def alert_corrections_query(revisions: DataFrame, out: str, checkpoint: str, min_mag: float = 5.0, available_now: bool = True):
    """Keep a table of alerted events and what became of them.

    An event is alerted once a revision that is not deleted reaches
    ``min_mag``.  Its newest revision decides whether the alert stands, or the
    event was downgraded or deleted since.  The state per event is a minimum
    and a maximum, so neither order of arrival nor repeated rows matter."""
    rows = nan_to_null(revisions.where(F.col("updated").isNotNull()))
    alerting = (F.col("mag") >= min_mag) & ~F.col("status").eqNullSafe("deleted")
    events = rows.groupBy("id").agg(
        F.min(F.when(alerting, F.col("updated"))).alias("alert_updated"),
        F.max(F.struct("updated", "received_at", "revision_id", "status", "mag")).alias("newest"),
    ).where(F.col("alert_updated").isNotNull())
    state = F.when(F.col("newest.status") == "deleted", "deleted").when(F.col("newest.mag") < min_mag, "downgraded").otherwise("standing")
    alerts = events.select("id", "alert_updated", "newest.updated", "newest.status", "newest.mag", state.alias("state"))

    def sink(batch: DataFrame, epoch: int) -> None:
        upsert_by_key(batch, out, "id")

    w = alerts.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def stream_alert_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Alerted events of the revision log and whether their alerts still stand."""
    root = run_dir(spark, "stream_alert_corrections")
    revisions = stream_table(spark, base, "event_revisions", REVISION_SCHEMA)
    run_until_caught_up(alert_corrections_query(revisions, root + "/result", root + "/checkpoint"))
    return read_upserted(spark, root + "/result", CORRECTION_SCHEMA).drop("_bucket")


STREAM_ALERT_CORRECTIONS_SQL = """
WITH r AS (SELECT * REPLACE (CASE WHEN isnan(mag) THEN NULL ELSE mag END AS mag) FROM event_revisions WHERE updated IS NOT NULL),
a AS (SELECT id, min(updated) AS alert_updated FROM r WHERE mag >= 5.0 AND status IS DISTINCT FROM 'deleted' GROUP BY id),
n AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC, received_at DESC, revision_id DESC) = 1)
SELECT id, alert_updated, updated, status, mag,
       CASE WHEN status = 'deleted' THEN 'deleted' WHEN mag < 5.0 THEN 'downgraded' ELSE 'standing' END AS state
FROM a JOIN n USING (id)
"""
