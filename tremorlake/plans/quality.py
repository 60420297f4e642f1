"""Data-quality and reconciliation jobs over the raw, staged and
warehouse zones.

document_quarantine    unloadable fetch attempts with a reason, kept aside
current_raw_documents  the attempt standing as each window's raw document
window_filter_report   rows per staged document the window filter drops
out_of_window_events   staged rows whose time lies outside their window
duplicate_event_report ids staged more than once, repeats vs revisions
coordinate_validity    staged rows with missing or impossible positions
staged_drift_union     drifted and current staged files as one table
revision_changes       warehouse revision vs newest staged revision
warehouse_gap_report   events missing on either side of the warehouse
warehouse_day_coverage per day, ids loaded vs ids staged for that day
feed_revision_drift    what each refetch of a window changed
window_completeness    declared vs returned vs kept features per window
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorlake.config import run_dir
from tremorlake.functions.timefn import date_to_ms, epoch_ms_to_ntz
from tremorlake.operators.revisions import REVISION_ORDER, newest_revision
from tremorlake.operators.transform import AFTER, BEFORE, KEPT, NULL_TIME, staged_window_end, window_check
from tremorlake.plans import common
from tremorlake.plans.sqltext import date_ms, endtime_sql, ms_ts, staged_union_sql
from tremorlake.sources.feed import WINDOW_KEY, attempt_reason, latest_attempts, parse_documents

ATTEMPT_COLUMNS = ["fetch_id", "feed_id", "window_start", "window_end", "request_url", "fetched_at",
                   "http_status", "content_type", "body"]


def classify_attempts(attempts: DataFrame) -> DataFrame:
    """Every attempt with ``reason`` (null when usable) and ``usable``."""
    parsed = parse_documents(attempts.select(*ATTEMPT_COLUMNS))
    return parsed.withColumn("reason", attempt_reason()).withColumn("usable", F.col("reason").isNull()).drop("doc")


def quarantine(attempts: DataFrame, path: str) -> DataFrame:
    """Write unusable attempts, unchanged, to ``path`` (partitioned by
    reason) and return them with ``recovered``: whether the same window
    has a usable attempt fetched later."""
    classified = classify_attempts(attempts)
    last_usable = classified.groupBy(*WINDOW_KEY).agg(
        F.max(F.when(F.col("usable"), F.col("fetched_at"))).alias("_last_usable")
    )
    bad = classified.where(~F.col("usable")).join(last_usable, WINDOW_KEY, "left").withColumn(
        "recovered", F.coalesce(F.col("_last_usable") > F.col("fetched_at"), F.lit(False))
    ).drop("_last_usable", "usable")
    bad.write.mode("overwrite").partitionBy("reason").parquet(path)
    return attempts.sparkSession.read.parquet(path)


def document_quarantine(spark: SparkSession, base: str) -> DataFrame:
    path = run_dir(spark, "document_quarantine") + "/quarantine"
    out = quarantine(common.table(spark, base, common.FEED_BODIES), path)
    return out.select("fetch_id", "feed_id", "window_start", "window_end", "http_status", "reason", "recovered")


def current_raw_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per fetched window: attempts, the latest attempt and whether it is
    usable, and the latest usable attempt."""
    c = classify_attempts(common.table(spark, base, common.FEED_BODIES))
    latest = F.max(F.struct("fetched_at", "fetch_id", "usable")).alias("_latest")
    latest_usable = F.max(F.when(F.col("usable"), F.struct("fetched_at", "fetch_id"))).alias("_usable")
    agg = c.groupBy(*WINDOW_KEY).agg(
        F.count(F.lit(1)).alias("attempts"), latest, latest_usable,
        F.count(F.when(F.col("usable"), 1)).alias("usable_attempts"),
    )
    return agg.select(
        *WINDOW_KEY, "attempts",
        F.col("_latest.fetch_id").alias("latest_fetch_id"), F.col("_latest.usable").alias("latest_usable"),
        F.col("_usable.fetch_id").alias("usable_fetch_id"), "usable_attempts",
    )


def filter_report(rows: DataFrame, source: str) -> DataFrame:
    check = window_check(F.col("properties_time"), F.col("window_start"), staged_window_end())
    counted = rows.withColumn("_c", check).groupBy("metadata_url", "window_start").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count(F.when(F.col("_c") == k, 1)).alias(k) for k in (NULL_TIME, BEFORE, AFTER, KEPT)],
    )
    return counted.select(
        F.lit(source).alias("source"), "metadata_url", "window_start", "row_count",
        F.col(NULL_TIME).alias("null_time"), F.col(BEFORE).alias("before_window"),
        F.col(AFTER).alias("at_or_after_end"), F.col(KEPT).alias("kept"),
    )


def window_filter_report(spark: SparkSession, base: str) -> DataFrame:
    return filter_report(common.staged(spark, base), "staged").unionByName(
        filter_report(common.legacy(spark, base), "legacy")
    )


def _filter_report_sql(table: str, source: str) -> str:
    end = date_ms(endtime_sql())
    return f"""
SELECT '{source}' AS source, metadata_url, window_start, count(*) AS row_count,
  count(*) FILTER (WHERE properties_time IS NULL) AS null_time,
  count(*) FILTER (WHERE properties_time < {date_ms('window_start')}) AS before_window,
  count(*) FILTER (WHERE properties_time >= {date_ms('window_start')} AND properties_time >= {end}) AS at_or_after_end,
  count(*) FILTER (WHERE properties_time >= {date_ms('window_start')} AND properties_time < {end}) AS kept
FROM {table} GROUP BY metadata_url, window_start"""


WINDOW_FILTER_REPORT_SQL = (
    _filter_report_sql("staged_events", "staged") + "\nUNION ALL\n" + _filter_report_sql("staged_events_legacy", "legacy")
)


def out_of_window_events(spark: SparkSession, base: str) -> DataFrame:
    rows = common.staged(spark, base).where(F.col("properties_time").isNotNull())
    end = staged_window_end()
    t = F.col("properties_time")
    lo, hi = date_to_ms("window_start"), date_to_ms(end)
    out = rows.where((t < lo) | (t >= hi))
    return out.select(
        "id", "window_start", end.alias("window_end"), epoch_ms_to_ntz(t).alias("time"),
        F.when(t < lo, "before").otherwise("after").alias("side"),
        F.when(t < lo, t - lo).otherwise(t - hi).alias("offset_ms"),
    )


OUT_OF_WINDOW_EVENTS_SQL = f"""
SELECT id, window_start, {endtime_sql()} AS window_end, {ms_ts('properties_time')} AS time,
  CASE WHEN properties_time < {date_ms('window_start')} THEN 'before' ELSE 'after' END AS side,
  CASE WHEN properties_time < {date_ms('window_start')} THEN properties_time - {date_ms('window_start')}
       ELSE properties_time - {date_ms(endtime_sql())} END AS offset_ms
FROM staged_events WHERE properties_time IS NOT NULL
  AND (properties_time < {date_ms('window_start')} OR properties_time >= {date_ms(endtime_sql())})
"""


def duplicate_report(rows: DataFrame) -> DataFrame:
    """Per id seen in more than one row: rows, exact repeats, distinct
    revisions (null counting as one), windows and documents.

    Exact repeats collapse in a first aggregation over all columns, which
    combines on the map side, so a heavily repeated row costs one row."""
    distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    upd = F.col("properties_updated")
    agg = distinct_rows.groupBy("id").agg(
        F.sum("_n").alias("row_count"),
        F.count(F.lit(1)).alias("_distinct"),
        (F.countDistinct(upd) + F.max(F.when(upd.isNull(), 1).otherwise(0))).alias("versions"),
        F.countDistinct("window_start").alias("windows"),
        F.countDistinct("metadata_url", "window_start").alias("documents"),
    )
    return agg.where(F.col("row_count") > 1).select(
        "id", F.col("row_count").cast("long"), (F.col("row_count") - F.col("_distinct")).cast("long").alias("exact_repeats"),
        F.col("versions").cast("long"), "windows", "documents",
    )


def duplicate_event_report(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_report(common.staged(spark, base))


DUPLICATE_EVENT_REPORT_SQL = f"""
SELECT id, count(*) AS row_count, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM staged_events s2
                                               WHERE s2.id = s.id)) AS exact_repeats,
  count(DISTINCT properties_updated) + max(CASE WHEN properties_updated IS NULL THEN 1 ELSE 0 END) AS versions,
  count(DISTINCT window_start) AS windows, count(DISTINCT (metadata_url, window_start)) AS documents
FROM staged_events s GROUP BY id HAVING count(*) > 1
"""


def coordinate_problems(rows: DataFrame) -> DataFrame:
    """One row per (row, problem) for missing or impossible positions.

    Staged position 0 (labelled latitude) is the longitude."""
    lat, lon, dep = (F.col("geometry_coordinates_longitude"), F.col("geometry_coordinates_latitude"),
                     F.col("geometry_coordinates_depth"))

    def bad(c):
        return c.isNull() | F.isnan(c)

    def ok(c):
        return ~bad(c)

    problems = F.array(
        F.when(bad(lat) | bad(lon) | bad(dep), F.lit("missing")),
        F.when(ok(lat) & ((lat < -90) | (lat > 90)), F.lit("latitude_range")),
        F.when(ok(lon) & ((lon < -180) | (lon > 180)), F.lit("longitude_range")),
        F.when(ok(dep) & ((dep < -10) | (dep > 800)), F.lit("depth_range")),
    )
    return rows.select("id", "window_start", "metadata_url", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"))


def coordinate_validity(spark: SparkSession, base: str) -> DataFrame:
    return coordinate_problems(common.staged(spark, base))


COORDINATE_VALIDITY_SQL = """
SELECT id, window_start, metadata_url, problem FROM (
  SELECT id, window_start, metadata_url, unnest([
    CASE WHEN geometry_coordinates_longitude IS NULL OR isnan(geometry_coordinates_longitude)
           OR geometry_coordinates_latitude IS NULL OR isnan(geometry_coordinates_latitude)
           OR geometry_coordinates_depth IS NULL OR isnan(geometry_coordinates_depth) THEN 'missing' END,
    CASE WHEN NOT isnan(geometry_coordinates_longitude) AND (geometry_coordinates_longitude < -90
           OR geometry_coordinates_longitude > 90) THEN 'latitude_range' END,
    CASE WHEN NOT isnan(geometry_coordinates_latitude) AND (geometry_coordinates_latitude < -180
           OR geometry_coordinates_latitude > 180) THEN 'longitude_range' END,
    CASE WHEN NOT isnan(geometry_coordinates_depth) AND (geometry_coordinates_depth < -10
           OR geometry_coordinates_depth > 800) THEN 'depth_range' END]) AS problem
  FROM staged_events) WHERE problem IS NOT NULL
"""


def staged_drift_union(spark: SparkSession, base: str) -> DataFrame:
    """Legacy and current staged files on the fixed staged schema.

    Each group is read with its own footer schema and conformed: all-null
    int columns become typed nulls, double counts exact bigints (NaN and
    null to null, a fraction fails naming the column), numeric status
    codes their decimal text.  Other values pass unchanged."""
    return common.legacy(spark, base).unionByName(common.staged(spark, base))


STAGED_DRIFT_UNION_SQL = (
    "SELECT * REPLACE (CAST(properties_tz AS BIGINT) AS properties_tz, CAST(properties_alert AS VARCHAR) AS "
    "properties_alert, TRY_CAST(properties_felt AS BIGINT) AS properties_felt, TRY_CAST(properties_nst AS BIGINT) "
    "AS properties_nst, CAST(metadata_status AS VARCHAR) AS metadata_status) FROM staged_events_legacy "
    "UNION ALL SELECT * FROM staged_events"
)


def revision_changes(spark: SparkSession, base: str) -> DataFrame:
    """Warehouse revision vs newest staged revision of each event on both sides."""
    staged = common.staged_all(spark, base)
    new = newest_revision(
        staged.select("id", *REVISION_ORDER, "properties_mag", "properties_status"), ["id"], REVISION_ORDER
    )
    wh = common.table(spark, base, common.WAREHOUSE).select("id", "updated", "mag", "status")
    old = newest_revision(wh, ["id"], ["updated"])
    j = old.join(new, "id")
    new_updated = epoch_ms_to_ntz("properties_updated")
    changed = ~(
        F.col("mag").eqNullSafe(F.col("properties_mag"))
        & F.col("status").eqNullSafe(F.col("properties_status"))
        & F.col("updated").eqNullSafe(new_updated)
    )
    return j.select(
        "id", F.col("updated").alias("old_updated"), new_updated.alias("new_updated"),
        F.col("mag").alias("old_mag"), F.col("properties_mag").alias("new_mag"),
        F.col("status").alias("old_status"), F.col("properties_status").alias("new_status"),
        changed.alias("changed"),
    )


REVISION_CHANGES_SQL = f"""
WITH n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY properties_updated DESC NULLS LAST,
             metadata_generated DESC NULLS LAST, window_start DESC NULLS LAST) AS rn FROM {staged_union_sql()}) WHERE rn = 1),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, mag, status) AS rn
      FROM warehouse_events) WHERE rn = 1)
SELECT o.id, o.updated AS old_updated, {ms_ts('n.properties_updated')} AS new_updated, o.mag AS old_mag,
       n.properties_mag AS new_mag, o.status AS old_status, n.properties_status AS new_status,
       NOT (o.mag IS NOT DISTINCT FROM n.properties_mag AND o.status IS NOT DISTINCT FROM n.properties_status
            AND o.updated IS NOT DISTINCT FROM {ms_ts('n.properties_updated')}) AS changed
FROM o JOIN n USING (id)
"""

# 2016-01-01 00:00 UTC in epoch milliseconds: the end of the period the
# earlier warehouse load covers.
WAREHOUSE_PERIOD_END_MS = 1_451_606_400_000


def warehouse_gaps(staged: DataFrame, warehouse: DataFrame, period_end_ms: int = WAREHOUSE_PERIOD_END_MS) -> DataFrame:
    """Staged events of the period absent from the warehouse, and
    warehouse events absent from the staged zone.  Both sides are
    distinct ids joined with anti-joins, one shuffle each."""
    t = F.col("properties_time")
    in_period = staged.where(t.isNotNull() & (t < period_end_ms)).select("id").distinct()
    all_staged = staged.select("id").distinct()
    wh = warehouse.select("id").distinct()
    missing_wh = in_period.join(wh, "id", "left_anti").withColumn("side", F.lit("missing_in_warehouse"))
    missing_st = wh.join(all_staged, "id", "left_anti").withColumn("side", F.lit("missing_in_staged"))
    return missing_wh.unionByName(missing_st)


def warehouse_gap_report(spark: SparkSession, base: str) -> DataFrame:
    return warehouse_gaps(common.staged_all(spark, base), common.table(spark, base, common.WAREHOUSE))


WAREHOUSE_GAP_REPORT_SQL = f"""
WITH s AS (SELECT id, properties_time FROM {staged_union_sql()})
SELECT DISTINCT id, 'missing_in_warehouse' AS side FROM s
WHERE properties_time IS NOT NULL AND properties_time < {WAREHOUSE_PERIOD_END_MS}
  AND id NOT IN (SELECT id FROM warehouse_events)
UNION ALL
SELECT DISTINCT id, 'missing_in_staged' AS side FROM warehouse_events WHERE id NOT IN (SELECT id FROM s)
"""


def day_coverage(warehouse: DataFrame, staged: DataFrame) -> DataFrame:
    """Per warehouse day (within the span the warehouse covers): distinct
    event ids loaded, distinct ids staged inside their window for that day,
    and how many are only on one side."""
    wh = warehouse.select("event_date", "id").distinct().withColumn("_w", F.lit(True))
    span = warehouse.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi")).first()
    t = F.col("properties_time")
    inside = window_check(t, F.col("window_start"), staged_window_end()) == KEPT
    st = staged.where(inside).select(F.to_date(epoch_ms_to_ntz(t)).alias("event_date"), "id")
    st = st.where(F.col("event_date").between(F.lit(span["lo"]), F.lit(span["hi"]))).distinct()
    st = st.select("event_date", "id", F.lit(True).alias("_s"))
    both = wh.join(st, ["event_date", "id"], "full")
    return both.groupBy("event_date").agg(
        F.count(F.when(F.col("_w"), 1)).alias("warehouse_ids"),
        F.count(F.when(F.col("_s"), 1)).alias("staged_ids"),
        F.count(F.when(F.col("_w") & F.col("_s"), 1)).alias("common_ids"),
        F.count(F.when(F.col("_w") & F.col("_s").isNull(), 1)).alias("only_warehouse"),
        F.count(F.when(F.col("_s") & F.col("_w").isNull(), 1)).alias("only_staged"),
    )


def warehouse_day_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Which warehouse days disagree with what the staged zone holds for them."""
    return day_coverage(common.table(spark, base, common.WAREHOUSE), common.staged_all(spark, base))


WAREHOUSE_DAY_COVERAGE_SQL = f"""
WITH w AS (SELECT DISTINCT event_date, id FROM warehouse_events),
span AS (SELECT min(event_date) AS lo, max(event_date) AS hi FROM warehouse_events),
s AS (SELECT DISTINCT CAST({ms_ts('properties_time')} AS DATE) AS event_date, id FROM {staged_union_sql()}
      WHERE properties_time >= {date_ms('window_start')} AND properties_time < {date_ms(endtime_sql())}),
s2 AS (SELECT s.* FROM s, span WHERE s.event_date BETWEEN span.lo AND span.hi)
SELECT coalesce(w.event_date, s2.event_date) AS event_date,
       count(w.id) AS warehouse_ids, count(s2.id) AS staged_ids,
       count(*) FILTER (WHERE w.id IS NOT NULL AND s2.id IS NOT NULL) AS common_ids,
       count(*) FILTER (WHERE s2.id IS NULL) AS only_warehouse,
       count(*) FILTER (WHERE w.id IS NULL) AS only_staged
FROM w FULL JOIN s2 ON w.event_date = s2.event_date AND w.id = s2.id
GROUP BY 1
"""


def revision_drift(attempts: DataFrame) -> DataFrame:
    """For each usable attempt that follows an earlier usable attempt of
    the same window: distinct events, and events added, removed and
    revised (newest revision time changed) since that earlier attempt."""
    docs = parse_documents(attempts.select(*ATTEMPT_COLUMNS)).where(attempt_reason().isNull())
    feats = docs.select("fetch_id", F.explode("doc.features").alias("f")).select(
        "fetch_id", F.col("f.id").alias("id"), F.col("f.properties.updated").alias("updated")
    ).where(F.col("id").isNotNull())
    per_id = feats.groupBy("fetch_id", "id").agg(F.max("updated").alias("updated"))
    order = Window.partitionBy(*WINDOW_KEY).orderBy("fetched_at", "fetch_id")
    chain = docs.select(*WINDOW_KEY, "fetch_id", "fetched_at").withColumn("previous_fetch_id", F.lag("fetch_id").over(order))
    chain = chain.where(F.col("previous_fetch_id").isNotNull()).select(*WINDOW_KEY, "fetch_id", "previous_fetch_id")
    links = chain.select("fetch_id", "previous_fetch_id")
    cur = per_id.join(links, "fetch_id").select("fetch_id", "id", F.col("updated").alias("_cur"))
    prev = per_id.select(F.col("fetch_id").alias("previous_fetch_id"), "id", F.col("updated").alias("_prev")).join(
        links, "previous_fetch_id").select("fetch_id", "id", "_prev")
    both = cur.withColumn("_in_cur", F.lit(True)).join(prev.withColumn("_in_prev", F.lit(True)), ["fetch_id", "id"], "full")
    counts = both.groupBy("fetch_id").agg(
        F.count(F.when(F.col("_in_cur"), 1)).alias("events"),
        F.count(F.when(F.col("_in_cur") & F.col("_in_prev").isNull(), 1)).alias("added"),
        F.count(F.when(F.col("_in_prev") & F.col("_in_cur").isNull(), 1)).alias("removed"),
        F.count(F.when(F.col("_in_cur") & F.col("_in_prev") & ~F.col("_cur").eqNullSafe(F.col("_prev")), 1)).alias("revised"),
    )
    return chain.join(counts, "fetch_id", "left").select(
        *WINDOW_KEY, "fetch_id", "previous_fetch_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("events", "added", "removed", "revised")],
    )


def feed_revision_drift(spark: SparkSession, base: str) -> DataFrame:
    """How much each refetch of a window changed the events it returns."""
    return revision_drift(common.table(spark, base, common.FEED_BODIES))


FEED_REVISION_DRIFT_SQL = """
WITH u AS (SELECT * FROM feed_bodies WHERE http_status = 200 AND json_valid(body)
             AND body ->> '$.type' = 'FeatureCollection' AND json_type(body, '$.features') = 'ARRAY'),
c AS (SELECT feed_id, window_start, window_end, fetch_id,
             lag(fetch_id) OVER (PARTITION BY feed_id, window_start, window_end ORDER BY fetched_at, fetch_id) AS prev
      FROM u),
f AS (SELECT fetch_id, f ->> '$.id' AS id, max(TRY_CAST(f ->> '$.properties.updated' AS BIGINT)) AS upd
      FROM (SELECT fetch_id, unnest(json_extract(body, '$.features[*]')) AS f FROM u)
      WHERE f ->> '$.id' IS NOT NULL GROUP BY 1, 2)
SELECT c.feed_id, c.window_start, c.window_end, c.fetch_id, c.prev AS previous_fetch_id,
  (SELECT count(*) FROM f WHERE f.fetch_id = c.fetch_id) AS events,
  (SELECT count(*) FROM f a WHERE a.fetch_id = c.fetch_id AND a.id NOT IN (SELECT id FROM f b WHERE b.fetch_id = c.prev)) AS added,
  (SELECT count(*) FROM f b WHERE b.fetch_id = c.prev AND b.id NOT IN (SELECT id FROM f a WHERE a.fetch_id = c.fetch_id)) AS removed,
  (SELECT count(*) FROM f a JOIN f b ON a.id = b.id WHERE a.fetch_id = c.fetch_id AND b.fetch_id = c.prev
     AND a.upd IS DISTINCT FROM b.upd) AS revised
FROM c WHERE c.prev IS NOT NULL
"""


def completeness(attempts: DataFrame) -> DataFrame:
    """Per window with a usable newest attempt: declared and returned
    feature counts and how many features the window filter keeps, finds
    without a time, or finds outside the window.  Counting runs on the
    feature array with higher-order functions, so nothing is exploded."""
    latest = latest_attempts(attempts.select(*ATTEMPT_COLUMNS))
    docs = parse_documents(latest).where(attempt_reason().isNull())
    lo, hi = date_to_ms("window_start"), date_to_ms("window_end")
    feats = F.col("doc.features")

    def count_where(pred):
        return F.size(F.filter(feats, pred)).cast("long")

    def t(f):
        return f["properties"]["time"]

    out = docs.select(
        *WINDOW_KEY, "fetch_id",
        F.col("doc.metadata.count").alias("declared_count"),
        F.size(feats).cast("long").alias("features"),
        count_where(lambda f: t(f).isNotNull() & (t(f) >= lo) & (t(f) < hi)).alias("in_window"),
        count_where(lambda f: t(f).isNull()).alias("null_time"),
    )
    return out.withColumns({
        "outside_window": F.col("features") - F.col("in_window") - F.col("null_time"),
        "count_matches": F.coalesce(F.col("declared_count") == F.col("features"), F.lit(False)),
    })


def window_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Whether each window's current response holds what it declares and
    what share of it the warehouse load will keep."""
    return completeness(common.table(spark, base, common.FEED_BODIES))


WINDOW_COMPLETENESS_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_id, window_start, window_end
                                   ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM feed_bodies) WHERE rn = 1),
u AS (SELECT * FROM l WHERE http_status = 200 AND json_valid(body) AND body ->> '$.type' = 'FeatureCollection'
        AND json_type(body, '$.features') = 'ARRAY'),
f AS (SELECT fetch_id, TRY_CAST(f ->> '$.properties.time' AS BIGINT) AS t
      FROM (SELECT fetch_id, unnest(json_extract(body, '$.features[*]')) AS f FROM u))
SELECT u.feed_id, u.window_start, u.window_end, u.fetch_id,
  TRY_CAST(u.body ->> '$.metadata.count' AS BIGINT) AS declared_count,
  CAST(json_array_length(u.body, '$.features') AS BIGINT) AS features,
  (SELECT count(*) FROM f WHERE f.fetch_id = u.fetch_id AND t >= epoch_ms(CAST(u.window_start AS TIMESTAMP))
     AND t < epoch_ms(CAST(u.window_end AS TIMESTAMP))) AS in_window,
  (SELECT count(*) FROM f WHERE f.fetch_id = u.fetch_id AND t IS NULL) AS null_time,
  CAST(json_array_length(u.body, '$.features') AS BIGINT)
   - (SELECT count(*) FROM f WHERE f.fetch_id = u.fetch_id AND t >= epoch_ms(CAST(u.window_start AS TIMESTAMP))
        AND t < epoch_ms(CAST(u.window_end AS TIMESTAMP)))
   - (SELECT count(*) FROM f WHERE f.fetch_id = u.fetch_id AND t IS NULL) AS outside_window,
  coalesce(TRY_CAST(u.body ->> '$.metadata.count' AS BIGINT) = json_array_length(u.body, '$.features'), false)
    AS count_matches
FROM u
"""


def revision_flip_flops(spark: SparkSession, base: str) -> DataFrame:
    """Events whose status or magnitude goes back and forth across revisions,
    to spot unstable automatic solutions.

    Of revisions with the same ``updated`` the last received counts.
    ``status_returns`` counts changes to a status the event had before,
    ``mag_reversals`` changes of magnitude against the direction of the
    change before; null and unchanged values are passed over."""
    log = common.table(spark, base, "event_revisions").where(F.col("updated").isNotNull())
    mag = F.when(~F.isnan("mag"), F.col("mag")).alias("mag")
    newest = log.groupBy("id", "updated").agg(F.max(F.struct("received_at", "revision_id", "status", mag)).alias("r"))
    ordered = Window.partitionBy("id").orderBy("updated")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)

    def last(name: str) -> Column:
        return F.last(name, ignorenulls=True).over(before)

    changes = newest.select("id", "updated", "r.status", "r.mag").withColumns({
        "returns": (F.col("status") != last("status")) & F.array_contains(F.collect_set("status").over(before), F.col("status")),
        "turn": F.when(F.col("mag") != last("mag"), F.when(F.col("mag") > last("mag"), 1).otherwise(-1)),
    }).withColumn("reverses", F.col("turn") != last("turn"))
    return changes.groupBy("id").agg(
        F.count(F.lit(1)).alias("revisions"), F.count_if(F.col("status") == "automatic").alias("automatic_revisions"),
        F.count_if("returns").alias("status_returns"), F.count_if("reverses").alias("mag_reversals"),
        (F.max("mag") - F.min("mag")).alias("mag_range"),
    ).where((F.col("status_returns") > 0) | (F.col("mag_reversals") > 0))
