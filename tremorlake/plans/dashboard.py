"""Dashboard and catalogue queries over current events.

Every query here starts from ``common.current``: one row per event, its
newest staged revision, null times and deleted events left out, axes
corrected and region derived.  Each is one or two aggregations over that
view, so the plan is a scan of both staged groups, one shuffle by id to
pick revisions, and one small shuffle per grouping.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorlake.functions.geo import haversine_km
from tremorlake.functions.text import py_strip
from tremorlake.functions.timefn import month_start
from tremorlake.operators.sequences import gap_stats, trailing_sum
from tremorlake.plans import common
from tremorlake.plans.sqltext import WS_LITERAL, current_events_sql

CURRENT = current_events_sql()

LRV_COLUMNS = ["id", "time", "updated", "mag", "status", "net", "type", "region", "latitude", "longitude", "depth"]


def latest_revision_view(spark: SparkSession, base: str) -> DataFrame:
    """One row per current event with clean types and region."""
    return common.current(spark, base, columns=LRV_COLUMNS).select(*LRV_COLUMNS)


LATEST_REVISION_VIEW_SQL = f"SELECT {', '.join(LRV_COLUMNS)} FROM {CURRENT}"


def significant_event_list(spark: SparkSession, base: str, min_sig: int = 600) -> DataFrame:
    """Events with a significance score of at least ``min_sig``."""
    ev = common.current(spark, base, columns=["id", "time", "mag", "sig", "region", "alert"])
    return ev.where(F.col("sig") >= min_sig).select("id", "time", "mag", "sig", "region", "alert")


SIGNIFICANT_EVENT_LIST_SQL = f"SELECT id, time, mag, sig, region, alert FROM {CURRENT} WHERE sig >= 600"


def events_within_radius(
    spark: SparkSession, base: str, latitude: float = 38.42, longitude: float = 141.95, radius_km: float = 150.0
) -> DataFrame:
    """Events within ``radius_km`` of a point, with their distance.

    A bounding latitude band prunes rows before the exact distance."""
    ev = common.current(spark, base, columns=["id", "time", "mag", "latitude", "longitude"]).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    band = radius_km / 111.19 + 0.01
    ev = ev.where(F.col("latitude").between(latitude - band, latitude + band))
    d = haversine_km(F.col("latitude"), F.col("longitude"), F.lit(latitude), F.lit(longitude))
    return ev.select("id", "time", "mag", d.alias("distance_km")).where(F.col("distance_km") <= radius_km)


def _haversine_sql(lat1, lon1, lat2, lon2) -> str:
    return (
        f"(2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0, pow(sin(radians({lat2}) / 2 - radians({lat1}) / 2), 2) "
        f"+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))))"
    )


EVENTS_WITHIN_RADIUS_SQL = f"""
SELECT id, time, mag, d AS distance_km FROM (
  SELECT *, {_haversine_sql('latitude', 'longitude', '38.42', '141.95')} AS d FROM {CURRENT}
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL) WHERE d <= 150
"""


def bbox_time_filter(
    spark: SparkSession, base: str,
    min_latitude: float = 35.0, max_latitude: float = 42.0,
    min_longitude: float = 138.0, max_longitude: float = 146.0,
    start: str = "2017-01-01", end: str = "2019-01-01", min_mag: float = 1.5,
) -> DataFrame:
    """Events in a latitude-longitude box (bounds included), a time range
    [start, end) and at or above a magnitude."""
    ev = common.current(spark, base, columns=["id", "time", "mag", "latitude", "longitude", "depth"])
    t0 = F.to_timestamp_ntz(F.lit(start + " 00:00:00"))
    t1 = F.to_timestamp_ntz(F.lit(end + " 00:00:00"))
    return ev.where(
        F.col("latitude").between(min_latitude, max_latitude)
        & F.col("longitude").between(min_longitude, max_longitude)
        & (F.col("time") >= t0) & (F.col("time") < t1)
        & (F.col("mag") >= min_mag)
    ).select("id", "time", "mag", "latitude", "longitude", "depth")


BBOX_TIME_FILTER_SQL = f"""
SELECT id, time, mag, latitude, longitude, depth FROM {CURRENT}
WHERE latitude BETWEEN 35 AND 42 AND longitude BETWEEN 138 AND 146
  AND time >= TIMESTAMP '2017-01-01' AND time < TIMESTAMP '2019-01-01' AND mag >= 1.5
"""

# Span of the catalogue used for annual rates: 2013-01-01 to 2022-01-01.
CATALOGUE_DAYS = 3287
EXCEEDANCE_THRESHOLDS = [3, 4, 5, 6, 7]


def magnitude_exceedance_rates(spark: SparkSession, base: str) -> DataFrame:
    """Events at or above each threshold per region, and their annual rate.

    One aggregation computes all thresholds; a stack turns them into rows."""
    years = CATALOGUE_DAYS / 365.25
    ev = common.current(spark, base, columns=["region", "mag"]).where(F.col("region").isNotNull() & F.col("mag").isNotNull())
    agg = ev.groupBy("region").agg(*[
        F.count(F.when(F.col("mag") >= t, 1)).alias(f"n{t}") for t in EXCEEDANCE_THRESHOLDS
    ])
    stack = "stack({}, {}) as (threshold, events)".format(
        len(EXCEEDANCE_THRESHOLDS), ", ".join(f"{t}, n{t}" for t in EXCEEDANCE_THRESHOLDS)
    )
    return (
        agg.select("region", F.expr(stack))
        .where(F.col("events") > 0)
        .select("region", F.col("threshold").cast("int"), F.col("events").cast("long"),
                (F.col("events") / F.lit(years)).alias("annual_rate"))
    )


MAGNITUDE_EXCEEDANCE_RATES_SQL = f"""
SELECT region, CAST(t AS INTEGER) AS threshold, count(*) AS events, count(*) / (3287 / 365.25) AS annual_rate
FROM {CURRENT} e, (VALUES (3), (4), (5), (6), (7)) th(t)
WHERE region IS NOT NULL AND mag IS NOT NULL AND mag >= t GROUP BY region, t
"""

# The 16 points of the compass used in place texts.
COMPASS_POINTS = ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE", "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"]
PLACE_PATTERN = r"^([0-9]+) km (" + "|".join(COMPASS_POINTS) + r") of ([^,]*)"


def place_parse(spark: SparkSession, base: str) -> DataFrame:
    """Distance, compass direction, nearest town and region of each place."""
    ev = common.current(spark, base, columns=["id", "place", "region"])
    p = F.col("place")
    hit = F.coalesce(p.rlike(PLACE_PATTERN), F.lit(False))
    return ev.select(
        "id",
        F.when(hit, F.regexp_extract(p, PLACE_PATTERN, 1).cast("int")).alias("distance_km"),
        F.when(hit, F.regexp_extract(p, PLACE_PATTERN, 2)).alias("direction"),
        F.when(hit, py_strip(F.regexp_extract(p, PLACE_PATTERN, 3))).alias("town"),
        "region",
    )


PLACE_PARSE_SQL = f"""
SELECT id,
  CASE WHEN m THEN CAST(regexp_extract(place, '{PLACE_PATTERN}', 1) AS INTEGER) END AS distance_km,
  CASE WHEN m THEN regexp_extract(place, '{PLACE_PATTERN}', 2) END AS direction,
  CASE WHEN m THEN trim(regexp_extract(place, '{PLACE_PATTERN}', 3), {WS_LITERAL}) END AS town,
  region
FROM (SELECT *, coalesce(regexp_matches(place, '{PLACE_PATTERN}'), false) AS m FROM {CURRENT})
"""


def daily_swarm_alerts(
    spark: SparkSession, base: str, min_events: int = 10, factor: float = 5.0, days: int = 30
) -> DataFrame:
    """Region-days with at least ``min_events`` events and at least
    ``factor`` times the region's mean daily count over the ``days`` before."""
    ev = common.current(spark, base, columns=["region", "time"]).where(F.col("region").isNotNull())
    daily = ev.groupBy("region", F.to_date("time").alias("event_date")).agg(F.count(F.lit(1)).alias("events"))
    daily = daily.withColumn("_d", F.unix_date("event_date"))
    daily = trailing_sum(daily, "region", "_d", "events", -days, -1)
    out = daily.withColumn("trailing_mean", F.col("trailing") / F.lit(float(days)))
    return out.where(
        (F.col("events") >= min_events) & (F.col("events") >= F.lit(factor) * F.col("trailing_mean"))
    ).select("region", "event_date", "events", "trailing_mean")


DAILY_SWARM_ALERTS_SQL = f"""
WITH d AS (SELECT region, CAST(time AS DATE) AS event_date, count(*) AS events FROM {CURRENT}
           WHERE region IS NOT NULL GROUP BY 1, 2),
t AS (SELECT a.region, a.event_date, a.events,
        coalesce((SELECT sum(b.events) FROM d b WHERE b.region = a.region
                  AND b.event_date >= a.event_date - 30 AND b.event_date < a.event_date), 0) / 30.0 AS trailing_mean
      FROM d a)
SELECT region, event_date, events, trailing_mean FROM t WHERE events >= 10 AND events >= 5 * trailing_mean
"""


def gutenberg_richter_bvalue(spark: SparkSession, base: str, mc: float = 2.5, min_events: int = 50) -> DataFrame:
    """Maximum-likelihood b-value per region above completeness ``mc``,
    with half a 0.1 bin of correction."""
    ev = common.current(spark, base, columns=["region", "mag"]).where(F.col("region").isNotNull() & (F.col("mag") >= mc))
    agg = ev.groupBy("region").agg(F.count(F.lit(1)).alias("events"), F.avg("mag").alias("mean_mag"))
    return agg.where(F.col("events") >= min_events).select(
        "region", "events", "mean_mag",
        (F.lit(math.log10(math.e)) / (F.col("mean_mag") - F.lit(mc - 0.05))).alias("b_value"),
    )


GUTENBERG_RICHTER_BVALUE_SQL = f"""
SELECT region, count(*) AS events, avg(mag) AS mean_mag, log10(exp(1)) / (avg(mag) - 2.45) AS b_value
FROM {CURRENT} WHERE region IS NOT NULL AND mag >= 2.5 GROUP BY region HAVING count(*) >= 50
"""


def _bin_tenths():
    return F.floor(F.round(F.col("mag") * 100) / 10).cast("long")


def completeness_magnitude(spark: SparkSession, base: str, min_events: int = 50) -> DataFrame:
    """Magnitude of completeness per region by maximum curvature: the most
    populated 0.1 bin, the smaller bin on ties."""
    ev = common.current(spark, base, columns=["region", "mag"]).where(F.col("region").isNotNull() & F.col("mag").isNotNull())
    bins = ev.groupBy("region", _bin_tenths().alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    per = bins.groupBy("region").agg(
        F.sum("n").alias("events"), F.max(F.struct(F.col("n"), (-F.col("bin")).alias("nb"))).alias("_peak")
    )
    return per.where(F.col("events") >= min_events).select(
        "region", F.col("events").cast("long"),
        (-F.col("_peak.nb")).alias("mc_tenths"),
        ((-F.col("_peak.nb")) / F.lit(10.0)).alias("mc"),
        F.col("_peak.n").alias("peak_events"),
    )


COMPLETENESS_MAGNITUDE_SQL = f"""
WITH b AS (SELECT region, CAST(floor(round(mag * 100) / 10) AS BIGINT) AS bin, count(*) AS n FROM {CURRENT}
           WHERE region IS NOT NULL AND mag IS NOT NULL GROUP BY 1, 2),
r AS (SELECT region, sum(n) AS events, arg_max(bin, n * 100000 - bin) AS mc_tenths, max(n) AS peak_events
      FROM b GROUP BY region)
SELECT region, CAST(events AS BIGINT) AS events, mc_tenths, mc_tenths / 10.0 AS mc, peak_events FROM r
WHERE events >= 50
"""


def daily_event_counts(spark: SparkSession, base: str) -> DataFrame:
    ev = common.current(spark, base, columns=["time", "mag", "felt"])
    return ev.groupBy(F.to_date("time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.max("mag").alias("max_mag"),
        F.count(F.when(F.col("felt") > 0, 1)).alias("felt_events"),
    )


DAILY_EVENT_COUNTS_SQL = f"""
SELECT CAST(time AS DATE) AS event_date, count(*) AS events, max(mag) AS max_mag,
       count(*) FILTER (WHERE felt > 0) AS felt_events FROM {CURRENT} GROUP BY 1
"""


def monthly_region_summary(spark: SparkSession, base: str) -> DataFrame:
    ev = common.current(spark, base, columns=["time", "region", "mag", "depth"])
    return ev.groupBy(month_start("time").alias("month"), "region").agg(
        F.count(F.lit(1)).alias("events"), F.max("mag").alias("max_mag"), F.avg("depth").alias("mean_depth")
    )


MONTHLY_REGION_SUMMARY_SQL = f"""
SELECT CAST(date_trunc('month', time) AS DATE) AS month, region, count(*) AS events, max(mag) AS max_mag,
       avg(depth) AS mean_depth FROM {CURRENT} GROUP BY 1, 2
"""


def magnitude_histogram(spark: SparkSession, base: str) -> DataFrame:
    ev = common.current(spark, base, columns=["mag", "magType"]).where(F.col("mag").isNotNull())
    return ev.groupBy(F.lower("magType").alias("mag_type"), _bin_tenths().alias("bin_tenths")).agg(
        F.count(F.lit(1)).alias("events")
    ).select("mag_type", "bin_tenths", (F.col("bin_tenths") / F.lit(10.0)).alias("bin_low"), "events")


MAGNITUDE_HISTOGRAM_SQL = f"""
SELECT lower(magType) AS mag_type, CAST(floor(round(mag * 100) / 10) AS BIGINT) AS bin_tenths,
       CAST(floor(round(mag * 100) / 10) AS BIGINT) / 10.0 AS bin_low, count(*) AS events
FROM {CURRENT} WHERE mag IS NOT NULL GROUP BY 1, 2
"""


def _depth_class():
    d = F.col("depth")
    return (
        F.when(d.isNull(), "unknown").when(d < 70, "shallow").when(d < 300, "intermediate").otherwise("deep")
    )


def depth_class_counts(spark: SparkSession, base: str) -> DataFrame:
    ev = common.current(spark, base, columns=["time", "depth"])
    return ev.groupBy(F.year("time").alias("year"), _depth_class().alias("depth_class")).agg(
        F.count(F.lit(1)).alias("events")
    )


DEPTH_CLASS_COUNTS_SQL = f"""
SELECT CAST(year(time) AS INTEGER) AS year,
  CASE WHEN depth IS NULL THEN 'unknown' WHEN depth < 70 THEN 'shallow' WHEN depth < 300 THEN 'intermediate'
       ELSE 'deep' END AS depth_class, count(*) AS events FROM {CURRENT} GROUP BY 1, 2
"""


def largest_events_per_year(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` largest events of each year.  The rank filter lets Spark
    keep only ``k`` rows per year on the map side before the shuffle."""
    ev = common.current(spark, base, columns=["id", "mag", "time", "region"]).where(F.col("mag").isNotNull()).withColumn("year", F.year("time"))
    w = Window.partitionBy("year").orderBy(F.col("mag").desc(), F.col("time").asc(), F.col("id").asc())
    return (
        ev.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("year", F.col("rank").cast("int"), "id", "mag", "time", "region")
    )


LARGEST_EVENTS_PER_YEAR_SQL = f"""
SELECT year, CAST(rank AS INTEGER) AS rank, id, mag, time, region FROM (
  SELECT CAST(year(time) AS INTEGER) AS year, id, mag, time, region,
         row_number() OVER (PARTITION BY year(time) ORDER BY mag DESC, time, id) AS rank
  FROM {CURRENT} WHERE mag IS NOT NULL) WHERE rank <= 10
"""


def top_regions_per_year(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    ev = common.current(spark, base, columns=["region", "time"]).where(F.col("region").isNotNull())
    counts = ev.groupBy(F.year("time").alias("year"), "region").agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("year").orderBy(F.col("events").desc(), F.col("region").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("year", F.col("rank").cast("int"), "region", "events")
    )


TOP_REGIONS_PER_YEAR_SQL = f"""
SELECT year, CAST(rank AS INTEGER) AS rank, region, events FROM (
  SELECT year, region, events, row_number() OVER (PARTITION BY year ORDER BY events DESC, region) AS rank
  FROM (SELECT CAST(year(time) AS INTEGER) AS year, region, count(*) AS events FROM {CURRENT}
        WHERE region IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 5
"""


def alert_level_counts(spark: SparkSession, base: str) -> DataFrame:
    ev = common.current(spark, base, columns=["alert", "time"]).where(F.col("alert").isNotNull())
    return ev.groupBy(F.year("time").alias("year"), "alert").agg(F.count(F.lit(1)).alias("events"))


ALERT_LEVEL_COUNTS_SQL = f"""
SELECT CAST(year(time) AS INTEGER) AS year, alert, count(*) AS events FROM {CURRENT}
WHERE alert IS NOT NULL GROUP BY 1, 2
"""


def tsunami_flagged_events(spark: SparkSession, base: str) -> DataFrame:
    ev = common.current(spark, base, columns=["id", "time", "mag", "region", "latitude", "longitude", "tsunami"])
    return ev.where(F.col("tsunami") == 1).select("id", "time", "mag", "region", "latitude", "longitude")


TSUNAMI_FLAGGED_EVENTS_SQL = f"SELECT id, time, mag, region, latitude, longitude FROM {CURRENT} WHERE tsunami = 1"


def felt_report_summary(spark: SparkSession, base: str) -> DataFrame:
    ev = common.current(spark, base, columns=["region", "felt", "cdi"]).where(F.col("region").isNotNull() & (F.col("felt") > 0))
    return ev.groupBy("region").agg(
        F.count(F.lit(1)).alias("felt_events"), F.sum("felt").alias("total_felt"), F.max("cdi").alias("max_cdi")
    )


FELT_REPORT_SUMMARY_SQL = f"""
SELECT region, count(*) AS felt_events, CAST(sum(felt) AS BIGINT) AS total_felt, max(cdi) AS max_cdi
FROM {CURRENT} WHERE region IS NOT NULL AND felt > 0 GROUP BY region
"""


def network_contribution(spark: SparkSession, base: str) -> DataFrame:
    """Events per network with its share of all events.  The share's total
    comes from a window over the per-network rows, one per network."""
    ev = common.current(spark, base, columns=["net", "time"])
    agg = ev.groupBy("net").agg(
        F.count(F.lit(1)).alias("events"), F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )
    share = F.col("events") / F.sum("events").over(Window.partitionBy())
    return agg.select("net", "events", share.alias("share"), "first_time", "last_time")


NETWORK_CONTRIBUTION_SQL = f"""
SELECT net, count(*) AS events, count(*) / sum(count(*)) OVER () AS share, min(time) AS first_time,
       max(time) AS last_time FROM {CURRENT} GROUP BY net
"""


def event_type_counts(spark: SparkSession, base: str) -> DataFrame:
    ev = common.current(spark, base, columns=["time", "type"])
    return ev.groupBy(F.year("time").alias("year"), "type").agg(F.count(F.lit(1)).alias("events"))


EVENT_TYPE_COUNTS_SQL = f"""
SELECT CAST(year(time) AS INTEGER) AS year, type, count(*) AS events FROM {CURRENT} GROUP BY 1, 2
"""


def spatial_grid_counts(spark: SparkSession, base: str) -> DataFrame:
    ev = common.current(spark, base, columns=["latitude", "longitude", "mag"]).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return ev.groupBy(
        F.floor("latitude").cast("int").alias("lat_cell"), F.floor("longitude").cast("int").alias("lon_cell")
    ).agg(F.count(F.lit(1)).alias("events"), F.max("mag").alias("max_mag"))


SPATIAL_GRID_COUNTS_SQL = f"""
SELECT CAST(floor(latitude) AS INTEGER) AS lat_cell, CAST(floor(longitude) AS INTEGER) AS lon_cell,
       count(*) AS events, max(mag) AS max_mag FROM {CURRENT}
WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
"""


def hourly_activity_profile(spark: SparkSession, base: str) -> DataFrame:
    """Events by local solar hour (UTC hour shifted by longitude / 15) and type."""
    ev = common.current(spark, base, columns=["longitude", "time_ms", "type"]).where(F.col("longitude").isNotNull())
    utc_hours = F.pmod(F.col("time_ms"), F.lit(86_400_000)) / F.lit(3_600_000.0)
    solar = F.pmod(F.floor(utc_hours + F.col("longitude") / F.lit(15.0)), F.lit(24)).cast("int")
    return ev.groupBy("type", solar.alias("solar_hour")).agg(F.count(F.lit(1)).alias("events"))


HOURLY_ACTIVITY_PROFILE_SQL = f"""
SELECT type, CAST(((floor((time_ms % 86400000) / 3600000.0 + longitude / 15.0) % 24) + 24) % 24 AS INTEGER)
       AS solar_hour, count(*) AS events FROM {CURRENT} WHERE longitude IS NOT NULL GROUP BY 1, 2
"""


def rolling_region_rate(spark: SparkSession, base: str, months: int = 12) -> DataFrame:
    """Monthly events per region with the total of the trailing ``months``."""
    ev = common.current(spark, base, columns=["region", "time"]).where(F.col("region").isNotNull())
    m = ev.groupBy("region", month_start("time").alias("month")).agg(F.count(F.lit(1)).alias("events"))
    m = m.withColumn("_mi", F.year("month") * 12 + F.month("month"))
    m = trailing_sum(m, "region", "_mi", "events", -(months - 1), 0)
    return m.select("region", "month", "events", F.col("trailing").cast("long").alias("trailing_12m"))


ROLLING_REGION_RATE_SQL = f"""
WITH m AS (SELECT region, CAST(date_trunc('month', time) AS DATE) AS month, count(*) AS events FROM {CURRENT}
           WHERE region IS NOT NULL GROUP BY 1, 2)
SELECT a.region, a.month, a.events,
  (SELECT CAST(sum(b.events) AS BIGINT) FROM m b WHERE b.region = a.region AND b.month <= a.month
     AND b.month > a.month - INTERVAL 12 MONTH) AS trailing_12m FROM m a
"""


def inter_event_gaps(spark: SparkSession, base: str) -> DataFrame:
    ev = common.current(spark, base, columns=["region", "time_ms"]).where(F.col("region").isNotNull())
    return gap_stats(ev, "region", "time_ms")


INTER_EVENT_GAPS_SQL = f"""
SELECT region, count(g) AS gaps, avg(g) / 1000.0 AS mean_gap_s, max(g) / 1000.0 AS max_gap_s FROM (
  SELECT region, time_ms - lag(time_ms) OVER (PARTITION BY region ORDER BY time_ms, id) AS g
  FROM {CURRENT} WHERE region IS NOT NULL) GROUP BY region HAVING count(g) >= 1
"""


def moment_release(spark: SparkSession, base: str) -> DataFrame:
    """Summed seismic moment per year and region, magnitudes taken as Mw."""
    ev = common.current(spark, base, columns=["mag", "region", "time"]).where(F.col("mag").isNotNull() & F.col("region").isNotNull())
    moment = F.pow(F.lit(10.0), F.lit(1.5) * F.col("mag") + F.lit(9.1))
    agg = ev.groupBy(F.year("time").alias("year"), "region").agg(
        F.count(F.lit(1)).alias("events"), F.sum(moment).alias("moment_nm")
    )
    return agg.withColumn("mw_equivalent", (F.log10("moment_nm") - F.lit(9.1)) / F.lit(1.5))


MOMENT_RELEASE_SQL = f"""
SELECT CAST(year(time) AS INTEGER) AS year, region, count(*) AS events, sum(pow(10, 1.5 * mag + 9.1)) AS moment_nm,
       (log10(sum(pow(10, 1.5 * mag + 9.1))) - 9.1) / 1.5 AS mw_equivalent
FROM {CURRENT} WHERE mag IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2
"""


def magnitude_type_mix(spark: SparkSession, base: str) -> DataFrame:
    ev = common.current(spark, base, columns=["net", "magType"])
    agg = ev.groupBy("net", F.lower("magType").alias("mag_type")).agg(F.count(F.lit(1)).alias("events"))
    share = F.col("events") / F.sum("events").over(Window.partitionBy("net"))
    return agg.select("net", "mag_type", "events", share.alias("share"))


MAGNITUDE_TYPE_MIX_SQL = f"""
SELECT net, lower(magType) AS mag_type, count(*) AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY net) AS share FROM {CURRENT} GROUP BY 1, 2
"""


def revision_lag_stats(spark: SparkSession, base: str) -> DataFrame:
    ev = common.current(spark, base, columns=["updated_ms", "time_ms", "net", "status"]).where(F.col("updated_ms").isNotNull())
    lag = (F.col("updated_ms") - F.col("time_ms")) / F.lit(3_600_000.0)
    return ev.groupBy("net", "status").agg(
        F.count(F.lit(1)).alias("events"), F.avg(lag).alias("mean_lag_h"), F.max(lag).alias("max_lag_h")
    )


REVISION_LAG_STATS_SQL = f"""
SELECT net, status, count(*) AS events, avg((updated_ms - time_ms) / 3600000.0) AS mean_lag_h,
       max((updated_ms - time_ms) / 3600000.0) AS max_lag_h FROM {CURRENT}
WHERE updated_ms IS NOT NULL GROUP BY 1, 2
"""


def review_status_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Per month of event time and review status of the newest revision,
    deleted events included."""
    ev = common.current(spark, base, keep_deleted=True, columns=["time", "status"])
    return ev.groupBy(month_start("time").alias("month"), "status").agg(F.count(F.lit(1)).alias("events"))


REVIEW_STATUS_BACKLOG_SQL = f"""
SELECT CAST(date_trunc('month', time) AS DATE) AS month, status, count(*) AS events
FROM {current_events_sql(keep_deleted=True)} GROUP BY 1, 2
"""
