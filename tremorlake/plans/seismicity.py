"""Seismology jobs that relate events to each other in space and time.

associated_id_groups      events linked through their id lists, grouped
gardner_knopoff_decluster mainshocks and dependent events
aftershock_counts         events following each large event nearby
merged_event_catalogue    one row per physical event from its linked reports
proximity_duplicate_pairs near-simultaneous nearby events of other networks
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.config import cut_lineage
from tremorlake.functions.timefn import ntz_to_epoch_us
from tremorlake.operators.components import connected_components
from tremorlake.operators.proximity import Band, space_time_pairs
from tremorlake.plans import common
from tremorlake.plans.sqltext import current_events_sql

DAY_MS = 86_400_000


def id_links(rows: DataFrame, id_col: str = "id", ids_col: str = "properties_ids") -> DataFrame:
    """Edges between a row's id and every id in its comma-separated list."""
    listed = rows.select(F.col(id_col).alias("src"), F.explode(F.split(ids_col, ",")).alias("dst"))
    return listed.where((F.col("dst") != "") & (F.col("src") != F.col("dst")))


def id_groups(rows: DataFrame) -> DataFrame:
    """Per row id: the smallest row id of its linked group and the number
    of distinct row ids in it.  Listed ids that never occur as row ids
    still join chains but get no row."""
    edges = id_links(rows)
    row_ids = rows.select(F.col("id").alias("node")).distinct()
    nodes = row_ids.unionByName(edges.select(F.col("dst").alias("node")))
    comp = connected_components(edges, nodes)
    members = comp.join(row_ids, "node", "left_semi")
    groups = members.groupBy("component").agg(F.min("node").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return members.join(groups, "component").select(F.col("node").alias("id"), "group_id", "group_size")


def associated_id_groups(spark: SparkSession, base: str) -> DataFrame:
    return id_groups(common.staged_all(spark, base).select("id", "properties_ids"))


# Gardner-Knopoff (1974) window constants: distance in km and duration in
# days as powers of ten of linear functions of magnitude.
GK_DISTANCE = (0.1238, 0.983)
GK_TIME_LARGE = (0.032, 2.7389)
GK_TIME_SMALL = (0.5409, -0.547)
GK_TIME_SPLIT = 6.5


def gk_distance_km(mag):
    a, b = GK_DISTANCE
    if isinstance(mag, (int, float)):
        return 10 ** (a * mag + b)
    return F.pow(F.lit(10.0), F.lit(a) * mag + F.lit(b))


def gk_days(mag):
    (a1, b1), (a2, b2) = GK_TIME_LARGE, GK_TIME_SMALL
    if isinstance(mag, (int, float)):
        return 10 ** (a1 * mag + b1) if mag >= GK_TIME_SPLIT else 10 ** (a2 * mag + b2)
    return F.when(mag >= GK_TIME_SPLIT, F.pow(F.lit(10.0), F.lit(a1) * mag + F.lit(b1))).otherwise(
        F.pow(F.lit(10.0), F.lit(a2) * mag + F.lit(b2))
    )


def _gk_bands(events: DataFrame) -> list[Band]:
    """One band per whole magnitude, its cells as wide as the band's largest window.
    The list is bounded by the magnitude range, not by the data size."""
    rows = events.groupBy("_band").agg(F.max("mag").alias("m")).collect()
    bands = []
    for r in rows:
        m = float(r["m"])
        days = max(gk_days(m), gk_days(min(m, GK_TIME_SPLIT - 1e-9)))
        bands.append(Band(int(r["_band"]), 2 * gk_distance_km(m), int(math.ceil(days * DAY_MS)) + 1))
    return bands


def decluster(events: DataFrame) -> DataFrame:
    """Gardner-Knopoff declustering of ``events`` (id, mag, time_ms,
    latitude, longitude).

    Events are visited by magnitude descending, then time, then id.  A
    visited event not yet assigned becomes a mainshock and assigns every
    unassigned later-visited event inside its window.  Equivalently, an
    event's coverers are the earlier-visited events whose window holds it;
    it depends on the first coverer that is a mainshock, or is a mainshock
    itself when none of its coverers is.  Coverer pairs come from a banded
    proximity join.  In every round, events without an open coverer are
    mainshocks and all that they cover depends; pairs of decided events
    are dropped from the open ones.

    All joins shuffle: what a broadcast holds stays with the driver, and
    pairs grow faster than events."""
    ev = cut_lineage(events.select(
        "id", "mag", "time_ms", "latitude", "longitude",
        F.floor("mag").cast("int").alias("_band"),
        gk_distance_km(F.col("mag")).alias("_radius"),
        F.lit(0).cast("long").alias("_lo"),
        (gk_days(F.col("mag")) * F.lit(float(DAY_MS))).alias("_hi"),
    ))
    right = ev.select("id", "mag", "time_ms", "latitude", "longitude")
    pairs = space_time_pairs(ev, right, _gk_bands(ev), band="_band", radius="_radius", lo="_lo", hi="_hi")

    def visit(side: str):
        return F.struct((-F.col(f"{side}_mag")).alias("nm"), F.col(f"{side}_time_ms").alias("t"), F.col(f"{side}_id").alias("i"))

    pairs = pairs.where((F.col("l_id") != F.col("r_id")) & (visit("l") < visit("r")))
    covers = cut_lineage(pairs.select(F.col("l_id").alias("e"), F.col("r_id").alias("x"), (-F.col("l_mag")).alias("nm"), F.col("l_time_ms").alias("t")))

    undecided, marked = covers.select("e", "x"), [covers.select("x").limit(0)]
    while not undecided.isEmpty():
        free = undecided.select("e").distinct().join(undecided.select(F.col("x").alias("e")).hint("merge"), "e", "left_anti")
        new = cut_lineage(undecided.join(free.hint("merge"), "e", "left_semi").select("x").distinct())
        if new.isEmpty():
            raise RuntimeError("declustering made no progress")
        undecided = cut_lineage(
            undecided.join(new.hint("merge"), "x", "left_anti").join(new.select(F.col("x").alias("e")).hint("merge"), "e", "left_anti")
        )
        marked.append(new)
        if len(marked) == 16:
            marked = [cut_lineage(reduce(DataFrame.unionByName, marked))]

    dependent = reduce(DataFrame.unionByName, marked).select(F.col("x").alias("e"))
    first = covers.join(dependent.hint("merge"), "e", "left_anti").groupBy(F.col("x").alias("id")).agg(F.min(F.struct("nm", "t", "e")).alias("first"))
    main = F.coalesce("first.e", "id")
    return ev.select("id").join(first.hint("merge"), "id", "left").select("id", (main == F.col("id")).alias("is_mainshock"), main.alias("mainshock_id"))


def gardner_knopoff_decluster(spark: SparkSession, base: str) -> DataFrame:
    ev = common.current(spark, base, columns=["id", "mag", "time_ms", "latitude", "longitude"]).where(
        F.col("mag").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    return decluster(ev)


AFTERSHOCK_WINDOW_MS = 30 * DAY_MS


def aftershock_pairs(events: DataFrame, min_mag: float = 6.0, radius_km: float = 100.0,
                     window_ms: int = AFTERSHOCK_WINDOW_MS) -> DataFrame:
    """Every event of magnitude ``min_mag`` or more (``l_`` columns) with each
    event later by more than 0 and at most ``window_ms`` within ``radius_km``."""
    located = events.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    mains = located.where(F.col("mag") >= min_mag).select(
        "id", "time_ms", "latitude", "longitude",
        F.lit(0).alias("_band"), F.lit(radius_km).alias("_radius"), F.lit(1).cast("long").alias("_lo"),
        F.lit(window_ms).cast("long").alias("_hi"),
    )
    band = [Band(0, 2 * radius_km, window_ms)]
    right = located.select("id", "mag", "time_ms", "latitude", "longitude")
    return space_time_pairs(mains, right, band, band="_band", radius="_radius", lo="_lo", hi="_hi")


def aftershocks(events: DataFrame, min_mag: float = 6.0) -> DataFrame:
    """How many aftershocks each event of magnitude ``min_mag`` or more has, and the largest."""
    counts = aftershock_pairs(events, min_mag).groupBy(F.col("l_id").alias("id")).agg(
        F.count(F.lit(1)).alias("aftershocks"), F.max("r_mag").alias("max_aftershock_mag")
    )
    mains = events.where((F.col("mag") >= min_mag) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return mains.select("id", "mag", "time").join(counts, "id", "left").select(
        "id", "mag", "time", F.coalesce("aftershocks", F.lit(0)).alias("aftershocks"), "max_aftershock_mag"
    )


def aftershock_counts(spark: SparkSession, base: str) -> DataFrame:
    return aftershocks(common.current(spark, base, columns=["id", "mag", "time", "time_ms", "latitude", "longitude"]))


def duplicate_pairs(events: DataFrame, max_dt_ms: int = 16_000, radius_km: float = 100.0) -> DataFrame:
    """Pairs of events of different networks within ``max_dt_ms`` and
    ``radius_km`` of each other, and whether their id lists link them."""
    located = events.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "id", "net", "ids", "time_ms", "latitude", "longitude",
        F.lit(0).alias("_band"), F.lit(radius_km).alias("_radius"),
        F.lit(-max_dt_ms).cast("long").alias("_lo"), F.lit(max_dt_ms).cast("long").alias("_hi"),
    )
    # Few events share such short times, so large cells are cheap to search.
    band = [Band(0, 4 * radius_km, 8 * max_dt_ms)]
    right = located.select("id", "net", "ids", "time_ms", "latitude", "longitude")
    pairs = space_time_pairs(located, right, band, band="_band", radius="_radius", lo="_lo", hi="_hi")
    pairs = pairs.where((F.col("l_id") < F.col("r_id")) & ~F.col("l_net").eqNullSafe(F.col("r_net")))

    def lists(ids: str, other: str):
        return F.coalesce(F.array_contains(F.split(F.col(ids), ","), F.col(other)), F.lit(False))

    return pairs.select(
        F.col("l_id").alias("id_a"), F.col("r_id").alias("id_b"), F.abs("dt_ms").alias("dt_ms"), "distance_km",
        (lists("l_ids", "r_id") | lists("r_ids", "l_id")).alias("linked"),
    )


def proximity_duplicate_pairs(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_pairs(common.current(spark, base, columns=["id", "net", "ids", "time_ms", "latitude", "longitude"]))


def _haversine_sql(a: str, b: str) -> str:
    return (
        f"(2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0, pow(sin(radians({b}.latitude) / 2 - radians({a}.latitude) / 2), 2)"
        f" + cos(radians({a}.latitude)) * cos(radians({b}.latitude))"
        f" * pow(sin((radians({b}.longitude) - radians({a}.longitude)) / 2), 2))))))"
    )


AFTERSHOCK_COUNTS_SQL = f"""
WITH e AS (SELECT * FROM {current_events_sql()} WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT m.id, m.mag, m.time, count(a.id) AS aftershocks, max(a.mag) AS max_aftershock_mag
FROM e m LEFT JOIN e a ON a.time_ms > m.time_ms AND a.time_ms <= m.time_ms + {AFTERSHOCK_WINDOW_MS}
  AND {_haversine_sql('m', 'a')} <= 100
WHERE m.mag >= 6.0 GROUP BY m.id, m.mag, m.time
"""

PROXIMITY_DUPLICATE_PAIRS_SQL = f"""
WITH e AS (SELECT * FROM {current_events_sql()} WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT a.id AS id_a, b.id AS id_b, abs(b.time_ms - a.time_ms) AS dt_ms, {_haversine_sql('a', 'b')} AS distance_km,
  coalesce(list_contains(string_split(a.ids, ','), b.id), false)
    OR coalesce(list_contains(string_split(b.ids, ','), a.id), false) AS linked
FROM e a JOIN e b ON a.id < b.id AND abs(b.time_ms - a.time_ms) <= 16000 AND a.net IS DISTINCT FROM b.net
WHERE {_haversine_sql('a', 'b')} <= 100
"""


def merged_event_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """One row per physical event, from the reports that id lists link.

    Its place, time and magnitude are those of the preferred report: the last
    updated of the reviewed ones, or of all where none is reviewed."""
    columns = ["time", "mag", "latitude", "longitude", "depth", "region"]
    events = common.current(spark, base, columns=["id", "time_ms", "updated", "status", "net", *columns])
    reports = events.join(associated_id_groups(spark, base).select("id", "group_id"), "id")
    best = F.min_by(F.struct("id", *columns), F.struct(
        ~F.col("status").eqNullSafe("reviewed"), F.col("updated").isNull(),
        -ntz_to_epoch_us("updated"), F.col("id"),
    ))
    return reports.groupBy("group_id").agg(
        best.alias("best"), F.count(F.lit(1)).alias("reports"), F.count_distinct("net").alias("networks"),
        F.min("mag").alias("min_mag"), F.max("mag").alias("max_mag"), (F.max("time_ms") - F.min("time_ms")).alias("time_spread_ms"),
    ).select(
        "group_id", F.col("best.id").alias("preferred_id"), *(f"best.{c}" for c in columns),
        "reports", "networks", "min_mag", "max_mag", "time_spread_ms",
    )
