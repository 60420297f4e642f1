"""Choosing the newest revision of every event.

An event id can arrive many times: repeated inside a document, in two
overlapping windows, and again in later refetches with newer revisions.
``newest_revision`` keeps one row per key with a single aggregation: the
maximum of a struct whose leading fields are the ordering.  Partial
aggregation collapses a hot key on the map side, so one id holding a
large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.text import region_of
from tremorlake.functions.timefn import epoch_ms_to_ntz
from tremorlake.sources.staged import nan_to_null

# Order of revisions of one event: newest revision time first, then the
# newest document, then the latest window.
REVISION_ORDER = ["properties_updated", "metadata_generated", "window_start"]


def newest_revision(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the row greatest by ``order`` (nulls lowest).

    Rows tied on ``order`` are broken by the remaining columns, so the
    result is deterministic; for exact repeats any choice is the same.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return df.groupBy(*key).agg(packed).select(*key, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


def staged_events_union(current: DataFrame, legacy: DataFrame | None = None) -> DataFrame:
    """Both staged file groups on the staged schema, NaN read as null."""
    rows = current if legacy is None else current.unionByName(legacy)
    return nan_to_null(rows)


def newest_staged_revisions(staged: DataFrame) -> DataFrame:
    """Per id the newest staged revision among rows with a known time."""
    return newest_revision(staged.where(F.col("properties_time").isNotNull()), ["id"], REVISION_ORDER)


# Staged column behind each column of the event view that is not simply
# ``properties_<name>``.  Staged position 0 (labelled latitude) is the
# longitude.
EVENT_SOURCES = {
    "id": "id",
    "time_ms": "properties_time",
    "updated_ms": "properties_updated",
    "region": "properties_place",
    "latitude": "geometry_coordinates_longitude",
    "longitude": "geometry_coordinates_latitude",
    "depth": "geometry_coordinates_depth",
    "metadata_generated": "metadata_generated",
    "window_start": "window_start",
}


def event_source(column: str) -> str:
    return EVENT_SOURCES.get(column, f"properties_{column}")


def event_view(staged: DataFrame) -> DataFrame:
    """Staged rows as clean events: true axes, UTC timestamps, region.

    Keeps every property present under its own name plus ``time_ms`` and
    ``updated_ms`` for exact arithmetic, and the document columns that
    order revisions.
    """
    present = set(staged.columns)
    cols = [F.col("id")]
    for c in staged.columns:
        if not c.startswith("properties_"):
            continue
        name = c[len("properties_"):]
        if name in ("time", "updated"):
            cols.append(epoch_ms_to_ntz(c).alias(name))
            cols.append(F.col(c).alias(f"{name}_ms"))
        else:
            cols.append(F.col(c).alias(name))
    if "properties_place" in present:
        cols.append(region_of("properties_place").alias("region"))
    for name in ("latitude", "longitude", "depth", "metadata_generated", "window_start"):
        if EVENT_SOURCES[name] in present:
            cols.append(F.col(EVENT_SOURCES[name]).alias(name))
    return staged.select(*cols)


def current_events(staged: DataFrame, keep_deleted: bool = False, columns: list[str] | None = None) -> DataFrame:
    """One row per event: its newest staged revision, as ``event_view``.

    Rows without a time are ignored; events whose newest revision is
    marked deleted are dropped unless ``keep_deleted``.  ``columns`` names
    the event columns wanted; only their staged sources (plus the id, the
    time, the status and the revision order) are read and shuffled.
    """
    if columns is not None:
        needed = {"id", "properties_time", "properties_status", *REVISION_ORDER}
        needed |= {event_source(c) for c in columns}
        staged = staged.select(*[c for c in staged.columns if c in needed])
    newest = newest_staged_revisions(staged)
    if not keep_deleted:
        newest = newest.where(~F.coalesce(F.col("properties_status") == "deleted", F.lit(False)))
    view = event_view(newest)
    return view.select(*columns) if columns is not None else view
