"""The warehouse laid out by position, for maps of small areas.

Partitions by day suit time series, but a map of one valley over ten years
touches every day.  Here rows are sorted along a Z-shaped curve over longitude
and latitude, so that near epicentres share files and row groups, and Parquet
statistics let a box skip nearly everything else.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.config import run_dir
from tremorlake.plans import common

LONGITUDE, LATITUDE = "geometry_coordinates_longitude", "geometry_coordinates_latitude"
#: Bits of each axis on the curve; a step is at most 600 m.
_BITS = 16


def _spread(number: Column) -> Column:
    """The bits of a 16-bit number with a zero between each two."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        number = number.bitwiseOR(F.shiftleft(number, shift)).bitwiseAND(F.lit(mask).cast("long"))
    return number


def curve_position(longitude: Column, latitude: Column) -> Column:
    """Place on the curve; positions beyond the globe's edges count as on them, missing ones as null."""

    def step(value: Column, half: int) -> Column:
        share = F.least(F.greatest((value + half) / (2 * half), F.lit(0.0)), F.lit(1.0))
        return F.when(value.isNotNull(), F.least(F.floor(share * 2**_BITS), F.lit(2**_BITS - 1)).cast("long"))

    return _spread(step(longitude, 180)).bitwiseOR(F.shiftleft(_spread(step(latitude, 90)), 1))


def lay_out_by_position(events: DataFrame, path: str, files: int | None = None) -> None:
    """Write ``events`` to ``path`` with all columns and rows unchanged.

    Rows of one place are sorted by day, and a place with very many of them
    spreads over several of the ``files`` (by default as many as shuffle partitions)."""
    order = [curve_position(F.col(LONGITUDE), F.col(LATITUDE)), F.col("event_date"), F.xxhash64("id", "updated")]
    files = files or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    events.repartitionByRange(files, *order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(path)


def in_box(events: DataFrame, west: float, south: float, east: float, north: float,
           start: datetime.date | None = None, end: datetime.date | None = None) -> DataFrame:
    """Rows inside a box, edges included, from ``start`` to before ``end``.

    A box whose ``west`` lies east of its ``east`` crosses the date line."""
    longitude = F.col(LONGITUDE)
    across = (longitude >= west) | (longitude <= east)
    found = events.where(F.col(LATITUDE).between(south, north) & (longitude.between(west, east) if west <= east else across))
    if start is not None:
        found = found.where(F.col("event_date") >= F.lit(start))
    return found if end is None else found.where(F.col("event_date") < F.lit(end))


def warehouse_map_layout(spark: SparkSession, base: str) -> DataFrame:
    """The whole warehouse laid out by position, read back."""
    path = run_dir(spark, "warehouse_map_layout")
    events = common.table(spark, base, common.WAREHOUSE)
    lay_out_by_position(events, path)
    return spark.read.schema(events.schema).parquet(path)


WAREHOUSE_MAP_LAYOUT_SQL = "SELECT * FROM warehouse_events"
