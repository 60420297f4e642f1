"""Space-time proximity joins without cross joins.

Events are placed in cells of the globe, which lie in rows of latitude, and in
fixed time buckets.  The probing side emits one key for every cell and bucket
that its circle and its time span reach into, the other side one key, and an
equi-join on the key followed by the exact haversine and time tests gives the
pairs.  Larger cells and buckets mean fewer keys to shuffle, smaller ones
fewer rows to test.

A band column lets rows with very different radii share one join: each
band has its own cell and bucket sizes, the probing row emits keys of
its band only, and the other side emits one key per band.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector

#: Added to every search radius, in radians (6 m), so that rounding loses no partner.
_SLACK = 1e-6


@dataclass(frozen=True)
class Band:
    band: int
    cell_km: float
    bucket_ms: int


def _position(lat: Column, lon: Column) -> tuple[Column, Column]:
    """Latitude and longitude in radians, also of points given beyond the usual ranges."""
    x, y, z = unit_vector(lat, lon, 1.0)
    return F.asin(z), F.atan2(y, x)


def _columns(row: Column, height: Column) -> Column:
    """How many cells a row of latitude has."""
    return F.greatest(F.lit(1), F.floor(2 * math.pi * F.cos((row + 0.5) * height) / height)).cast("long")


def _column(lon: Column, columns: Column) -> Column:
    return F.floor((lon + math.pi) / (2 * math.pi) * columns).cast("long")


def probe_keys(df: DataFrame, bands: list[Band], band: str, radius: str, t: str, lo: str, hi: str, lat: str, lon: str) -> DataFrame:
    """Rows of the probing side with one key per cell and time bucket of
    their band that they reach into."""
    spec = F.element_at(
        F.map_from_arrays(
            F.array(*[F.lit(b.band) for b in bands]),
            F.array(*[F.struct(F.lit(b.cell_km / EARTH_RADIUS_KM).alias("height"), F.lit(int(b.bucket_ms)).alias("bucket"))
                      for b in bands]),
        ),
        F.col(band),
    )
    y, x = _position(F.col(lat), F.col(lon))
    df = df.withColumns({"_spec": spec, "_y": y, "_x": x, "_reach": F.col(radius) / EARTH_RADIUS_KM * (1 + _SLACK) + _SLACK})
    y, x, reach, height, bucket = F.col("_y"), F.col("_x"), F.col("_reach"), F.col("_spec.height"), F.col("_spec.bucket")
    # A circle that holds a pole reaches every longitude.
    east = F.when(F.abs(y) + reach >= math.pi / 2, F.lit(math.pi)).otherwise(F.asin(F.least(F.lit(1.0), F.sin(reach) / F.cos(y))))
    south, north = F.greatest(y - reach, F.lit(-math.pi / 2)), F.least(y + reach, F.lit(math.pi / 2))
    df = df.withColumn("_east", east).withColumn("_row", F.explode(F.sequence(F.floor(south / height).cast("long"), F.floor(north / height).cast("long"))))
    df = df.withColumn("_n", _columns(F.col("_row"), height))
    first, last = (_column(x + side * F.col("_east"), F.col("_n")) for side in (-1, 1))
    df = df.withColumn("_column", F.explode(F.sequence(first, F.least(last, first + F.col("_n") - 1))))
    buckets = F.sequence(*(F.floor((F.col(t) + F.col(c)) / bucket).cast("long") for c in (lo, hi)))
    return df.withColumns({"_column": F.pmod("_column", "_n"), "_kband": F.col(band), "_tb": F.explode(buckets)}).drop(
        "_spec", "_y", "_x", "_reach", "_east", "_n"
    )


def point_keys(df: DataFrame, bands: list[Band], t: str, lat: str, lon: str) -> DataFrame:
    """Rows of the other side with their one key in every band."""
    specs = F.array(*[
        F.struct(F.lit(b.band).alias("band"), F.lit(b.cell_km / EARTH_RADIUS_KM).alias("height"), F.lit(int(b.bucket_ms)).alias("bucket"))
        for b in bands
    ])
    y, x = _position(F.col(lat), F.col(lon))
    df = df.withColumns({"_y": y, "_x": x}).withColumn("_spec", F.explode(specs))
    df = df.withColumn("_row", F.floor(F.col("_y") / F.col("_spec.height")).cast("long"))
    df = df.withColumn("_n", _columns(F.col("_row"), F.col("_spec.height")))
    return df.withColumns({
        "_column": F.pmod(_column(F.col("_x"), F.col("_n")), "_n"), "_kband": F.col("_spec.band"),
        "_tb": F.floor(F.col(t) / F.col("_spec.bucket")).cast("long"),
    }).drop("_spec", "_y", "_x", "_n")


KEY = ["_kband", "_row", "_column", "_tb"]


def space_time_pairs(
    left: DataFrame, right: DataFrame, bands: list[Band], *,
    band: str, radius: str, lo: str, hi: str,
    t: str = "time_ms", lat: str = "latitude", lon: str = "longitude",
) -> DataFrame:
    """Pairs (left row, right row) with the right point within the left
    row's ``radius`` km and its time in [t + lo, t + hi] of the left row.

    Left columns come out prefixed ``l_`` and right columns ``r_``, plus
    ``distance_km`` and ``dt_ms`` (right time minus left time)."""
    lk = probe_keys(left, bands, band, radius, t, lo, hi, lat, lon)
    lk = lk.select(*[F.col(c).alias(f"l_{c}") for c in left.columns], *KEY)
    rk = point_keys(right, bands, t, lat, lon)
    rk = rk.select(*[F.col(c).alias(f"r_{c}") for c in right.columns], *KEY)
    # Size estimates don't know how many keys a row emits, so Spark would broadcast far too much.
    pairs = lk.join(rk.hint("merge"), KEY).drop(*KEY)
    d = haversine_km(F.col(f"l_{lat}"), F.col(f"l_{lon}"), F.col(f"r_{lat}"), F.col(f"r_{lon}"))
    dt = F.col(f"r_{t}") - F.col(f"l_{t}")
    return pairs.withColumns({"distance_km": d, "dt_ms": dt}).where(
        (F.col("dt_ms") >= F.col(f"l_{lo}")) & (F.col("dt_ms") <= F.col(f"l_{hi}")) & (F.col("distance_km") <= F.col(f"l_{radius}"))
    )
