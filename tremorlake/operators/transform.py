"""From staged rows to warehouse rows.

epoch_ms_to_timestamp  epoch-ms columns replaced by UTC wall-clock timestamps
add_datetime_columns   ``*_datetime`` columns added beside epoch-ms columns
extract_region         region from the place text
strip_column_prefix    ``properties_`` removed from names, later column wins
select_event_columns   the 31 warehouse columns, in order
conform_schema         cast to the declared warehouse types
window_check           classify rows against their load window
to_warehouse_rows      the whole chain, as one projection and one filter
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.functions.text import region_of
from tremorlake.functions.timefn import date_to_ms, epoch_ms_to_ntz, url_date_param
from tremorlake.schemas import WAREHOUSE, WAREHOUSE_COLUMNS, WAREHOUSE_COMPAT

KEPT = "kept"
NULL_TIME = "null_time"
BEFORE = "before_window"
AFTER = "at_or_after_end"


def epoch_ms_to_timestamp(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace epoch-millisecond columns by TIMESTAMP_NTZ in UTC."""
    return df.withColumns({c: epoch_ms_to_ntz(c) for c in columns})


def add_datetime_columns(df: DataFrame, columns: list[str], suffix: str = "_datetime") -> DataFrame:
    """Add ``<c><suffix>`` = ``c`` as a UTC timestamp, keeping ``c``."""
    return df.withColumns({f"{c}{suffix}": epoch_ms_to_ntz(c) for c in columns})


def extract_region(df: DataFrame, place: str = "properties_place", out: str = "region", strip: bool = True) -> DataFrame:
    return df.withColumn(out, region_of(place, strip))


def resolved_names(columns: list[str], prefix: str = "properties_") -> dict[str, str]:
    """Map each new name to the original column that supplies it.

    Every occurrence of ``prefix`` is removed; when two columns end up
    with one name, the later column wins."""
    winners: dict[str, str] = {}
    for c in columns:
        winners[c.replace(prefix, "")] = c
    return winners


def strip_column_prefix(df: DataFrame, prefix: str = "properties_") -> DataFrame:
    winners = resolved_names(df.columns, prefix)
    return df.select(*[F.col(f"`{orig}`").alias(new) for new, orig in winners.items()])


def select_event_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return df.select(*(columns or WAREHOUSE_COLUMNS))


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast every column to the declared type, in declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def window_check(time_ms: Column, start: Column, end: Column) -> Column:
    """Where an event time lies against the half-open window [start, end)
    of two DATEs taken as UTC midnights."""
    return (
        F.when(time_ms.isNull(), F.lit(NULL_TIME))
        .when(time_ms < date_to_ms(start), F.lit(BEFORE))
        .when(time_ms >= date_to_ms(end), F.lit(AFTER))
        .otherwise(F.lit(KEPT))
    )


def staged_window_end(url: str = "metadata_url") -> Column:
    """Window end of a staged document: the endtime parameter of its URL."""
    return url_date_param(url, "endtime")


def true_axes(staged: DataFrame) -> DataFrame:
    """Staged coordinates under their true names: staged position 0, called
    latitude there, is the longitude."""
    return staged.withColumns({
        "geometry_coordinates_latitude": F.col("geometry_coordinates_longitude"),
        "geometry_coordinates_longitude": F.col("geometry_coordinates_latitude"),
    })


def to_warehouse_rows(
    staged: DataFrame,
    compat: bool = False,
    window_start: Column | None = None,
    window_end: Column | None = None,
    keep_check: bool = False,
    carry: list[str] | None = None,
) -> DataFrame:
    """Staged rows to warehouse rows with ``year`` and ``event_date``.

    By default the coordinates are renamed to their true axes (staged
    position 0 is the longitude) and kept as doubles, and the year is the
    year of the event.  ``compat`` keeps the staged coordinate names, stores
    them as text and takes the year from the window start.

    Rows outside their window are dropped unless ``keep_check`` is set,
    in which case every row is returned with a ``window_check`` column.
    ``carry`` names staged columns to pass through unchanged.
    """
    start = window_start if window_start is not None else F.col("window_start")
    end = window_end if window_end is not None else staged_window_end()
    df = staged.withColumns({"_ws": start, "_check": window_check(F.col("properties_time"), start, end)})
    if not compat:
        df = true_axes(df)
    df = epoch_ms_to_timestamp(df, ["properties_time", "properties_updated"])
    df = extract_region(df)
    extra = ["_ws", "_check"] + list(carry or [])
    renamed = strip_column_prefix(df.drop("geometry_type"))
    target = WAREHOUSE_COMPAT if compat else WAREHOUSE
    out = renamed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields], *extra)
    year = F.year("_ws") if compat else F.year("time")
    out = out.withColumns({"year": year.cast("int"), "event_date": F.to_date("time")})
    if keep_check:
        return out.withColumnRenamed("_check", "window_check").drop("_ws")
    return out.where(F.col("_check") == KEPT).drop("_ws", "_check")
