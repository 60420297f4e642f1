"""Declared schemas of the three zones: raw feed documents, the staged
table and the warehouse table.

Reading with a declared schema instead of inference keeps every window's
file on one set of types, whatever values the feed happened to return.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 26 properties of a feed feature, in the order the feed lists them,
# with the Spark type each is read as.
PROPERTY_FIELDS: list[tuple[str, T.DataType]] = [
    ("mag", T.DoubleType()),
    ("place", T.StringType()),
    ("time", T.LongType()),
    ("updated", T.LongType()),
    ("tz", T.LongType()),
    ("url", T.StringType()),
    ("detail", T.StringType()),
    ("felt", T.LongType()),
    ("cdi", T.DoubleType()),
    ("mmi", T.DoubleType()),
    ("alert", T.StringType()),
    ("status", T.StringType()),
    ("tsunami", T.LongType()),
    ("sig", T.LongType()),
    ("net", T.StringType()),
    ("code", T.StringType()),
    ("ids", T.StringType()),
    ("sources", T.StringType()),
    ("types", T.StringType()),
    ("nst", T.LongType()),
    ("dmin", T.DoubleType()),
    ("rms", T.DoubleType()),
    ("gap", T.DoubleType()),
    ("magType", T.StringType()),
    ("type", T.StringType()),
    ("title", T.StringType()),
]

# Document-level metadata fields of a FeatureCollection.
METADATA_FIELDS: list[tuple[str, T.DataType]] = [
    ("generated", T.LongType()),
    ("url", T.StringType()),
    ("title", T.StringType()),
    ("status", T.StringType()),
    ("api", T.StringType()),
    ("count", T.LongType()),
]

# Names given to the three positions of a coordinate array in the staged
# layout.  Position 0 of a GeoJSON position is the longitude, yet the
# staged layout calls it latitude; readers of staged data must swap back.
STAGED_COORDINATE_NAMES = [
    "geometry_coordinates_latitude",
    "geometry_coordinates_longitude",
    "geometry_coordinates_depth",
]

CORRUPT_COLUMN = "_corrupt_record"


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PROPERTIES = _struct(PROPERTY_FIELDS)
METADATA = _struct(METADATA_FIELDS)

GEOMETRY = T.StructType([
    T.StructField("type", T.StringType(), True),
    T.StructField("coordinates", T.ArrayType(T.DoubleType(), True), True),
])

FEATURE = T.StructType([
    T.StructField("type", T.StringType(), True),
    T.StructField("id", T.StringType(), True),
    T.StructField("properties", PROPERTIES, True),
    T.StructField("geometry", GEOMETRY, True),
])

# One FeatureCollection document, plus the column that receives bodies
# that are not valid JSON.
FEED = T.StructType([
    T.StructField("type", T.StringType(), True),
    T.StructField("metadata", METADATA, True),
    T.StructField("features", T.ArrayType(FEATURE, True), True),
    T.StructField("bbox", T.ArrayType(T.DoubleType(), True), True),
    T.StructField(CORRUPT_COLUMN, T.StringType(), True),
])


def as_text(kind: T.DataType) -> T.DataType:
    """``kind`` with every leaf read as text, whatever JSON type it has."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, as_text(f.dataType), True) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(as_text(kind.elementType), True)
    return T.StringType()


FEED_AS_TEXT = as_text(FEED)

# Staged table: one row per feature, 38 flattened columns.
STAGED_FIELDS: list[tuple[str, T.DataType]] = (
    [("type", T.StringType()), ("id", T.StringType())]
    + [(f"properties_{n}", t) for n, t in PROPERTY_FIELDS]
    + [("geometry_type", T.StringType())]
    + [(n, T.DoubleType()) for n in STAGED_COORDINATE_NAMES]
    + [(f"metadata_{n}", t) for n, t in METADATA_FIELDS]
)
STAGED = _struct(STAGED_FIELDS)
# The staged lake adds the window start as a partition column.
STAGED_WITH_WINDOW = _struct(STAGED_FIELDS + [("window_start", T.DateType())])

# Warehouse table: 31 declared columns.  Coordinates are doubles by
# default; the compatible layout stores them as text.
_WAREHOUSE_HEAD: list[tuple[str, T.DataType]] = [("id", T.StringType())] + [
    (n, T.TimestampNTZType() if n in ("time", "updated") else (T.StringType() if n == "tz" else t))
    for n, t in PROPERTY_FIELDS
]


def warehouse_fields(compat: bool = False) -> list[tuple[str, T.DataType]]:
    coord_type = T.StringType() if compat else T.DoubleType()
    return (
        _WAREHOUSE_HEAD
        + [(n, coord_type) for n in STAGED_COORDINATE_NAMES]
        + [("region", T.StringType())]
    )


WAREHOUSE = _struct(warehouse_fields(False))
WAREHOUSE_COMPAT = _struct(warehouse_fields(True))
PARTITION_FIELDS: list[tuple[str, T.DataType]] = [("year", T.IntegerType()), ("event_date", T.DateType())]
WAREHOUSE_PARTITIONED = _struct(warehouse_fields(False) + PARTITION_FIELDS)
WAREHOUSE_COMPAT_PARTITIONED = _struct(warehouse_fields(True) + PARTITION_FIELDS)

WAREHOUSE_COLUMNS = [n for n, _ in warehouse_fields(False)]
STAGED_COLUMNS = [n for n, _ in STAGED_FIELDS]
