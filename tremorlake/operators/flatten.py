"""From decoded FeatureCollection documents to the flat staged layout.

explode_features   one row per feature, carrying document-level columns
flatten_structs    nested structs to ``parent<sep>child`` columns
unpack_coordinates a position array to three columns, by position
flatten_metadata   the document metadata to ``metadata_*`` columns
cast_nullable_ints integer counts kept integer, with nulls
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.schemas import STAGED_COORDINATE_NAMES, STAGED_FIELDS
from tremorlake.sources.staged import exact_long


def explode_features(docs: DataFrame, doc: str = "doc", keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``doc.features``, next to ``doc.metadata``
    and the ``keep`` columns.  A repeated feature gives repeated rows; a
    document with no features gives none."""
    keep = keep or []
    return docs.select(
        *keep,
        F.col(f"{doc}.metadata").alias("metadata"),
        F.explode(F.col(f"{doc}.features")).alias("feature"),
    ).select(*keep, "metadata", "feature.*")


def flatten_structs(df: DataFrame, sep: str = "_", only: list[str] | None = None) -> DataFrame:
    """Replace struct columns by their leaves, named ``parent<sep>child``
    recursively.  Arrays stay whole; a null struct gives null leaves.
    ``only`` limits the expansion to the named top-level columns."""

    def leaves(prefix: str, path: list[str], dtype: T.DataType):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                yield from leaves(f"{prefix}{sep}{f.name}", path + [f.name], f.dataType)
        else:
            c = F.col(path[0])
            for p in path[1:]:
                c = c.getField(p)
            yield c.alias(prefix)

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StructType) and (only is None or f.name in only):
            cols.extend(leaves(f.name, [f.name], f.dataType))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def unpack_coordinates(
    df: DataFrame,
    column: str = "geometry_coordinates",
    names: list[str] | None = None,
    drop: bool = True,
) -> DataFrame:
    """Split an array into one column per position; a short array gives
    nulls instead of failing.  The default names are the staged layout's,
    which label position 0 (the longitude) as latitude."""
    names = names or STAGED_COORDINATE_NAMES
    out = df.withColumns({n: F.get(F.col(column), i) for i, n in enumerate(names)})
    return out.drop(column) if drop else out


def flatten_metadata(df: DataFrame, column: str = "metadata", prefix: str = "metadata_") -> DataFrame:
    """Expand a struct column into prefixed columns and drop it."""
    fields = df.schema[column].dataType.fieldNames()
    return df.withColumns({f"{prefix}{f}": F.col(column).getField(f) for f in fields}).drop(column)


def cast_nullable_ints(df: DataFrame, columns: list[str]) -> DataFrame:
    """Make ``columns`` bigint while keeping nulls; doubles must be whole."""
    out = {}
    for c in columns:
        t = df.schema[c].dataType
        out[c] = exact_long(F.col(c), c) if isinstance(t, (T.DoubleType, T.FloatType)) else F.col(c).cast("long")
    return df.withColumns(out)


def stage_documents(docs: DataFrame, doc: str = "doc", keep: list[str] | None = None) -> DataFrame:
    """Decoded documents to the 38 staged columns (plus ``keep``).

    The feed's metadata status may be a number or a string; the declared
    schema reads both as text.  What documents hold outside that schema
    stays together in ``undeclared``, if it was kept while decoding.
    """
    keep = keep or []
    rows = explode_features(docs, doc, keep)
    rows = flatten_structs(rows, "_", only=["properties", "geometry"])
    rows = unpack_coordinates(rows)
    rows = flatten_metadata(rows)
    rows = cast_nullable_ints(rows, ["properties_felt", "properties_nst"])
    undeclared = [F.concat("undeclared", "metadata_undeclared").alias("undeclared")] if "undeclared" in rows.columns else []
    return rows.select(*keep, *[F.col(n).cast(t).alias(n) for n, t in STAGED_FIELDS], *undeclared)
