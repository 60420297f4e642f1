"""Reading staged files into the fixed staged schema.

Staged files written by a type-inferring writer drift: an all-null
column comes out as int, a nullable integer as double with NaN, a status
code as a number.  Spark cannot read such files under the target schema
directly (an int column fails under a string schema, a double under a
bigint one), so each file group is read with its own schema and then
conformed column by column before the union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.schemas import STAGED_WITH_WINDOW

# Integer counts that a type-inferring writer may store as doubles.
NULLABLE_INT_COLUMNS = ("properties_felt", "properties_nst")


def exact_long(c: Column, name: str) -> Column:
    """Double to bigint keeping nulls: NaN gives null, a whole number its
    exact value, and a fraction fails the job naming the column."""
    return (
        F.when(c.isNull() | F.isnan(c), F.lit(None).cast("long"))
        .when(c == F.floor(c), c.cast("long"))
        .otherwise(F.raise_error(F.concat(F.lit(f"fractional value in integer column {name}: "), c.cast("string"))).cast("long"))
    )


def conform_column(df: DataFrame, name: str, target: T.DataType) -> Column:
    """Expression giving column ``name`` of ``df`` in type ``target``."""
    if name not in df.columns:
        return F.lit(None).cast(target).alias(name)
    source = df.schema[name].dataType
    c = F.col(name)
    if source == target:
        return c
    if isinstance(target, T.LongType) and isinstance(source, (T.DoubleType, T.FloatType)):
        return exact_long(c, name).alias(name)
    if isinstance(target, T.DoubleType) and isinstance(source, (T.DoubleType, T.FloatType, T.IntegralType)):
        return c.cast("double").alias(name)
    if isinstance(target, T.StringType) and isinstance(source, T.IntegralType):
        return c.cast("string").alias(name)
    if isinstance(target, T.StringType) and isinstance(source, (T.DoubleType, T.FloatType)):
        # Whole-number codes written as doubles keep their integer text.
        return F.when(c == F.floor(c), c.cast("long").cast("string")).otherwise(c.cast("string")).alias(name)
    return c.cast(target).alias(name)


def conform(df: DataFrame, schema: T.StructType = STAGED_WITH_WINDOW) -> DataFrame:
    """Project ``df`` onto ``schema``, converting drifted types exactly."""
    return df.select(*[conform_column(df, f.name, f.dataType) for f in schema.fields])


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every double column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DoubleType):
            cols.append(F.when(F.isnan(f.name), F.lit(None).cast("double")).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Read one staged file group and conform it to the staged schema."""
    return conform(spark.read.parquet(path))


def read_staged_groups(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Union of several staged file groups, each conformed on its own."""
    out = None
    for p in paths:
        part = read_staged(spark, p)
        out = part if out is None else out.unionByName(part)
    return out
