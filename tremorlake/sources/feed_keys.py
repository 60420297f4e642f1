"""Keys that the feed sends, whether or not the declared schema knows them.

Documents are read as VARIANT values, which keep every key with its type.
``key_inventory`` lists them all, so that a changed feed is noticed, and
``with_undeclared`` carries what the schema leaves out along to staging.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.config import cut_lineage
from tremorlake.schemas import CORRUPT_COLUMN, FEATURE, FEED, METADATA

#: Values outside the declared schema, by path and as JSON text.
KEPT = T.ArrayType(T.StructType([T.StructField("key_path", T.StringType()), T.StructField("value", T.StringType())]))
_LAST_KEY_COUNTS = "spark.sql.variant.allowDuplicateKeys"


def with_json(df: DataFrame, body: str = "body", out: str = "json") -> DataFrame:
    """Add ``body`` as a VARIANT; null where it is not exactly one JSON value.

    If an object repeats a key, its last value counts."""
    spark = df.sparkSession
    before = spark.conf.get(_LAST_KEY_COUNTS)
    # The setting holds for expressions made while it is set.
    spark.conf.set(_LAST_KEY_COUNTS, "true")
    try:
        values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit("]"))), "$", "array<variant>")
        return df.withColumn("_values", values).withColumn(out, F.when(F.size("_values") == 1, F.col("_values")[0])).drop("_values")
    finally:
        spark.conf.set(_LAST_KEY_COUNTS, before)


def _members(value: Column) -> Column:
    """An object's keys and values; null for anything else."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def _elements(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")


def declared_paths(kind: T.DataType = FEED, path: str = "") -> Iterator[str]:
    """Dotted path of every key of a schema; arrays of objects add no step."""
    kind = kind.elementType if isinstance(kind, T.ArrayType) else kind
    for f in kind.fields if isinstance(kind, T.StructType) else ():
        if f.name != CORRUPT_COLUMN:
            yield path + f.name
            yield from declared_paths(f.dataType, f"{path}{f.name}.")


def is_feature_collection(json: Column) -> Column:
    """Whether a document has the right type and an array of features."""
    kind = F.try_variant_get(json, "$.type", "string")
    return F.coalesce((kind == "FeatureCollection") & _elements(F.try_variant_get(json, "$.features", "variant")).isNotNull(), F.lit(False))


def json_type(value: Column) -> Column:
    name = F.schema_of_variant(value)
    named = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    out = F.lit("number")
    for start, kind in named.items():
        out = F.when(name.startswith(start), kind).otherwise(out)
    return out


def key_inventory(documents: DataFrame) -> DataFrame:
    """``occurrences`` of every ``key_path`` and ``json_type`` in ``documents`` (``document``,
    ``json``), in how many documents, and whether the schema declares the key.

    Objects are entered level by level, as are the elements of ``features``
    and of no other array; there is one round for each level of nesting."""
    level = documents.select("document", F.lit(None).cast("string").alias("path"), F.col("json").alias("value"))
    counted: DataFrame | None = None
    while True:
        keys = level.select("document", "path", F.explode(_members(F.col("value")))).select(
            "document", F.concat_ws(".", "path", "key").alias("path"), json_type(F.col("value")).alias("json_type"), "value",
        )
        entered = (F.col("json_type") == "object") | ((F.col("path") == "features") & (F.col("json_type") == "array"))
        keys = cut_lineage(keys.withColumn("value", F.when(entered, F.col("value"))))
        here = keys.groupBy("document", "path", "json_type").agg(F.count(F.lit(1)).alias("n"))
        counted = here if counted is None else counted.unionByName(here)
        inside = F.when(F.col("json_type") == "array", _elements(F.col("value"))).otherwise(F.array("value"))
        level = keys.where(F.col("value").isNotNull()).select("document", "path", F.explode(inside).alias("value"))
        if level.isEmpty():
            break
    return counted.groupBy(F.col("path").alias("key_path"), "json_type").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("documents"),
    ).withColumn("declared", F.col("key_path").isin(list(declared_paths())))


def _undeclared(value: Column, kind: T.StructType, path: str = "") -> Column:
    """Members of an object that ``kind`` does not have, as path and JSON text."""
    extra = F.map_filter(_members(value), lambda k, _: ~k.isin(kind.fieldNames()))
    found = F.transform(F.map_entries(extra), lambda e: F.struct(F.concat(F.lit(path), e["key"]).alias("key_path"), F.to_json(e["value"]).alias("value")))
    return F.coalesce(found, F.array().cast(KEPT))


def with_undeclared(docs: DataFrame, body: str = "body", doc: str = "doc") -> DataFrame:
    """Add ``undeclared`` to the metadata and to every feature of decoded documents:
    the path and JSON text of each key that the declared schema drops."""

    def of_feature(feature: Column) -> Column:
        parts = [_undeclared(feature, FEATURE)]
        for name in ("properties", "geometry"):
            parts.append(_undeclared(F.try_variant_get(feature, f"$.{name}", "variant"), FEATURE[name].dataType, f"{name}."))
        return F.concat(*parts)

    extras = F.transform(_elements(F.try_variant_get("_json", "$.features", "variant")), of_feature)
    features = F.zip_with(F.col(f"{doc}.features"), extras, lambda f, extra: f.withField("undeclared", extra))
    metadata = _undeclared(F.try_variant_get("_json", "$.metadata", "variant"), METADATA, "metadata.")
    whole = F.col(doc).withField("features", features).withField("metadata.undeclared", metadata)
    return with_json(docs, body, "_json").withColumn(doc, whole).drop("_json")
