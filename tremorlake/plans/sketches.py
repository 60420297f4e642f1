"""Approximate summaries in one bounded-memory pass, and curation aids.

approx_distinct_events_monthly  HyperLogLog++ distinct ids per month
approx_depth_quantiles          depth quantiles per region from sketches
approx_region_heavy_hitters     frequent-items sketch of staged regions
region_name_variants            region texts equal after normalisation
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.functions.text import region_of
from tremorlake.functions.timefn import epoch_ms_to_ntz, month_start
from tremorlake.plans import common


def approx_distinct_events_monthly(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    rows = common.staged(spark, base).where(F.col("properties_time").isNotNull())
    return rows.groupBy(month_start(epoch_ms_to_ntz("properties_time")).alias("month")).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_ids")
    )


def approx_depth_quantiles(spark: SparkSession, base: str, min_events: int = 100, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of depth per region with enough events; each is a
    depth of the region within 1/accuracy of the exact rank."""
    ev = common.current(spark, base, columns=["region", "depth"]).where(F.col("region").isNotNull() & F.col("depth").isNotNull())
    agg = ev.groupBy("region").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("depth", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.where(F.col("events") >= min_events).select(
        "region", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_hitters(values: DataFrame, column: str, share: float = 0.01, max_items: int = 10_000,
                  k: int = 1_000) -> DataFrame:
    """Values holding at least about ``share`` of the non-null rows, with
    estimated counts, from a frequent-items sketch of ``max_items`` slots
    (count error about 3.5 / max_items of the rows).  Sketches merge
    across partitions, so memory stays bounded however many rows or
    distinct values there are."""
    v = values.where(F.col(column).isNotNull())
    agg = v.agg(
        F.expr(f"approx_top_k(`{column}`, {int(k)}, {int(max_items)})").alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    items = agg.select("n", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.lit(share) * F.col("n")).select(
        F.col("t.item").alias(column), F.col("t.count").cast("double").alias("est_rows")
    )


def approx_region_heavy_hitters(spark: SparkSession, base: str) -> DataFrame:
    rows = common.staged(spark, base).select(region_of("properties_place").alias("region"))
    return heavy_hitters(rows, "region").select("region", "est_rows")


_SPACE_RUN = re.compile(r"\s+")


def normalise_name(s: str | None) -> str | None:
    """NFKC form, case-folded, runs of white space as one space."""
    if s is None:
        return None
    return _SPACE_RUN.sub(" ", unicodedata.normalize("NFKC", s).casefold())


@F.pandas_udf(T.StringType())
def normalised(names: pd.Series) -> pd.Series:
    return names.map(normalise_name)


def name_variants(ev: DataFrame) -> DataFrame:
    """Region texts sharing a normalised key with another text.

    Counting per exact text first means the Python normaliser sees each
    distinct text once, not each event."""
    texts = ev.where(F.col("region").isNotNull()).groupBy("region").agg(F.count(F.lit(1)).alias("events"))
    keyed = texts.withColumn("norm_key", normalised("region"))
    w = Window.partitionBy("norm_key")
    return keyed.withColumn("_texts", F.count(F.lit(1)).over(w)).where(F.col("_texts") >= 2).select(
        "norm_key", "region", "events"
    )


def region_name_variants(spark: SparkSession, base: str) -> DataFrame:
    return name_variants(common.current(spark, base, columns=["region"]))
