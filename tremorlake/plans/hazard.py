"""Inputs of hazard estimates and aftershock forecasts.

aftershock_decay_fit     how quickly each large event's aftershocks die away
smoothed_seismicity_map  yearly rate of independent events per half-degree cell
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.config import cut_lineage
from tremorlake.functions.geo import haversine_km
from tremorlake.plans import common
from tremorlake.plans.seismicity import AFTERSHOCK_WINDOW_MS, DAY_MS, aftershock_pairs, decluster

# Bounds of the modified Omori law, rate = k (t + c)^-p with t in days.
OMORI_C = (0.001, 1.0)
OMORI_P = (0.5, 2.0)
#: Steps into which a round divides the span of ln(c) that is left.
_STEPS = 64


@F.pandas_udf(T.DoubleType())
def _best_p(c: pd.Series, mean_log: pd.Series, days: pd.Series) -> pd.Series:
    """The most likely p for a given c; ``mean_log`` is the mean of ln(t + c).

    The likelihood is concave in p.  Its slope is ``mean_log``'s expected
    value less the observed one, so halving the span of p finds its top."""
    low, high = np.full(len(c), OMORI_P[0]), np.full(len(c), OMORI_P[1])
    start, span = np.log(c), np.log((days + c) / c)
    for _ in range(50):
        p = (low + high) / 2
        x = (1 - p) * span
        near = np.abs(x) < 1e-4
        safe = np.where(near, 1.0, x)
        share = np.where(near, 0.5 + x / 12, 1 / -np.expm1(-safe) - 1 / safe)
        rises = start + span * share > mean_log
        low, high = np.where(rises, p, low), np.where(rises, high, p)
    return pd.Series((low + high) / 2)


def _integral(c: Column, p: Column, days: float) -> Column:
    """Of (t + c)^-p, from 0 to ``days``."""
    q, span = 1 - p, F.log((days + c) / c)
    return F.when(q == 0, span).otherwise(F.pow(c, q) * F.expm1(q * span) / q)


def fit_decay(times: DataFrame, days: float, fewest: int = 10) -> DataFrame:
    """Maximum-likelihood ``k``, ``c`` and ``p`` for every ``id`` of ``times`` (``id``,
    ``t`` in days, above 0 and at most ``days``) with at least ``fewest`` rows.

    For a given c, the best p and k follow from the sum of ln(t + c) alone.
    So each round is one aggregation over all sequences, which tries c at even
    steps of its logarithm; the next looks closer around the best of them.  The
    likelihood's curvature grows with the number of rows, and rounds end when the
    steps are too small to matter for the longest sequence."""
    times = cut_lineage(times)
    sizes = times.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= fewest)
    fits = cut_lineage(sizes.select("id", "n", *(F.lit(math.log(x)).alias(name) for x, name in zip(OMORI_C, ("low", "high"), strict=True))))
    most, step = fits.agg(F.max("n")).first()[0] or 0, math.log(OMORI_C[1] / OMORI_C[0])
    while True:
        step /= _STEPS
        tried = fits.select("id", "n", "low", "high", F.explode(F.sequence(F.lit(0), F.lit(_STEPS))).alias("k"))
        tried = tried.withColumn("c", F.exp(F.col("low") + F.col("k") * (F.col("high") - F.col("low")) / _STEPS))
        sums = times.join(fits.select("id", "low", "high"), "id").withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(_STEPS))))
        logs = F.log(F.col("t") + F.exp(F.col("low") + F.col("k") * (F.col("high") - F.col("low")) / _STEPS))
        scored = tried.join(sums.groupBy("id", "k").agg(F.sum(logs).alias("logs")), ["id", "k"])
        scored = scored.withColumn("p", _best_p("c", F.col("logs") / F.col("n"), F.lit(days)))
        scored = scored.withColumn("rate", F.col("n") / _integral(F.col("c"), F.col("p"), days))
        scored = scored.withColumn("likelihood", F.col("n") * F.log("rate") - F.col("p") * F.col("logs") - F.col("n"))
        best = scored.groupBy("id").agg(F.max_by(F.struct("n", "rate", "c", "p", "likelihood"), F.struct("likelihood", "k")).alias("best"))
        fits = cut_lineage(best.select(
            "id", "best.*", F.greatest(F.log("best.c") - step, F.lit(math.log(OMORI_C[0]))).alias("low"),
            F.least(F.log("best.c") + step, F.lit(math.log(OMORI_C[1]))).alias("high"),
        ))
        if most * step**2 < 1e-3:
            return fits.select("id", F.col("n").alias("aftershocks"), F.col("rate").alias("k"), "c", "p", F.col("likelihood").alias("log_likelihood"))
        step *= 2


def aftershock_decay_fit(spark: SparkSession, base: str) -> DataFrame:
    """Decay of every mainshock's aftershocks over 30 days.

    Mainshocks after 2021-12-02 are left out, as the tables end within their 30 days."""
    events = common.current(spark, base, columns=["id", "mag", "time_ms", "latitude", "longitude"])
    pairs = aftershock_pairs(events).where(F.col("l_time_ms") <= F.unix_date(F.lit("2021-12-02").cast("date")).cast("long") * DAY_MS)
    return fit_decay(pairs.select(F.col("l_id").alias("id"), (F.col("dt_ms") / DAY_MS).alias("t")), AFTERSHOCK_WINDOW_MS / DAY_MS)


#: Cells a degree, and how many rows and columns of them the globe has.
_CELLS, _ROWS, _COLUMNS = 2, 360, 720


def distance_kernel(spark: SparkSession, scale_km: float, reach_km: float) -> DataFrame:
    """Weight of a cell for each other within ``reach_km``, by the ``lat_cell`` of both
    and the columns between them (``east``).

    Its size is fixed by the globe.  Near the poles a row's cells lie so close
    together that all of them may be in reach."""
    rows = math.ceil(_CELLS * math.degrees(reach_km / 6371.0))
    steps = spark.range(-_ROWS // 2, _ROWS // 2).select(
        F.col("id").alias("lat_cell"), F.explode(F.sequence(F.col("id") - rows, F.col("id") + rows)).alias("to_lat_cell"),
    ).where(F.col("to_lat_cell").between(-_ROWS // 2, _ROWS // 2 - 1))
    steps = steps.withColumn("east", F.explode(F.sequence(F.lit(0), F.lit(_COLUMNS - 1))))
    middle = [(F.col(c) + 0.5) / _CELLS for c in ("lat_cell", "to_lat_cell")]
    distance = haversine_km(middle[0], F.lit(0.0), middle[1], F.col("east") / _CELLS)
    near = steps.withColumn("km", distance).where(F.col("km") <= reach_km)
    return near.select("lat_cell", "to_lat_cell", "east", F.exp(-F.pow(F.col("km") / scale_km, 2)).alias("weight"))


def smoothed_rates(events: DataFrame, years: float, scale_km: float = 50.0, reach_km: float = 150.0) -> DataFrame:
    """``annual_rate`` of ``events`` (``latitude``, ``longitude``) around every cell
    within ``reach_km`` of one with events, and the ``events`` in it.

    Positions that are missing or not on the globe don't count."""
    placed = events.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select(
        F.least(F.floor(_CELLS * F.col("latitude")), F.lit(_ROWS // 2 - 1)).alias("lat_cell"),
        F.floor(_CELLS * F.when(F.col("longitude") == 180, -180.0).otherwise(F.col("longitude"))).alias("lon_cell"),
    )
    cells = cut_lineage(placed.groupBy("lat_cell", "lon_cell").agg(F.count(F.lit(1)).alias("events")))
    kernel = cut_lineage(distance_kernel(events.sparkSession, scale_km, reach_km))
    # What a cell receives is shared out over all cells in its reach, empty ones included.
    totals = kernel.groupBy("lat_cell").agg(F.sum("weight").alias("total"))
    half = _COLUMNS // 2
    reached = cells.join(F.broadcast(kernel), "lat_cell").groupBy(
        F.col("to_lat_cell").alias("lat_cell"), (F.pmod(F.col("lon_cell") + F.col("east") + half, F.lit(_COLUMNS)) - half).alias("lon_cell"),
    ).agg(F.sum(F.col("weight") * F.col("events")).alias("sum"))
    return reached.join(F.broadcast(totals), "lat_cell").join(cells, ["lat_cell", "lon_cell"], "left").select(
        "lat_cell", "lon_cell", F.coalesce("events", F.lit(0)).alias("events"), (F.col("sum") / F.col("total") / years).alias("annual_rate"),
    )


def smoothed_seismicity_map(spark: SparkSession, base: str) -> DataFrame:
    """Yearly rate of mainshocks of magnitude 2.5 or more, from 2013-01-01 to 2022-01-01."""
    columns = ["id", "mag", "time_ms", "latitude", "longitude"]
    events = cut_lineage(common.current(spark, base, columns=columns).where("mag IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"))
    mains = decluster(events).where("is_mainshock").select("id")
    return smoothed_rates(events.where("mag >= 2.5").join(mains.hint("merge"), "id"), years=3287 / 365.25)
