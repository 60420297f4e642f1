"""Models over event positions, times and magnitudes.

blast_discrimination_model  gradient-boosted trees telling quarry blasts
                            from earthquakes; fitted on events outside
                            the test year, saved, and used to score it
epicentre_kmeans            k-means hotspots of epicentres on the sphere
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.config import run_dir
from tremorlake.functions.geo import EARTH_RADIUS_KM, unit_vector
from tremorlake.plans import common

BLAST_FEATURES = ["solar_sin", "solar_cos", "latitude", "longitude", "depth", "mag", "weekday"]


def blast_features(ev: DataFrame) -> DataFrame:
    """Features derived only from time, position, depth and magnitude:
    local solar time of day (UTC time shifted by longitude / 15 hours) as
    a point on the circle, the local solar weekday, and the raw values."""
    solar_ms = F.col("time_ms") + (F.col("longitude") / F.lit(15.0) * F.lit(3_600_000.0))
    frac = F.pmod(solar_ms, F.lit(86_400_000.0)) / F.lit(86_400_000.0)
    weekday = F.pmod(F.floor(solar_ms / F.lit(86_400_000.0)) + F.lit(4), F.lit(7)).cast("double")
    return ev.withColumns({
        "solar_sin": F.sin(frac * F.lit(2 * math.pi)),
        "solar_cos": F.cos(frac * F.lit(2 * math.pi)),
        "weekday": weekday,
    })


def labelled_events(ev: DataFrame) -> DataFrame:
    t = F.col("type")
    ev = ev.where(
        t.isin("earthquake", "quarry blast")
        & F.col("mag").isNotNull() & F.col("depth").isNotNull()
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    return blast_features(ev.withColumn("label", F.when(t == "quarry blast", 1.0).otherwise(0.0)))


def fit_blast_model(train: DataFrame, seed: int = 7) -> PipelineModel:
    assembler = VectorAssembler(inputCols=BLAST_FEATURES, outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=60, maxDepth=5, stepSize=0.1, seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(train)


def score_blasts(model: PipelineModel, events: DataFrame) -> DataFrame:
    scored = model.transform(events)
    return scored.select("id", vector_to_array("probability")[1].alias("p_blast"))


def blast_discrimination_model(spark: SparkSession, base: str, test_year: int = 2021) -> DataFrame:
    """Fit on labelled events outside ``test_year``, save the fitted
    pipeline, reload it and score the events of ``test_year``."""
    labelled = labelled_events(common.current(spark, base, columns=["id", "type", "mag", "depth", "latitude", "longitude", "time", "time_ms"]))
    in_test = F.year("time") == test_year
    model = fit_blast_model(labelled.where(~in_test))
    path = run_dir(spark, "blast_discrimination_model") + "/model"
    model.write().overwrite().save(path)
    return score_blasts(PipelineModel.load(path), labelled.where(in_test))


def epicentre_clusters(ev: DataFrame, k: int = 12, seed: int = 11, max_iter: int = 40) -> DataFrame:
    """k-means on Cartesian epicentre positions (so clusters wrap across
    the date line and poles), each event with its cluster, the cluster
    centre projected back to the surface, and the distance to it."""
    located = ev.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    x, y, z = unit_vector(F.col("latitude"), F.col("longitude"))
    pts = located.select("id", "latitude", "longitude", x.alias("x"), y.alias("y"), z.alias("z"))
    features = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(features)
    centres = [(i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(model.clusterCenters())]
    centre_df = ev.sparkSession.createDataFrame(centres, "cluster int, cx double, cy double, cz double").select(
        "cluster",
        F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("centre_latitude"),
        F.degrees(F.atan2("cy", "cx")).alias("centre_longitude"),
    )
    assigned = model.transform(features).select("id", "latitude", "longitude", F.col("cluster").cast("int"))
    from tremorlake.functions.geo import haversine_km

    out = assigned.join(F.broadcast(centre_df), "cluster")
    return out.select(
        "id", "cluster", "centre_latitude", "centre_longitude",
        haversine_km("latitude", "longitude", "centre_latitude", "centre_longitude", EARTH_RADIUS_KM).alias("distance_km"),
    )


def epicentre_kmeans(spark: SparkSession, base: str) -> DataFrame:
    return epicentre_clusters(common.current(spark, base, columns=["id", "latitude", "longitude"]))
