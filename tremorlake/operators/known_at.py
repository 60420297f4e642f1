"""What was known about a key at a given moment (an as-of join).

A range join would pair every question with all earlier versions of its key.
Here questions and versions go into one time line for each key instead, along
which a running maximum carries the newest version.  Time lines are cut by
month, so a key with very many rows is spread over tasks; what a month begins
with comes from one row for each earlier month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def newest_known(asked: DataFrame, versions: DataFrame, key: str, at: str, received: str, order: list[str]) -> DataFrame:
    """``asked`` with ``known``: the version of the row's ``key``, greatest by
    ``order``, among those ``received`` up to the time ``at``.

    ``known`` is a struct of ``order`` and the other columns of ``versions``,
    which break ties, and null if nothing was known yet.  Versions that arrive
    late count from their arrival on, and don't hide newer ones."""
    rest = [c for c in versions.columns if c not in (key, *order)]
    told = versions.where(F.col(key).isNotNull() & F.col(received).isNotNull())
    told = told.select(F.col(key).alias("_key"), F.col(received).alias("_at"), F.struct(*order, *rest).alias("_version"))
    questions = asked.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct("*").alias("_asked"))
    line = questions.unionByName(told, allowMissingColumns=True).withColumn("_month", F.trunc("_at", "month"))
    # Rows of the same moment are peers, so a version counts from the moment it arrives.
    within = Window.partitionBy("_key", "_month").orderBy("_at")
    earlier = Window.partitionBy("_key").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = told.groupBy("_key", F.trunc("_at", "month").alias("_month")).agg(F.max("_version").alias("_version"))
    months = months.unionByName(questions.select("_key", F.trunc("_at", "month").alias("_month")).distinct(), allowMissingColumns=True)
    months = months.groupBy("_key", "_month").agg(F.max("_version").alias("_version"))
    before = months.withColumn("_before", F.max("_version").over(earlier)).where(F.col("_before").isNotNull()).drop("_version")
    answered = line.withColumn("_now", F.max("_version").over(within)).where(F.col("_asked").isNotNull())
    known = F.when(F.col("_at").isNotNull(), F.greatest("_now", "_before"))
    return answered.join(before, ["_key", "_month"], "left").select("_asked.*", known.alias("known"))
