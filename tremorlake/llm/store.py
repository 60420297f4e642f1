"""Intermediate tables of a job, written to the folder all machines share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tremorlake.config import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back, so that later
    steps neither repeat its work nor depend on the executors that did it."""
    path = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
