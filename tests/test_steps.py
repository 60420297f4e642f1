"""Each loader step run alone over the smallest tables."""

import pytest
from pyspark.sql import functions as F

from tremorlake.plans import common, steps
from tremorlake.schemas import STAGED_COLUMNS, WAREHOUSE_COLUMNS

ALL = [n for n in dir(steps) if not n.startswith("_") and callable(getattr(steps, n))
       and getattr(getattr(steps, n), "__module__", "") == steps.__name__]


@pytest.mark.parametrize("name", ALL)
def test_step_runs(spark, sf0001, name):
    df = getattr(steps, name)(spark, sf0001)
    assert df.count() >= 0 and df.columns


def test_step_invariants(spark, sf0001):
    usable = steps.geojson_scan(spark, sf0001).where(F.col("reason").isNull())
    assert steps.explode_features(spark, sf0001).count() == usable.agg(F.sum("features")).first()[0]
    meta = steps.flatten_metadata(spark, sf0001)
    assert {c for c in STAGED_COLUMNS} <= set(meta.columns)
    staged, legacy = common.staged(spark, sf0001).count(), common.legacy(spark, sf0001).count()
    assert steps.parquet_scan(spark, sf0001).count() == staged
    assert steps.staged_parquet_write(spark, sf0001).count() == staged
    u = steps.union_batches(spark, sf0001)
    assert u.count() == staged + legacy and u.columns == WAREHOUSE_COLUMNS + ["window_start"]
    loaded = steps.warehouse_append(spark, sf0001).count()
    assert steps.warehouse_year_route(spark, sf0001).agg(F.sum("rows")).first()[0] == loaded
    assert steps.window_filter(spark, sf0001).count() == loaded
    assert steps.cast_nullable_ints(spark, sf0001).where(F.isnan("properties_felt")).count() == 0
