"""Boxes over the warehouse laid out by position."""

import datetime
from collections import Counter

from pyspark.sql import functions as F

from tremorlake.plans import common, warehouse_map

BOXES = [(-20.0, -10.0, 15.0, 20.0), (170.0, -90.0, -150.0, 90.0), (-180.0, -90.0, 180.0, 90.0), (30.0, 10.0, 30.0, 10.0), (179.0, 0.0, -179.0, 60.0)]


def test_curve_interleaves_both_axes(spark):
    # Made-up positions: corners, beyond the edges, missing, not a number.
    rows = [(-180.0, -90.0), (180.0, 90.0), (500.0, -500.0), (None, 1.0), (-180 + 360 / 2**16 * 5.5, -90 + 180 / 2**16 * 3.5)]
    found = spark.createDataFrame(rows, "x double, y double").select(warehouse_map.curve_position(F.col("x"), F.col("y"))).collect()
    assert [r[0] for r in found] == [0, 2**32 - 1, 0x55555555, None, 0b011011]


def test_boxes_give_the_same_rows_from_fewer_files(spark, sf001, scratch):
    events = common.table(spark, sf001, common.WAREHOUSE)
    odd = events.limit(5).withColumn(warehouse_map.LONGITUDE, F.lit(None).cast("double")).unionByName(events.limit(3).withColumn(warehouse_map.LATITUDE, F.lit(95.0)))
    events = events.unionByName(odd)
    warehouse_map.lay_out_by_position(events, f"{scratch}/once", files=24)
    once = spark.read.parquet(f"{scratch}/once")
    warehouse_map.lay_out_by_position(once, f"{scratch}/twice", files=24)
    twice = spark.read.parquet(f"{scratch}/twice")
    want = Counter(map(str, events.collect()))
    assert Counter(map(str, once.collect())) == want == Counter(map(str, twice.collect()))
    span = datetime.date(2014, 1, 1), datetime.date(2015, 7, 1)
    for box in BOXES:
        for days in ((None, None), span):
            want = Counter(map(str, warehouse_map.in_box(events, *box, *days).collect()))
            assert Counter(map(str, warehouse_map.in_box(once, *box, *days).collect())) == want
    # A tenth of each axis around the busiest place, over all years.
    x, y = events.groupBy(F.round(warehouse_map.LONGITUDE), F.round(warehouse_map.LATITUDE)).count().orderBy(F.desc("count")).first()[:2]
    near = warehouse_map.in_box(once, x - 3, y - 3, x + 3, y + 3)
    assert near.count() > 50 and near.select(F.input_file_name()).distinct().count() <= 8
