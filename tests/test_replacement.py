"""Writers that die while they replace partitions, and counts that follow
revisions.  Every row here is made up for the tests."""

import datetime
import random
from collections import Counter

import pytest

from tests.builders import DEFAULTS, staged_rows
from tremorlake.plans import warehouse
from tremorlake.streaming import common
from tremorlake.streaming.raw_stream import day_spans
from tremorlake.streaming.region_changes import RegionCounter

JAN = DEFAULTS["properties_time"]
DAY = 86_400_000


class Died(Exception):
    pass


def _events(spark, path):
    return sorted((r.id, r.event_date.day, r.mag) for r in warehouse.read_warehouse(spark, path).collect())


def test_upsert_goes_on_after_a_crash_between_deleting_and_moving_files(spark, scratch, monkeypatch):
    path = scratch + "/warehouse"
    warehouse.load_rows(staged_rows(spark, [{"id": i, "properties_time": JAN + n * DAY} for n, i in enumerate("abc")] + [{"id": "d"}]), path)
    newer = DEFAULTS["properties_updated"] + 10**9
    changed = staged_rows(spark, [{"id": "a", "properties_mag": 3.0, "properties_updated": newer},
                                  {"id": "b", "properties_time": JAN + 2 * DAY, "properties_updated": newer}])
    swap = warehouse.swap_days

    def die(rows, days, at):
        warehouse.clear_days(spark, at, days.collect())
        raise Died

    monkeypatch.setattr(warehouse, "swap_days", die)
    with pytest.raises(Died):
        warehouse.upsert_latest(spark, path, changed)
    assert _events(spark, path) == []
    monkeypatch.setattr(warehouse, "swap_days", swap)
    # Neither d nor c was staged again: only the stored copy still has them.
    warehouse.upsert_latest(spark, path, changed.limit(0))
    assert _events(spark, path) == [("a", 1, 3.0), ("b", 3, 1.5), ("c", 3, 1.5), ("d", 1, 1.5)]


def test_keyed_upsert_goes_on_after_a_crash(spark, scratch, monkeypatch):
    path = scratch + "/table"
    common.upsert_by_key(spark.createDataFrame([(i, "old") for i in range(20)], "k int, v string"), path, "k", buckets=3)
    changed, swap = spark.createDataFrame([(4, "new"), (30, "new")], "k int, v string"), common.swap_buckets

    def die(rows, buckets, at):
        swap(rows.limit(1), buckets, at)
        raise Died

    monkeypatch.setattr(common, "swap_buckets", die)
    with pytest.raises(Died):
        common.upsert_by_key(changed, path, "k", buckets=3)
    monkeypatch.setattr(common, "swap_buckets", swap)
    common.upsert_by_key(changed, path, "k", buckets=3)
    assert {r.k: r.v for r in spark.read.parquet(path).collect()} == {i: "old" for i in range(20)} | {4: "new", 30: "new"}


def test_region_counts_equal_a_recount_after_every_batch(spark, scratch):
    rng, counter, rows = random.Random(4), RegionCounter(scratch), []
    for epoch in range(4):
        batch = [{"id": rng.choice("abcdefgh"), "properties_updated": rng.randrange(10**6), "properties_place": rng.choice(["at, X", "Y", "at, Z", None]),
                  "properties_status": rng.choice(["reviewed", "deleted", None]), "properties_time": rng.choice([JAN, JAN, JAN, None])} for _ in range(9)]
        rows += batch
        newest = {}
        for r in sorted((r for r in rows if r["properties_time"]), key=lambda r: r["properties_updated"]):
            newest[r["id"]] = r
        want = Counter(r["properties_place"].split(", ")[-1] for r in newest.values() if r["properties_place"] and r["properties_status"] != "deleted")
        # A batch that is processed twice counts once.
        for _ in range(1 + epoch % 2):
            counter.process(staged_rows(spark, batch), epoch)
            assert {r.region: r.events for r in counter.counts(spark).collect()} == want


def test_an_old_and_a_new_window_leave_out_the_years_between(spark):
    d = datetime.date
    days = [d(2014, 12, 30), d(2015, 1, 2), d(2015, 1, 28), d(2021, 7, 5), None]
    assert day_spans(spark.createDataFrame([(x,) for x in days], "event_date date")) == [(d(2014, 12, 30), d(2015, 1, 28)), (d(2021, 7, 5), d(2021, 7, 5))]
    assert day_spans(spark.createDataFrame([], "event_date date")) == []
