"""Catching up after a stop, the revision history, merged reports and live
counts.  Every response and row here is made up for the tests."""

import datetime

from tests.builders import document, feature, staged_rows
from tremorlake.plans import common, ingest, seismicity, warehouse
from tremorlake.sources.feed import recorded_transport
from tremorlake.streaming import staged_stream
from tremorlake.streaming.common import read_upserted, run_until_caught_up, stream_files
from tremorlake.schemas import STAGED_WITH_WINDOW
from tremorlake.streaming.raw_stream import ATTEMPT_SCHEMA

JAN, FEB, MAR = (datetime.date(2022, m, 1) for m in (1, 2, 3))
JAN_2, FEB_2 = 1_641_081_600_000, 1_643_760_000_000


def test_a_second_catch_up_requests_only_what_is_still_pending(spark, scratch):
    pending = spark.createDataFrame(
        [(1, JAN, FEB, "u"), (1, JAN, FEB, "u"), (1, FEB, MAR, "u")], "feed_id long, window_start date, window_end date, base_url string"
    )
    asked = []

    def run(february):
        at = datetime.datetime(2022, 4, 1)
        attempts = spark.createDataFrame([
            (1, 1, JAN, FEB, "u", at, 200, "application/json", document([feature("a", [1.0, 2.0], time=JAN_2)])),
            (2, 1, FEB, MAR, "u", at, *february),
        ], ATTEMPT_SCHEMA)

        def transport(requests):
            asked.append(sorted(r.window_start for r in requests.collect()))
            return recorded_transport(requests, attempts)

        failures = ingest.catch_up(spark, pending, transport, scratch).failures.collect()
        return [f.reason for f in failures], sorted(r.id for r in warehouse.read_warehouse(spark, scratch + "/warehouse").collect())

    good = (200, "application/json", document([feature("b", [1.0, 2.0], time=FEB_2)]))
    assert run((503, "text/html", "busy")) == (["http_error"], ["a"])
    assert run(good) == ([], ["a", "b"])
    assert run(good) == ([], ["a", "b"])
    assert asked == [[JAN, FEB], [FEB], []]


def test_merged_reports_add_up_to_the_events(spark, sf0001):
    merged = seismicity.merged_event_catalogue(spark, sf0001)
    events = {r.id: r for r in common.current(spark, sf0001).collect()}
    rows = merged.collect()
    assert sum(r.reports for r in rows) == len(events)
    assert all((r.time, r.mag, r.region) == (e.time, e.mag, e.region) for r in rows for e in [events[r.preferred_id]])


def test_live_counts_show_the_current_hour_and_drop_late_rows(spark, scratch):
    hour, day = 3_600_000, 86_400_000
    for n, times in enumerate([[JAN_2], [JAN_2 + hour, JAN_2 + 9 * day], [JAN_2, JAN_2 + 9 * day]]):
        staged_rows(spark, [{"id": str(t), "properties_time": t} for t in times]).coalesce(1).write.parquet(f"{scratch}/in/{n}")
        rows = stream_files(spark, scratch + "/in", STAGED_WITH_WINDOW, recursive=True)
        run_until_caught_up(staged_stream.watermark_counts_query(rows, scratch + "/out", scratch + "/checkpoint"))
    counts = read_upserted(spark, scratch + "/out", staged_stream.WATERMARK_SCHEMA).orderBy("hour_start").collect()
    assert [(r.hour_start.day, r.hour_start.hour, r.events) for r in counts] == [(2, 0, 1), (2, 1, 1), (11, 0, 2)]
