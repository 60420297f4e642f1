"""Laws of the loading jobs: reruns, replaces, restarts and layout."""

import datetime
import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.builders import DEFAULTS, document, feature, staged_rows
from tremorlake.plans import ingest, warehouse
from tremorlake.sources.feed import recorded_transport
from tremorlake.streaming.raw_stream import ATTEMPT_SCHEMA, start_raw_stream
from tremorlake.streaming.common import run_until_caught_up, stream_files

JAN = 1_420_070_400_000  # 2015-01-01 UTC


def _rows(spark, n, day_offset=0):
    return staged_rows(spark, [
        {"id": f"e{i}", "properties_time": JAN + (day_offset + i % 5) * 86_400_000 + i,
         "properties_place": f"{i} km N of Town, Region {i % 3}"} for i in range(n)
    ])


def _table(spark, path):
    return sorted(tuple(r) for r in warehouse.read_warehouse(spark, path).collect())


def test_append_twice_doubles_replace_twice_is_once(spark, scratch):
    rows = _rows(spark, 20)
    a = scratch + "/append"
    warehouse.load_rows(rows, a)
    warehouse.load_rows(rows, a)
    assert warehouse.read_warehouse(spark, a).count() == 40
    r = scratch + "/replace"
    warehouse.load_rows(rows, r, mode=warehouse.REPLACE)
    once = _table(spark, r)
    warehouse.load_rows(rows, r, mode=warehouse.REPLACE)
    assert _table(spark, r) == once and len(once) == 20


def test_replace_leaves_other_days(spark, scratch):
    path = scratch + "/wh"
    warehouse.load_rows(_rows(spark, 20), path)
    newer = _rows(spark, 3, day_offset=0).withColumn("properties_mag", F.lit(9.0))
    warehouse.load_rows(newer, path, mode=warehouse.REPLACE)
    out = warehouse.read_warehouse(spark, path)
    days_new = {r.event_date for r in out.where("mag = 9.0").collect()}
    assert all(r.mag == 9.0 for r in out.collect() if r.event_date in days_new)
    assert out.where("mag <> 9.0").count() == sum(1 for i in range(20) if i % 5 >= 3)


def test_report_counts_dropped_rows(spark, scratch):
    rows = staged_rows(spark, [{"id": "a"}, {"id": "b", "properties_time": None},
                               {"id": "c", "properties_time": JAN - 1}, {"id": "d", "properties_time": JAN + 40 * 86_400_000}])
    report = warehouse.load_rows(rows, scratch + "/wh")
    assert (report.loaded, report.null_time, report.before_window, report.at_or_after_end) == (1, 1, 1, 1)
    report.save(spark, scratch + "/report")
    assert spark.read.parquet(scratch + "/report").select("loaded", "null_time").collect()[0] == (1, 1)


def test_layout_partitions_and_region_order(spark, scratch):
    path = scratch + "/wh"
    warehouse.load_rows(_rows(spark, 30), path)
    day_dirs = glob.glob(path + "/year=*/event_date=*")
    assert len(day_dirs) == 5
    for d in day_dirs:
        for f in glob.glob(d + "/*.parquet"):
            regions = pq.read_table(f, columns=["region"]).column("region").to_pylist()
            assert regions == sorted(regions)


def test_dedup_twice_is_once(spark, scratch):
    path = scratch + "/wh"
    rows = _rows(spark, 10)
    warehouse.load_rows(rows, path)
    warehouse.load_rows(rows.limit(3), path)
    assert warehouse.dedup_warehouse(spark, path) > 0
    once = _table(spark, path)
    assert len(once) == 10
    assert warehouse.dedup_warehouse(spark, path) == 0
    assert _table(spark, path) == once


def test_upsert_keeps_newest_revision(spark, scratch):
    path = scratch + "/wh"
    warehouse.load_rows(_rows(spark, 6), path)
    newer = staged_rows(spark, [{"id": "e1", "properties_time": JAN + 86_400_000 + 1,
                                 "properties_updated": DEFAULTS["properties_updated"] + 10**9, "properties_mag": 4.4},
                                {"id": "new", "properties_time": JAN + 5}])
    warehouse.upsert_latest(spark, path, newer)
    out = warehouse.read_warehouse(spark, path)
    assert out.count() == 7 and out.select("id").distinct().count() == 7
    assert out.where("id = 'e1'").first().mag == 4.4


def test_upsert_clears_a_day_whose_event_moved(spark, scratch):
    path = scratch + "/wh"
    warehouse.load_rows(staged_rows(spark, [{"id": "a", "properties_time": JAN + 5}, {"id": "b", "properties_time": JAN + 86_400_000}]), path)
    moved = staged_rows(spark, [{"id": "a", "properties_time": JAN + 86_400_000 + 7,
                                 "properties_updated": DEFAULTS["properties_updated"] + 10**9}])
    report = warehouse.upsert_latest(spark, path, moved)
    assert report.days_emptied == 1
    out = sorted((r.id, r.event_date) for r in warehouse.read_warehouse(spark, path).collect())
    assert out == [("a", datetime.date(2015, 1, 2)), ("b", datetime.date(2015, 1, 2))]


def _attempts(spark, rows):
    # Made-up fetch attempts of one feed: (fetch_id, window_start, window_end, fetched_at day, status, body).
    return spark.createDataFrame(
        [(fid, 1, ws, we, "u", datetime.datetime(2024, 1, day), st, "application/json", body)
         for fid, ws, we, day, st, body in rows],
        ATTEMPT_SCHEMA,
    )


W1 = (datetime.date(2022, 1, 1), datetime.date(2022, 1, 8))
W2 = (datetime.date(2022, 1, 8), datetime.date(2022, 1, 15))
T1 = 1_641_000_000_000 + 86_400_000  # 2022-01-02
T2 = T1 + 7 * 86_400_000


def test_ingest_reports_bad_windows_and_replaces_on_rerun(spark, scratch):
    attempts = _attempts(spark, [
        (1, *W1, 1, 200, document([feature("a", [1.0, 2.0, 3.0], time=T1), feature("b", [1.0, 2.0, 3.0], time=T1)])),
        (2, *W2, 1, 503, "busy"),
    ])
    windows = attempts.select("feed_id", "window_start", "window_end").distinct().withColumn("base_url", F.lit("https://example.invalid/q"))
    res = ingest.ingest_windows(spark, windows, lambda r: recorded_transport(r, attempts),
                                scratch + "/raw", scratch + "/staged", scratch + "/fail")
    assert [(r.http_status, r.reason) for r in res.failures.collect()] == [(503, "http_error")]
    assert ingest.read_staged_zone(spark, res.staged_path).count() == 2
    files = glob.glob(res.staged_path + "/feed_id=1/*/*/*.parquet")
    assert files and all(pq.ParquetFile(f).metadata.row_group(0).column(0).compression == "GZIP" for f in files)
    raw_files = glob.glob(res.raw_path + "/feed_id=1/*/*/*")
    assert len([f for f in raw_files if not os.path.basename(f).startswith(".")]) >= 2
    ingest.ingest_windows(spark, windows, lambda r: recorded_transport(r, attempts),
                          scratch + "/raw", scratch + "/staged", scratch + "/fail")
    assert ingest.read_staged_zone(spark, res.staged_path).count() == 2


def _drop(spark, folder, name, df):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_raw_stream_restart_and_replacement(spark, scratch):
    src = scratch + "/incoming"
    root = scratch + "/load"
    first = _attempts(spark, [
        (1, *W1, 1, 200, document([feature("a", [1.0, 2.0, 3.0], time=T1)])),
        (2, *W2, 1, 200, document([feature("b", [1.0, 2.0, 3.0], time=T2)])),
    ])
    _drop(spark, src, "batch1", first)

    def run():
        q, loader = start_raw_stream(stream_files(spark, src, ATTEMPT_SCHEMA, "*.parquet", recursive=True), root)
        run_until_caught_up(q)
        return sorted(r.id for r in warehouse.read_warehouse(spark, loader.warehouse).collect())

    assert run() == ["a", "b"]
    assert run() == ["a", "b"]
    refetch = _attempts(spark, [
        (3, *W1, 2, 200, document([feature("a2", [1.0, 2.0, 3.0], time=T1), feature("a3", [1.0, 2.0, 3.0], time=T1)])),
    ])
    _drop(spark, src, "batch2", refetch)
    assert run() == ["a2", "a3", "b"]
    broken = _attempts(spark, [(4, *W2, 3, 200, '{"type": "FeatureCollection", "features": [')])
    _drop(spark, src, "batch3", broken)
    assert run() == ["a2", "a3"]
    q, loader = start_raw_stream(stream_files(spark, src, ATTEMPT_SCHEMA, "*.parquet", recursive=True), root)
    run_until_caught_up(q)
    assert [(r.fetch_id, r.reason) for r in loader.failures(spark).collect()] == [(4, "corrupt")]


def test_stream_load_equals_batch_backfill(spark, sf001):
    from tremorlake.streaming.raw_stream import raw_stream_load

    batch = sorted(tuple(r) for r in ingest.feed_backfill(spark, sf001).collect())
    stream = sorted(tuple(r) for r in raw_stream_load(spark, sf001).collect())
    assert batch == stream and batch


def test_http_transport_fetches_inside_tasks(spark, scratch):
    from tremorlake.sources.feed import http_transport

    folder = os.path.join(scratch, "endpoint")
    os.makedirs(folder)
    # Made-up endpoint: one document file per window, read through file:// URLs.
    docs = {W1: document([feature("a", [1.0, 2.0, 3.0], time=T1)]), W2: document([feature("b", [1.0, 2.0, 3.0], time=T2)])}
    for (ws, we), body in docs.items():
        with open(os.path.join(folder, f"{ws}.json"), "w") as f:
            f.write(body)
    windows = spark.createDataFrame(
        [(1, ws, we, f"file://{folder}/{ws}.json#") for ws, we in docs] + [(1, datetime.date(2022, 1, 15), datetime.date(2022, 1, 22), f"file://{folder}/missing#")],
        "feed_id long, window_start date, window_end date, base_url string",
    )
    res = ingest.ingest_windows(spark, windows, lambda r: http_transport(r, parallelism=2),
                                scratch + "/raw", scratch + "/staged", scratch + "/fail")
    assert sorted(r.id for r in ingest.read_staged_zone(spark, res.staged_path).collect()) == ["a", "b"]
    assert [r.reason for r in res.failures.collect()] == ["no_response"]
