"""What the loader keeps and replaces: mistyped values, very large bodies,
windows fetched again, tables stored as folders, and true axes.

Every response and row here is made up for the tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import document, feature, staged_rows
from tremorlake.operators.flatten import stage_documents
from tremorlake.plans import ingest, lake, warehouse
from tremorlake.sources.feed import attempt_reason, parse_documents, recorded_transport
from tremorlake.streaming.common import run_until_caught_up, stream_table
from tremorlake.streaming.raw_stream import ATTEMPT_SCHEMA, start_raw_stream

JAN = datetime.date(2022, 1, 1)
FEB = datetime.date(2022, 2, 1)
GOOD = document([feature("a", [-117.5, 35.75, 8.0]), feature("b", [1.0, 2.0])])


def _attempts(spark, *responses):
    rows = [
        (n, 1, JAN, FEB, "https://example.invalid/q", datetime.datetime(2022, 3, n + 1), status, "application/json", body)
        for n, (status, body) in enumerate(responses)
    ]
    return spark.createDataFrame(rows, ATTEMPT_SCHEMA)


def _ingest(spark, attempts, root):
    windows = spark.createDataFrame([(1, JAN, FEB, "https://example.invalid/q")] * 2, "feed_id long, window_start date, window_end date, base_url string")
    result = ingest.ingest_windows(spark, windows, lambda r: recorded_transport(r, attempts), root + "/raw", root + "/staged", root + "/failures")
    ingest.load_windows(spark, result.staged_path, root + "/warehouse", windows)
    return ingest.read_staged_zone(spark, root + "/staged"), warehouse.read_warehouse(spark, root + "/warehouse")


def test_one_mistyped_value_costs_that_value_only(spark):
    odd = [
        feature("a", [1, "2.5", 3], felt=3.0, tz="-480", nst=4.5, mag="strong"), feature("b", [1.0, 2.0, 3.0], felt="7", mag=2),
    ]
    bodies = [document(odd, count="2"), GOOD + " stray", GOOD[:-20], '{"type": "FeatureCollection", "features": 1}', "[]", None, GOOD + "\n"]
    docs = parse_documents(spark.createDataFrame(list(enumerate(bodies)), "n int, body string")).withColumn("reason", attempt_reason(F.lit(200)))
    reasons = {r.n: r.reason for r in docs.select("n", "reason").collect()}
    assert reasons == {0: None, 1: "corrupt", 2: "corrupt", 3: "corrupt", 4: "corrupt", 5: "corrupt", 6: None}
    a, b = stage_documents(docs.where("n = 0")).orderBy("id").collect()
    assert (a.properties_felt, a.properties_tz, a.properties_nst, a.properties_mag, a.metadata_count) == (3, -480, None, None, 2)
    assert (a.geometry_coordinates_longitude, b.properties_felt, b.properties_mag) == (2.5, 7, 2.0)


def test_a_very_large_body_comes_back_unchanged(spark, scratch):
    body = GOOD[:-1] + ', "note": "' + "x" * 21_000_000 + '"}'
    ingest.land_raw(_attempts(spark, (200, body)), scratch + "/raw")
    assert ingest.read_raw(spark, scratch + "/raw").select("http_status", F.length("body"), F.sha2("body", 256)).first() == (
        200, len(body), spark.range(1).select(F.sha2(F.lit(body), 256)).first()[0],
    )


@pytest.mark.parametrize("newer", [(503, "busy"), (200, document([])), (None, None)])
def test_a_newer_response_replaces_the_window(spark, scratch, newer):
    staged, loaded = _ingest(spark, _attempts(spark, (200, GOOD)), scratch)
    assert (staged.count(), loaded.count()) == (2, 2)
    staged, loaded = _ingest(spark, _attempts(spark, (200, GOOD), newer), scratch)
    assert (staged.count(), loaded.count()) == (0, 0)


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_a_file_or_a_folder(spark, scratch, files):
    attempts = _attempts(spark, (200, GOOD), (200, GOOD), (200, GOOD))
    attempts.repartition(files).write.parquet(f"{scratch}/feed_bodies.parquet")
    query, loader = start_raw_stream(stream_table(spark, scratch, "feed_bodies", ATTEMPT_SCHEMA), scratch + "/out")
    run_until_caught_up(query)
    assert warehouse.read_warehouse(spark, loader.warehouse).count() == 2


def test_monthly_batches_have_true_axes(spark):
    staged = staged_rows(spark, [{"id": "a"}])
    rows = lake.union_batches([lake.monthly_batch(staged), staged]).collect()
    assert [(r.geometry_coordinates_longitude, r.geometry_coordinates_latitude) for r in rows] == [(-117.5, 35.75)] * 2
