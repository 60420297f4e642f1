"""Hand-written rows for the semantic traps of the loader."""

import datetime

import pytest

from tests.builders import document, feature, staged_rows
from tremorlake.functions.text import region_of
from tremorlake.functions.timefn import epoch_ms_to_ntz
from tremorlake.operators.flatten import cast_nullable_ints, stage_documents
from tremorlake.operators.transform import resolved_names, to_warehouse_rows
from tremorlake.plans.profile import document_extent
from tremorlake.sources.feed import attempt_reason, parse_documents
from tremorlake.sources.staged import conform

PLACES = [
    ("8 km N of Alpha, CA", "CA", " CA"),
    ("Mid Ridge", "Mid Ridge", "Mid Ridge"),
    ("a, b, Chile", "Chile", " Chile"),
    ("x,", "", ""),
    ("", "", ""),
    ("x,\tPeru\n", "Peru", "\tPeru\n"),
    ("y, Nepal　", "Nepal", " Nepal　"),
    (None, None, None),
]


def test_region_strips_like_python(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in PLACES], "place string")
    got = df.select(region_of("place").alias("r"), region_of("place", strip=False).alias("raw")).collect()
    assert [(r.r, r.raw) for r in got] == [(r, raw) for _, r, raw in PLACES]
    for p, r, _ in PLACES:
        if p is not None:
            assert p.split(",")[-1].strip() == r


def test_time_ignores_session_zone(spark):
    df = spark.createDataFrame([(1688169600123,), (None,)], "ms long")
    got = [r.t for r in df.select(epoch_ms_to_ntz("ms").alias("t")).collect()]
    assert got == [datetime.datetime(2023, 7, 1, 0, 0, 0, 123000), None]


def test_axes_default_and_compat(spark):
    rows = staged_rows(spark, [{}])
    d = to_warehouse_rows(rows).first()
    assert (d.geometry_coordinates_longitude, d.geometry_coordinates_latitude) == (-117.5, 35.75)
    c = to_warehouse_rows(rows, compat=True).first()
    assert float(c.geometry_coordinates_latitude) == -117.5
    assert float(c.geometry_coordinates_longitude) == 35.75
    assert isinstance(c.geometry_coordinates_depth, str)


def test_type_collision_later_column_wins(spark):
    assert resolved_names(["type", "id", "properties_type"])["type"] == "properties_type"
    rows = staged_rows(spark, [{"properties_type": "quarry blast"}])
    out = to_warehouse_rows(rows)
    assert out.columns.count("type") == 1
    assert out.first().type == "quarry blast"


def test_window_bounds_are_half_open(spark):
    start = 1_420_070_400_000
    end = 1_422_748_800_000
    times = [start - 1, start, end - 1, end, None]
    rows = staged_rows(spark, [{"id": f"e{i}", "properties_time": t} for i, t in enumerate(times)])
    kept = sorted(r.id for r in to_warehouse_rows(rows).collect())
    assert kept == ["e1", "e2"]
    checks = {r.id: r.window_check for r in to_warehouse_rows(rows, keep_check=True).collect()}
    assert checks == {"e0": "before_window", "e1": "kept", "e2": "kept", "e3": "at_or_after_end", "e4": "null_time"}


def test_year_from_event_or_window_start(spark):
    t = 1_672_531_200_000  # 2023-01-01 00:00 UTC
    rows = staged_rows(spark, [{"properties_time": t, "window_start": datetime.date(2022, 12, 1),
                                "metadata_url": "https://example.invalid/q?starttime=2022-12-01&endtime=2023-02-01"}])
    assert to_warehouse_rows(rows).first().year == 2023
    assert to_warehouse_rows(rows, compat=True).first().year == 2022


def test_nullable_int_cast(spark):
    df = spark.createDataFrame([(3.0,), (float("nan"),), (None,)], "felt double")
    assert [r.felt for r in cast_nullable_ints(df, ["felt"]).collect()] == [3, None, None]
    bad = spark.createDataFrame([(3.5,)], "felt double")
    with pytest.raises(Exception, match="properties_felt|felt"):
        cast_nullable_ints(bad, ["felt"]).collect()


def test_drifted_staged_file_conforms(spark):
    legacy = spark.createDataFrame(
        [(None, 3.0, 200, None), (None, float("nan"), 200, 4.0)],
        "properties_tz int, properties_felt double, metadata_status bigint, properties_nst double",
    )
    out = conform(legacy)
    assert dict(out.dtypes)["properties_tz"] == "bigint"
    assert dict(out.dtypes)["properties_alert"] == "string"
    rows = out.select("properties_felt", "properties_nst", "metadata_status").collect()
    assert [tuple(r) for r in rows] == [(3, None, "200"), (None, 4, "200")]


def _docs(spark, bodies):
    # Made-up feed responses for the test.
    df = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "fetch_id long, http_status int, body string")
    return parse_documents(df)


def test_flatten_short_arrays_sparse_and_repeats(spark):
    f1 = feature("a", [-117.5, 35.75, 8.25])
    f2 = feature("b", [1.0, 2.0])
    f3 = {"type": "Feature", "id": "c", "properties": {}, "geometry": {"type": "Point", "coordinates": [0.0, 0.0, 1.0]}}
    docs = _docs(spark, [document([f1, f1, f2, f3], status="200")])
    rows = stage_documents(docs).collect()
    assert [r.id for r in rows] == ["a", "a", "b", "c"]
    assert rows[0].geometry_coordinates_latitude == -117.5
    b = rows[2]
    assert b.geometry_coordinates_depth is None and b.geometry_coordinates_longitude == 2.0
    c = rows[3]
    assert all(c[f"properties_{n}"] is None for n in ["mag", "place", "time", "updated", "felt", "nst", "type"])
    assert rows[0].metadata_status == "200"


def test_bad_and_empty_documents(spark):
    # Made-up response bodies: valid, empty, truncated, not JSON, wrong shape.
    bodies = [document([feature("a", [1.0, 2.0, 3.0])]), document([]), document([feature("a", [1, 2, 3])])[:-20],
              "<html>busy</html>", '{"type":"FeatureCollection","features":{"a":1}}']
    docs = _docs(spark, bodies).withColumn("reason", attempt_reason())
    assert [r.reason for r in docs.orderBy("fetch_id").collect()] == [None, None, "corrupt", "corrupt", "corrupt"]
    assert stage_documents(docs.where("fetch_id = 1")).count() == 0
    status = parse_documents(spark.createDataFrame([(None, None), (503, "busy")], "http_status int, body string"))
    assert [r.r for r in status.select(attempt_reason("http_status").alias("r")).collect()] == ["no_response", "http_error"]


def test_feed_extent_flags(spark):
    fs = [feature("a", [-10.0, 5.0, 1.0]), feature("b", [20.0, -5.0, 30.0]), feature("c", [99.0, 99.0])]
    bodies = [
        document(fs, bbox=[-10.0, -5.0, 1.0, 20.0, 5.0, 30.0]),
        document(fs[:2], count=3, bbox=[-10.0, -5.0, 1.0, 20.0, 5.0, 31.0]),
        document([]),
        document([], bbox=[0.0, 0.0, 0.0, 1.0, 1.0, 1.0]),
    ]
    out = {r.fetch_id: r for r in document_extent(_docs(spark, bodies)).collect()}
    assert (out[0].feature_count, out[0].count_matches, out[0].bbox_matches) == (3, True, True)
    assert out[0].max_longitude == 20.0 and out[0].min_latitude == -5.0
    assert (out[1].count_matches, out[1].bbox_matches) == (False, False)
    assert (out[2].feature_count, out[2].min_longitude, out[2].bbox_matches) == (0, None, True)
    assert out[3].bbox_matches is False
