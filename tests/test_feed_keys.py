"""The inventory of feed keys against plain Python, and unknown keys in the staged zone."""

import datetime
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import document, feature
from tremorlake.plans import ingest, profile
from tremorlake.schemas import METADATA_FIELDS, PROPERTY_FIELDS
from tremorlake.sources.feed import recorded_transport

KNOWN = {
    "type", "metadata", "features", "bbox", *(f"metadata.{n}" for n, _ in METADATA_FIELDS),
    "features.type", "features.id", "features.properties", "features.geometry", *(f"features.properties.{n}" for n, _ in PROPERTY_FIELDS),
    "features.geometry.type", "features.geometry.coordinates",
}
NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}


def _plain_inventory(bodies):
    seen, documents = Counter(), Counter()

    def enter(value, path):
        for key, inner in value.items():
            here = f"{path}{key}"
            yield here, NAMES[type(inner)]
            for x in inner if here == "features" and isinstance(inner, list) else [inner]:
                if isinstance(x, dict):
                    yield from enter(x, f"{here}.")

    for body in bodies:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if isinstance(doc, dict) and doc.get("type") == "FeatureCollection" and isinstance(doc.get("features"), list):
            found = Counter(enter(doc, ""))
            seen.update(found)
            documents.update(found.keys())
    return {(path, kind, n, documents[path, kind], path in KNOWN) for (path, kind), n in seen.items()}


# Made-up documents: new keys at every level, other types, a repeated key, keys that differ in case, text after the end.
NEW = json.loads(document([feature("a", [1.0, 2.0, 3.0], depthError=0.5, MAG="x"), feature("b", [1.0, 2.0], nested={"deep": {"er": [1]}, "n": None})]))
NEW |= {"source": True}
NEW["metadata"]["limit"] = 20
NEW["features"][0]["geometry"]["crs"] = "é"
NEW["features"][1]["links"] = [{"not": "entered"}]
BODIES = [json.dumps(NEW), json.dumps(NEW)[:-1] + ', "bbox": 1, "bbox": [2]}', json.dumps(NEW) + "}", document([]), '{"type": "FeatureCollection", "features": {}}', "[]", "busy"]


def _attempts(spark, bodies):
    day = datetime.date(2022, 1, 1)
    at = datetime.datetime(2022, 3, 1)
    rows = [(n, 1, day + datetime.timedelta(n), day + datetime.timedelta(n + 1), "u", at, 200, "application/json", b) for n, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "fetch_id long, feed_id long, window_start date, window_end date, request_url string, fetched_at timestamp_ntz, http_status int, content_type string, body string")


def test_inventory_of_changed_documents(spark, scratch):
    _attempts(spark, BODIES).write.parquet(f"{scratch}/feed_bodies.parquet")
    found = {tuple(r) for r in profile.feed_key_inventory(spark, scratch).collect()}
    assert found == _plain_inventory(BODIES)
    assert ("features.properties.nested.deep.er", "array", 2, 2, False) in found and ("bbox", "array", 1, 1, True) in found


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_inventory_of_the_tables(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    bodies = [r.body for r in spark.read.parquet(f"{base}/feed_bodies.parquet").where("http_status = 200 AND body IS NOT NULL").collect()]
    assert {tuple(r) for r in profile.feed_key_inventory(spark, base).collect()} == _plain_inventory(bodies)


def test_unknown_keys_reach_the_staged_zone(spark, scratch):
    attempts = _attempts(spark, BODIES[:4])
    windows = attempts.select("feed_id", "window_start", "window_end", F.lit("https://example.invalid/q").alias("base_url"))
    ingest.ingest_windows(spark, windows, lambda requests: recorded_transport(requests, attempts), *(f"{scratch}/{z}" for z in ("raw", "staged", "failures")))
    rows = ingest.read_staged_zone(spark, f"{scratch}/staged").orderBy("window_start", "id").collect()
    kept = [{k.key_path: json.loads(k.value) for k in r.undeclared} for r in rows]
    first = {"properties.depthError": 0.5, "properties.MAG": "x", "geometry.crs": "é", "metadata.limit": 20}
    second = {"properties.nested": {"deep": {"er": [1]}, "n": None}, "links": [{"not": "entered"}], "metadata.limit": 20}
    assert [r.id for r in rows] == ["a", "b", "a", "b"] and kept == [first, second] * 2
