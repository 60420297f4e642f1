"""Small hand-made inputs for the tests.  Every value here is invented."""

from __future__ import annotations

import datetime
import json

from tremorlake.schemas import STAGED_WITH_WINDOW

DEFAULTS = {
    "type": "Feature", "id": "xx0001", "properties_mag": 1.5, "properties_place": "5 km N of Alpha, Test Region",
    "properties_time": 1_420_070_400_000 + 3_600_000, "properties_updated": 1_420_070_400_000 + 7_200_000,
    "properties_tz": None, "properties_url": "https://example.invalid/e", "properties_detail": None,
    "properties_felt": None, "properties_cdi": None, "properties_mmi": None, "properties_alert": None,
    "properties_status": "reviewed", "properties_tsunami": 0, "properties_sig": 10, "properties_net": "xx",
    "properties_code": "0001", "properties_ids": ",xx0001,", "properties_sources": ",xx,",
    "properties_types": ",origin,", "properties_nst": None, "properties_dmin": None, "properties_rms": None,
    "properties_gap": None, "properties_magType": "ml", "properties_type": "earthquake", "properties_title": "M 1.5",
    "geometry_type": "Point", "geometry_coordinates_latitude": -117.5, "geometry_coordinates_longitude": 35.75,
    "geometry_coordinates_depth": 8.25, "metadata_generated": 1_500_000_000_000,
    "metadata_url": "https://example.invalid/query?format=geojson&starttime=2015-01-01&endtime=2015-02-01",
    "metadata_title": "t", "metadata_status": "200", "metadata_api": "1", "metadata_count": 1,
    "window_start": datetime.date(2015, 1, 1),
}


def staged_rows(spark, rows: list[dict]):
    """A staged DataFrame from partial rows; missing columns take defaults."""
    full = [tuple({**DEFAULTS, **r}[f.name] for f in STAGED_WITH_WINDOW.fields) for r in rows]
    return spark.createDataFrame(full, STAGED_WITH_WINDOW)


def feature(fid: str, coords, **props) -> dict:
    base = {"mag": 1.0, "place": "Test Region", "time": 1_641_000_000_000, "updated": 1_641_000_100_000}
    base.update(props)
    return {"type": "Feature", "id": fid, "properties": base, "geometry": {"type": "Point", "coordinates": coords}}


def document(features: list[dict], count: int | None = None, bbox=None, status=200) -> str:
    doc = {
        "type": "FeatureCollection",
        "metadata": {"generated": 1_700_000_000_000, "url": "https://example.invalid/q", "title": "t",
                     "status": status, "api": "1", "count": len(features) if count is None else count},
        "features": features,
    }
    if bbox is not None:
        doc["bbox"] = bbox
    return json.dumps(doc)
