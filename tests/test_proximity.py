"""The space-time join against brute force, and what it shuffles and broadcasts."""

import random

from tests.plain_versions import haversine
from tremorlake.operators.proximity import Band, probe_keys, space_time_pairs
from tremorlake.plans import hazard, seismicity

SCHEMA = "id long, band int, radius double, lo long, hi long, time_ms long, latitude double, longitude double"


def _join(df, bands):
    return space_time_pairs(df, df.select("id", "time_ms", "latitude", "longitude"), bands, band="band", radius="radius", lo="lo", hi="hi")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_pairs_match_brute_force_at_poles_and_date_line(spark):
    rnd = random.Random(11)
    # Made-up points; some latitudes and longitudes lie beyond the usual ranges.
    places = [lambda: (rnd.uniform(87, 93), rnd.uniform(-180, 180)), lambda: (rnd.uniform(-90, -88), rnd.uniform(-180, 180)),
              lambda: (rnd.uniform(-3, 3), rnd.uniform(177, 183)), lambda: (rnd.uniform(60, 63), rnd.choice([-180.0, 180.0, 179.5, 540.0])),
              lambda: rnd.choice([(90.0, 0.0), (-90.0, 77.0), (0.0, 180.0), (0.0, -180.0)])]
    sizes = {0: (100.0, -50, 50), 1: (400.0, 0, 900), 2: (30.0, -900, -1), 3: (12_000.0, 0, 100)}
    rows = []
    for i in range(300):
        band = rnd.randrange(4)
        reach, lo, hi = sizes[band]
        rows.append((i, band, reach * rnd.uniform(0.2, 1), lo, hi, rnd.randint(-2000, 2000), *rnd.choice(places)()))
    want = {(a[0], b[0]) for a in rows for b in rows
            if a[3] <= b[5] - a[5] <= a[4] and haversine(a[6], a[7], b[6], b[7]) <= a[2]}
    for factor in (0.3, 1, 5):
        bands = [Band(b, r * factor, max(1, int((hi - lo) * factor))) for b, (r, lo, hi) in sizes.items()]
        got = [(r.l_id, r.r_id) for r in _join(spark.createDataFrame(rows, SCHEMA), bands).select("l_id", "r_id").collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_pairs_are_not_broadcast(spark, capsys):
    df = spark.createDataFrame([(1, 0, 50.0, 0, 10, 5, 1.0, 2.0)], SCHEMA)
    plan = _plan(_join(df, [Band(b, 100.0, 10) for b in range(10)]), capsys)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_declustering_is_not_broadcast(spark, capsys):
    df = spark.createDataFrame([("a", 5.0, 0, 1.0, 2.0), ("b", 3.0, 9, 1.0, 2.0)], "id string, mag double, time_ms long, latitude double, longitude double")
    assert "Broadcast" not in _plan(seismicity.decluster(df), capsys)


def test_mainshocks_of_the_rate_map_are_not_broadcast(spark, sf0001, capsys, monkeypatch):
    monkeypatch.setattr(hazard, "smoothed_rates", lambda events, years: events)
    assert "Broadcast" not in _plan(hazard.smoothed_seismicity_map(spark, sf0001), capsys)


def test_duplicate_search_emits_few_keys(spark, monkeypatch):
    asked = {}

    def join(left, right, bands, **names):
        asked["keys"] = probe_keys(left, bands, **names, t="time_ms", lat="latitude", lon="longitude").count()
        return space_time_pairs(left, right, bands, **names)

    monkeypatch.setattr(seismicity, "space_time_pairs", join)
    rnd = random.Random(2)
    rows = [(str(i), "aa", None, rnd.randrange(10**9), rnd.uniform(-70, 70), rnd.uniform(-180, 180)) for i in range(500)]
    df = spark.createDataFrame(rows, "id string, net string, ids string, time_ms long, latitude double, longitude double")
    seismicity.duplicate_pairs(df)
    assert 500 <= asked["keys"] <= 4 * 500
