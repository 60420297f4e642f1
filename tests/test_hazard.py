"""Aftershock decay and smoothed rates against plain numpy versions."""

import math

import numpy as np
import pytest

from tests.plain_versions import haversine
from tremorlake.plans import hazard


def _likelihood(t, k, c, p, days=30.0):
    q = 1 - p
    integral = math.log((days + c) / c) if abs(q) < 1e-12 else ((days + c) ** q - c**q) / q
    return len(t) * math.log(k) - p * np.log(t + c).sum() - k * integral, integral


def _best_on_a_grid(t):
    best = -math.inf
    for c in np.geomspace(0.001, 1, 400):
        logs = np.log(t + c).sum()
        for p in np.linspace(0.5, 2, 301):
            q = 1 - p
            integral = math.log((30 + c) / c) if abs(q) < 1e-12 else ((30 + c) ** q - c**q) / q
            best = max(best, len(t) * math.log(len(t) / integral) - p * logs - len(t))
    return best


def test_decay_is_as_likely_as_a_fine_search_finds(spark):
    rng = np.random.default_rng(2)
    # Made-up sequences: typical decay, all at once, steady, at the end only, two bursts, and one that is too short.
    made = {
        "omori": np.clip(0.05 * ((1 - rng.random(600)) ** (-1 / 0.3) - 1), 1e-6, None),
        "burst": rng.uniform(1e-8, 1e-5, 12), "steady": rng.uniform(0, 30, 40), "late": rng.uniform(29, 30, 15),
        "two": np.r_[rng.uniform(1e-4, 2e-3, 30), rng.uniform(3, 30, 30)], "few": rng.uniform(0, 30, 9),
    }
    made = {name: t[(t > 0) & (t <= 30)] for name, t in made.items()}
    rows = [(name, float(t)) for name, times in made.items() for t in times]
    found = {r.id: r for r in hazard.fit_decay(spark.createDataFrame(rows, "id string, t double"), 30.0).collect()}
    assert set(found) == set(made) - {"few"}
    for name, r in found.items():
        assert r.aftershocks == len(made[name]) and 0.001 <= r.c <= 1.0000001 and 0.5 <= r.p <= 2 and r.k > 0
        assert r.log_likelihood == pytest.approx(_likelihood(made[name], r.k, r.c, r.p)[0], abs=1e-3)
        assert r.log_likelihood >= _best_on_a_grid(made[name]) - 0.005
    assert hazard.fit_decay(spark.createDataFrame([], "id string, t double"), 30.0).count() == 0


def test_smoothed_rates_match_all_cells_of_the_globe(spark):
    # Made-up events: both sides of the date line, both poles, edges of the ranges, and positions that don't count.
    places = [(10.1, 179.9), (10.1, -179.9), (10.1, 180.0), (90.0, 12.0), (89.9, -170.0), (-90.0, 0.0), (-88.2, 77.7), (45.0, 0.0), (45.0, 0.0), (46.4, 1.6), (91.0, 0.0), (None, 3.0), (0.0, -181.0)]
    found = {(r.lat_cell, r.lon_cell): r for r in hazard.smoothed_rates(spark.createDataFrame(places, "latitude double, longitude double"), 2.0).collect()}
    cells = {}
    for lat, lon in places[:10]:
        cell = min(math.floor(2 * lat), 179), math.floor(2 * (-180.0 if lon == 180 else lon))
        cells[cell] = cells.get(cell, 0) + 1

    def weights(lat_cell, lon_cell):
        for lat in range(max(lat_cell - 4, -180), min(lat_cell + 5, 180)):
            for lon in range(-360, 360):
                km = haversine((lat_cell + 0.5) / 2, (lon_cell + 0.5) / 2, (lat + 0.5) / 2, (lon + 0.5) / 2)
                if km <= 150:
                    yield (lat, lon), math.exp(-((km / 50) ** 2))

    reached = {cell for source in cells for cell, _ in weights(*source)}
    assert set(found) == reached
    totals = {}
    for cell in sorted(reached)[:: max(1, len(reached) // 60)] + list(cells):
        near = dict(weights(*cell))
        want = sum(near.get(c, 0) * n for c, n in cells.items()) / sum(near.values()) / 2.0
        totals[cell] = want
        assert found[cell].annual_rate == pytest.approx(want, rel=1e-9) and found[cell].events == cells.get(cell, 0)
