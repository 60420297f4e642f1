"""What was known at a moment, against plain Python."""

import datetime
import json
import math
import random

from tremorlake.operators.known_at import newest_known
from tremorlake.sources.tables import read_table


def test_newest_known_version_over_months_with_late_and_tied_rows(spark):
    # Made-up questions and versions; one key has most of the rows.
    rng = random.Random(3)
    day = lambda: rng.choice([None, *[datetime.datetime(2021, 1, 1) + datetime.timedelta(days=rng.randrange(150))] * 9])
    asked = [(n, rng.choice(["hot"] * 5 + ["a", "b", "never", None]), day()) for n in range(200)]
    versions = [(rng.choice(["hot"] * 5 + ["a", "b", None]), rng.randrange(60), day(), rng.choice("xyz")) for _ in range(120)]
    found = newest_known(spark.createDataFrame(asked, "n int, k string, at timestamp_ntz"),
                         spark.createDataFrame(versions, "k string, v int, got timestamp_ntz, x string"), "k", "at", "got", ["v", "got"])
    want = {}
    for n, k, at in asked:
        known = [(v, got, x) for key, v, got, x in versions if k is not None and key == k and got and at and got <= at]
        want[n] = max(known, default=None)
    assert {r.n: r.known and tuple(r.known) for r in found.collect()} == want
    assert found.count() == len(asked)
