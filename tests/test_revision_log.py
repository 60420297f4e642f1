"""Flip-flopping revisions against a plain Python version."""

import math
from collections import defaultdict

from tremorlake.plans.quality import revision_flip_flops
from tremorlake.sources.tables import read_table


def _plain(rows):
    events = defaultdict(dict)
    for r in rows:
        if r.updated is not None:
            old = events[r.id].get(r.updated)
            if old is None or (r.received_at, r.revision_id) > (old.received_at, old.revision_id):
                events[r.id][r.updated] = r
    for event, revisions in events.items():
        ordered = [revisions[k] for k in sorted(revisions)]
        statuses = [r.status for r in ordered if r.status is not None]
        returns = sum(s != statuses[i - 1] and s in statuses[:i] for i, s in enumerate(statuses) if i)
        mags = [r.mag for r in ordered if r.mag is not None and not math.isnan(r.mag)]
        ups = [b > a for a, b in zip(mags, mags[1:], strict=False) if a != b]
        reversals = sum(a != b for a, b in zip(ups, ups[1:], strict=False))
        if returns or reversals:
            yield event, len(ordered), statuses.count("automatic"), returns, reversals, max(mags) - min(mags) if mags else None


def test_flip_flops_match_plain_python(spark, sf001):
    expected = sorted(_plain(read_table(spark, sf001, "event_revisions").collect()))
    assert expected and sorted(map(tuple, revision_flip_flops(spark, sf001).collect())) == expected
