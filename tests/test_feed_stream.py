"""Fetching due windows against a plain loop, and over a stop in the middle."""

import os

import pytest

from tests.test_feed_keys import _plain_inventory
from tremorlake.plans import common
from tremorlake.streaming import feed_stream
from tremorlake.streaming.common import stream_files


def _good(row):
    return row.http_status == 200 and row.body is not None and bool(_plain_inventory([row.body]))


def _plain_requests(spark, base):
    attempts = {}
    for r in sorted(common.table(spark, base, "feed_bodies").collect(), key=lambda r: (r.fetched_at, r.fetch_id)):
        attempts.setdefault((r.feed_id, r.window_start, r.window_end), []).append(r)
    out = set()
    for w in feed_stream.due_windows(spark, base).collect():
        answers, key = attempts.get(w[:3], []), w[:3]
        n = next((n for n, r in enumerate(answers[: w.retries + 1], 1) if _good(r)), None)
        out.add((*key, n or w.retries + 1, answers[n - 1].fetch_id if n else None))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_requests_match_a_plain_loop(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    found = feed_stream.stream_feed_fetch(spark, base).collect()
    want = _plain_requests(spark, base)
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert any(r.requests > 1 and r.fetch_id for r in found) or folder == "odd"


def test_restart_asks_for_nothing_twice(spark, sf0001, scratch):
    feed_stream.due_windows(spark, sf0001).repartition(3).write.parquet(f"{scratch}/due")
    recorded = feed_stream.recorded_in_turn(common.table(spark, sf0001, "feed_bodies"))
    asked = []

    def transport(requests):
        asked.append([tuple(r) for r in requests.select("feed_id", "window_start", "window_end", "request").collect()])
        if len(asked) == 3:
            raise RuntimeError("stopped for the test")
        return recorded(requests)

    def run():
        due = stream_files(spark, f"{scratch}/due", feed_stream.DUE_SCHEMA, max_files_per_trigger=1)
        feed_stream.feed_fetch_query(due, transport, scratch).awaitTermination()

    with pytest.raises(Exception, match="stopped for the test"):
        run()
    run()
    run()
    found = feed_stream.read_log(spark, scratch).select("feed_id", "window_start", "window_end", "requests", "fetch_id").collect()
    assert {tuple(r) for r in found} == _plain_requests(spark, sf0001)
    # Only what was under way at the stop is asked for again.
    asked = [r for k, part in enumerate(asked, 1) if k != 3 for r in part]
    assert len(asked) == len(set(asked)) == sum(r.requests for r in found)
