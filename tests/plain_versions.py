"""Plain-Python, one-machine versions of the iterative jobs, for checking
the Spark jobs on small inputs."""

from __future__ import annotations

import math


def haversine(lat1, lon1, lat2, lon2, r=6371.0):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2) - math.radians(lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, max(0.0, a))))


def gardner_knopoff(events):
    """``events``: list of (id, mag, time_ms, lat, lon).  Returns {id: mainshock_id}."""
    order = sorted(events, key=lambda e: (-e[1], e[2], e[0]))
    assigned = {}
    for e in order:
        eid, m, t, lat, lon = e
        if eid in assigned:
            continue
        assigned[eid] = eid
        dist = 10 ** (0.1238 * m + 0.983)
        days = 10 ** (0.032 * m + 2.7389) if m >= 6.5 else 10 ** (0.5409 * m - 0.547)
        for x in events:
            if x[0] in assigned:
                continue
            dt = x[2] - t
            if 0 <= dt <= days * 86_400_000 and haversine(lat, lon, x[3], x[4]) <= dist:
                assigned[x[0]] = eid
    return assigned


def id_groups(rows):
    """``rows``: list of (id, ids text).  Returns {id: (group_id, size)}."""
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    row_ids = set()
    for rid, ids in rows:
        row_ids.add(rid)
        find(rid)
        for piece in (ids or "").split(",") if ids is not None else []:
            if piece:
                union(rid, piece)
    members = {}
    for rid in row_ids:
        members.setdefault(find(rid), []).append(rid)
    out = {}
    for group in members.values():
        gid = min(group)
        for rid in group:
            out[rid] = (gid, len(group))
    return out
