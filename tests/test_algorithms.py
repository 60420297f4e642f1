"""Iterative and approximate jobs against plain-Python versions and
their stated error bounds."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.plain_versions import gardner_knopoff, haversine, id_groups
from tremorlake.functions.text import region_of
from tremorlake.functions.timefn import epoch_ms_to_ntz
from tremorlake.operators.components import connected_components
from tremorlake.plans import common, models, seismicity, sketches


def _events(spark, rows):
    return spark.createDataFrame(rows, "id string, mag double, time_ms long, latitude double, longitude double")


def test_decluster_matches_sequential_on_clustered_rows(spark):
    rnd = random.Random(3)
    rows = []
    # Made-up sequences: a few large events, each with nearby followers, plus scattered ones.
    for s in range(6):
        lat, lon, t = rnd.uniform(-60, 60), rnd.uniform(-179, 179), 1_500_000_000_000 + s * 40 * 86_400_000
        rows.append((f"m{s}", rnd.choice([5.5, 6.2, 6.8, 7.1]), t, lat, lon))
        for k in range(25):
            rows.append((f"m{s}a{k}", round(rnd.uniform(1.0, 5.0), 1), t + rnd.randint(-86_400_000, 200 * 86_400_000),
                         lat + rnd.uniform(-0.8, 0.8), lon + rnd.uniform(-0.8, 0.8)))
    rows += [(f"r{i}", round(rnd.uniform(0, 4), 1), 1_500_000_000_000 + rnd.randint(0, 10**10),
              rnd.uniform(-80, 80), rnd.uniform(-180, 180)) for i in range(60)]
    rows.append(("dup", 3.0, rows[1][2], rows[1][3], rows[1][4]))
    got = {r.id: r.mainshock_id for r in seismicity.decluster(_events(spark, rows)).collect()}
    assert got == gardner_knopoff(rows)


def test_decluster_on_small_tables(spark, sf0001):
    ev = common.current(spark, sf0001).where("mag is not null and latitude is not null and longitude is not null")
    got = {r.id: r.mainshock_id for r in seismicity.decluster(ev).collect()}
    want = gardner_knopoff([tuple(r) for r in ev.select("id", "mag", "time_ms", "latitude", "longitude").collect()])
    assert got == want


def test_id_groups_match_union_find(spark, data_root):
    # Made-up id lists: a chain through an id that is never a row, a self
    # reference, empty pieces and nulls.
    rows = [("a", ",a,b,"), ("b", ",b,zz,"), ("c", ",zz,"), ("d", None), ("e", ",,"), ("f", ",g,"), ("g", ",f,"), ("a", ",a,")]
    df = spark.createDataFrame(rows, "id string, properties_ids string")
    got = {r.id: (r.group_id, r.group_size) for r in seismicity.id_groups(df).collect()}
    assert got == id_groups(rows)
    odd = common.staged_all(spark, os.path.join(data_root, "odd")).select("id", "properties_ids")
    got = {r.id: (r.group_id, r.group_size) for r in seismicity.id_groups(odd).collect()}
    assert got == id_groups([tuple(r) for r in odd.collect()])


def test_components_of_a_long_chain(spark):
    n = 300
    edges = spark.createDataFrame([(f"{i:04d}", f"{i + 1:04d}") for i in range(n)], "src string, dst string")
    nodes = spark.createDataFrame([(f"{i:04d}",) for i in range(n + 1)] + [("x",)], "node string")
    comp = {r.node: r.component for r in connected_components(edges, nodes).collect()}
    assert set(comp.values()) == {"0000", "x"}


def test_duplicate_pairs_match_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    # Made-up near-duplicate reports from several networks.
    for i in range(120):
        t = 1_600_000_000_000 + rnd.randint(0, 3_600_000)
        lat, lon = rnd.uniform(-2, 2), rnd.choice([rnd.uniform(-2, 2), rnd.uniform(178, 180), rnd.uniform(-180, -178)])
        rows.append((f"i{i:03d}", rnd.choice(["aa", "bb", "cc", None]), f",i{(i + 1) % 120:03d},", t, lat, lon))
    df = spark.createDataFrame(rows, "id string, net string, ids string, time_ms long, latitude double, longitude double")
    got = {(r.id_a, r.id_b): (r.dt_ms, r.linked) for r in seismicity.duplicate_pairs(df).collect()}
    want = {}
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[1] != b[1] and abs(a[3] - b[3]) <= 16_000 and haversine(a[4], a[5], b[4], b[5]) <= 100:
                linked = b[0] in a[2].split(",") or a[0] in b[2].split(",")
                want[(a[0], b[0])] = (abs(a[3] - b[3]), linked)
    assert got == want


def test_approximations_within_bounds(spark, sf001):
    approx = {r.month: r.approx_ids for r in sketches.approx_distinct_events_monthly(spark, sf001).collect()}
    staged = common.staged(spark, sf001).where("properties_time is not null")
    exact = {r.m: r.n for r in staged.groupBy(
        F.trunc(F.to_date(epoch_ms_to_ntz("properties_time")), "month").alias("m")
    ).agg(F.countDistinct("id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)

    rows = common.staged(spark, sf001).select(region_of("properties_place").alias("region")).where("region is not null")
    exact = {r.region: r["count"] for r in rows.groupBy("region").count().collect()}
    n = sum(exact.values())
    est = {r.region: r.est_rows for r in sketches.approx_region_heavy_hitters(spark, sf001).collect()}
    assert all(r in est for r, c in exact.items() if c >= 0.02 * n)
    assert all(exact[r] >= 0.005 * n and abs(est[r] - exact[r]) <= 0.005 * n for r in est)

    ev = common.current(spark, sf001).where("region is not null and depth is not null")
    depths = {}
    for r in ev.select("region", "depth").collect():
        depths.setdefault(r.region, []).append(r.depth)
    for r in sketches.approx_depth_quantiles(spark, sf001).collect():
        d = sorted(depths[r.region])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(d))
            ranks = [i + 1 for i, x in enumerate(d) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(d)


def test_region_variants_share_keys(spark):
    # Made-up region spellings.
    ev = spark.createDataFrame([("Kestrel  Basin",), ("kestrel basin",), ("ＫＥＳＴＲＥＬ Basin",), ("Alone",)], "region string")
    out = {r.region: r.norm_key for r in sketches.name_variants(ev).collect()}
    assert set(out) == {"Kestrel  Basin", "kestrel basin", "ＫＥＳＴＲＥＬ Basin"}
    assert set(out.values()) == {"kestrel basin"}


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_blast_model_separates_held_out_year(spark, data_root, sf):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    base = os.path.join(data_root, sf)
    scores = models.blast_discrimination_model(spark, base)
    labels = models.labelled_events(common.current(spark, base)).where(F.year("time") == 2021).select("id", "label")
    assert scores.count() == labels.count() == scores.select("id").distinct().count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_blast", labelCol="label").evaluate(scores.join(labels, "id"))
    assert auc >= 0.95
