"""Hard negatives, centroid clustering and best-fit packing against plain
versions, on rows that the tests make up."""

import hashlib
import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tremorlake.llm import best_fit, centroids, hard_negatives
from tremorlake.llm.tokens import tokenizer_file

SCHEMA = "vec_id long, label int, vector array<long>, score double, anchor string"


def _rows(n, dims, seed, spread=40):
    """Invented vectors; every ninth repeats the one before it, so that scores tie."""
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-spread, spread, (n, dims))
    vectors[9::9] = vectors[8:-1:9]
    return [(i * 3, int(label), v.tolist(), None, "clash") for i, (label, v) in enumerate(zip(rng.integers(0, 3, n), vectors, strict=True))]


def _plain_negatives(rows, every, positives, negatives):
    out = set()
    for a_id, a_label, a, *_ in rows:
        if a_id % every:
            continue
        ranked = sorted((-int(np.dot(a, v)), i, label) for i, label, v, *_ in rows if i != a_id)
        for ps, p, _ in [r for r in ranked if r[2] == a_label][:positives]:
            hard = [r for r in ranked if r[2] != a_label and 50 * -ps <= 100 * -r[0] <= 95 * -ps][:negatives]
            out |= {(a_id, p, k, i, -ps, -s) for k, (s, i, _) in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("n,dims,at_once", [(300, 4, 10_000), (700, 12, 20)])
def test_hard_negatives_match_a_full_ranking(spark, n, dims, at_once):
    rows = _rows(n, dims, seed=n)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 15 == 0, anchors_at_once=at_once).collect()
    want = _plain_negatives(rows, 15, 5, 3)
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_threshold_search_stops_early_and_keeps_ties():
    values = np.array([[k, 0] for k in range(1000)] + [[999, 0]], float)
    lists, window = hard_negatives.SortedLists(values), hard_negatives.ScoreWindow(-np.inf, np.inf, 2)
    anchor = np.array([3.0, 0.0])
    read = [len(rows) for rows, _, _ in lists.read(anchor)]
    assert sum(read) == 1001
    hard_negatives.search(lists, np.arange(1001)[::-1].copy(), np.ones(1001, bool), anchor, [window])
    assert window.best == [(-2997, 0), (-2997, 1)]


def test_hard_negatives_of_unusual_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(empty, F.col("vec_id") % 5 == 0).count() == 0
    # Nulls take no part; a repeated row counts twice, but never pairs with its own id.
    rows = [(0, 1, [10, 0], None, ""), (0, 1, [10, 0], None, ""), (1, 1, [10, 0], None, ""), (2, 2, [8], None, ""), (2, 2, [8], None, ""), (3, None, [9, 0], None, ""), (4, 2, None, None, ""), (None, 2, [9, 0], None, "")]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2, 100, 80), (0, 1, 1, 2, 100, 80), (0, 1, 2, 2, 100, 80), (0, 1, 2, 2, 100, 80)]


def _plain_clusters(rows, clusters, rounds, seed):
    ids, vectors = [r[0] for r in rows], np.array([r[2] for r in rows])
    order = sorted(range(len(rows)), key=lambda k: (hashlib.sha256(f"{seed}:{ids[k]}".encode()).hexdigest(), rows[k][2]))
    middle = vectors[order[:clusters]].copy()
    for turn in range(rounds + 1):
        apart = ((vectors[:, None] - middle[None]) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        for k in set(nearest.tolist()) if turn < rounds else ():
            middle[k] = vectors[nearest == k].sum(axis=0) // (nearest == k).sum()
    distance = apart.min(axis=1)
    digests = [hashlib.sha256(",".join(map(str, m.tolist())).encode()).hexdigest() for m in middle]
    return [(i, int(k), int(d), int(distance[nearest == k].sum()), int(distance.sum()), digests[k]) for i, k, d in zip(ids, nearest, distance, strict=True)]


@pytest.mark.parametrize("n,dims,clusters,spread", [(400, 3, 12, 40), (500, 20, 15, 40), (200, 2, 10, 2), (5, 3, 8, 40)])
def test_clusters_match_full_comparison(spark, n, dims, clusters, spread):
    rows = _rows(n, dims, seed=n, spread=spread)
    found = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), clusters, rounds=4, seed=7, pivots=5)
    assert sorted(map(tuple, found.collect())) == sorted(_plain_clusters(rows, clusters, 4, 7))


def test_apex_distances_enclose_the_true_ones():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-300, 300, (200, 16)).astype(float)
    apexes = centroids.PivotSimplex(vectors[:9], 6).apexes(vectors)
    true = centroids.squared_distances(vectors, vectors)
    foot = centroids.squared_distances(apexes[:, :-1], apexes[:, :-1])
    height = apexes[:, -1]
    slack = 1e-6 * true.max()
    assert apexes.shape == (200, 6)
    assert (foot + (height[:, None] - height) ** 2 <= true + slack).all()
    assert (foot + (height[:, None] + height) ** 2 >= true - slack).all()


def test_clusters_of_unusual_rows(spark):
    assert centroids.cluster_vectors(spark.createDataFrame([], SCHEMA), 3, 2, 1).count() == 0
    rows = [(1, None, [5, 5], None, ""), (1, None, [5, 5], None, ""), (2, None, None, None, ""), (None, None, [1, 1], None, "")]
    found = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA), 3, 2, 1).collect()
    assert [(r.vec_id, r.cluster, r.distance, r.inertia) for r in found] == [(1, 0, 0, 0)] * 2


def _fewest(lengths, capacity):
    """Sequences that a full search needs."""
    lengths = sorted(lengths, reverse=True)

    def fits(k, rooms):
        if k == len(lengths):
            return True
        return any(fits(k + 1, [*rooms[:r], rooms[r] - lengths[k], *rooms[r + 1 :]]) for r in range(len(rooms)) if rooms[r] >= lengths[k] and rooms[r] not in rooms[:r])

    return next(n for n in itertools.count(0) if fits(0, [capacity] * n))


def test_bound_never_exceeds_the_fewest_sequences():
    rng = np.random.default_rng(3)
    met = 0
    for _ in range(300):
        lengths = rng.integers(1, 13, rng.integers(0, 9))
        fewest = _fewest(lengths.tolist(), 12)
        bound = best_fit.fewest_sequences(lengths, 12)
        assert bound <= fewest <= (best_fit.best_fit(lengths, 12)[0].max(initial=-1) + 1)
        met += bound == fewest
    assert met > 270
    assert best_fit.fewest_sequences(np.array([6, 6, 6, 7]), 12) == 3
    assert best_fit.fewest_sequences(np.array([5] * 7), 12) == 4


def _check_packing(found, capacity):
    spots = {}
    for r in found:
        spots.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in spots.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return len(spots)


def test_parts_exchange_pieces_until_nothing_is_saved(spark, scratch):
    lengths = np.random.default_rng(5).integers(1, 60, 3000).tolist()
    rows = [(i, 0, 0, n, i) for i, n in enumerate(lengths)]
    spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long").write.parquet(f"{scratch}/p")
    found = best_fit.pack_pieces(spark.read.parquet(f"{scratch}/p"), 100, pieces_a_part=200).collect()
    assert sorted((r.doc_id, r.length) for r in found) == list(enumerate(lengths))
    # Fifteen parts alone would leave up to fifteen sequences half empty.
    assert _check_packing(found, 100) <= best_fit.fewest_sequences(np.array(lengths), 100) + 3


def test_documents_are_cut_only_where_too_long(spark):
    # Invented texts: null, empty, repeated and very long ones.
    rows = [(1, None, 1), (2, "", 1), (3, "word " * 700, 1), (3, "word " * 700, 1), (4, "one two three", 1), (None, "no id", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, length int")
    path = tokenizer_file("word_bpe_49k.json")
    found = best_fit.pack_whole_documents(table, path, end_id=1, length=256).collect()
    _check_packing(found, 256)
    tokenizer, want = Tokenizer.from_file(path), []
    for doc_id, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(doc_id, k, at, len(ids[at : at + 256]), zlib.crc32(ids[at : at + 256].tobytes())) for k, at in enumerate(range(0, len(ids), 256))]
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(want, key=str)
    assert best_fit.pack_whole_documents(table.limit(0), path, end_id=1, length=256).count() == 0
