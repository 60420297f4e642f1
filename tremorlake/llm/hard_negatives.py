"""Hard negatives for training an embedding model.

An anchor's positives are the rows of its own label that score highest with
it.  A hard negative has another label and scores nearly as high as the
positive: high enough to teach something, and not so high that it may be a
positive with a wrong label.  Scores are integer inner products.

Rows are searched with Fagin's threshold algorithm.  Each block of rows has
one list per dimension, sorted by that component.  An anchor reads every list
from the end that its own component favours, scores each row that turns up
in full, and stops as soon as no row further down can matter: the best score
they could still reach is below the last one kept in each window of scores.

Every anchor has to meet every block, so anchors are sent to the blocks, a
bounded number at a time, and rows never move for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.llm.store import stored
from tremorlake.llm.vectors import as_matrix, exact_dtype

#: Entries that an anchor first reads of each list; then four times as many, and so on.
_FIRST_READ = 64
_PAIRS = "anchor long, anchor_id long, positive_id long, positive_score long, vec_id long, score long"


class SortedLists:
    """A block of vectors with their order in each dimension."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self._order = np.argsort(values, axis=0, kind="stable")
        self._dims = np.arange(values.shape[1])

    def read(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows not met before, their scores, and what no row still unmet can exceed."""
        n, at, step = len(self.values), 0, _FIRST_READ
        high, unmet = anchor >= 0, np.ones(len(self.values), bool)
        while at < n:
            to = min(at + step, n)
            here = np.zeros(n, bool)
            here[self._order[n - to : n - at, high]] = True
            here[self._order[at:to, ~high]] = True
            rows = np.flatnonzero(here & unmet)
            unmet[rows] = False
            limit = -np.inf
            if to < n and unmet.any():
                following = np.where(high, self._order[n - to - 1], self._order[to])
                limit = (self.values[following, self._dims] * anchor).sum()
            yield rows, self.values[rows] @ anchor, limit
            if limit == -np.inf:
                return
            at, step = to, 4 * step


class ScoreWindow:
    """The ``keep`` best (score, then smallest id) of the rows whose score lies from ``low`` to ``high``."""

    def __init__(self, low: float, high: float, keep: int):
        self.low, self.high, self._keep = low, high, keep
        self.best: list[tuple[int, int]] = []

    @property
    def needed(self) -> float:
        """The score below which nothing can enter any more."""
        return self.low if len(self.best) < self._keep else -self.best[-1][0]

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = np.flatnonzero((scores >= self.needed) & (scores <= self.high))
        if len(fits):
            first = fits[np.lexsort((ids[fits], -scores[fits]))[: self._keep]]
            self.best = sorted([*self.best, *zip((-scores[first]).astype(int).tolist(), ids[first].tolist(), strict=True)])[: self._keep]


def search(lists: SortedLists, ids: np.ndarray, allowed: np.ndarray, anchor: np.ndarray, windows: list[ScoreWindow]) -> None:
    """Offer the ``allowed`` rows of a block to all ``windows`` until none can change."""
    for rows, scores, limit in lists.read(anchor):
        rows_allowed = allowed[rows]
        for window in windows:
            window.offer(scores[rows_allowed], ids[rows][rows_allowed])
        if all(limit < w.needed for w in windows):
            return


def _best_rows(rows: DataFrame, wanted: pd.DataFrame, dims: int, dtype: type, keep: int, same_label: bool) -> DataFrame:
    """The ``keep`` best rows for each line of ``wanted``: ``anchor``, ``anchor_id``,
    ``label``, ``vector``, ``positive_id``, ``positive_score``, ``low``, ``high``."""
    shared = rows.sparkSession.sparkContext.broadcast(wanted)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines = shared.value
        windows = [ScoreWindow(low, high, keep) for low, high in zip(lines["low"], lines["high"], strict=True)]
        groups = list(lines.groupby("anchor").indices.values())
        firsts = lines.iloc[[g[0] for g in groups]]
        anchors = list(zip(groups, firsts["anchor_id"], firsts["label"], as_matrix(firsts["vector"], dims, dtype), strict=True))
        for b in batches:
            if b.empty:
                continue
            lists, ids, labels = SortedLists(as_matrix(b["vector"], dims, dtype)), b["vec_id"].to_numpy(), b["label"].to_numpy()
            for group, anchor_id, label, vector in anchors:
                search(lists, ids, ((labels == label) == same_label) & (ids != anchor_id), vector, [windows[k] for k in group])
        counts = [len(w.best) for w in windows]
        found = lines.loc[np.repeat(np.arange(len(lines)), counts), ["anchor", "anchor_id", "positive_id", "positive_score"]]
        best = [x for w in windows for x in w.best]
        yield found.assign(vec_id=[i for _, i in best], score=[-s for s, _ in best])

    # Each task has found its own best rows.
    order = Window.partitionBy("anchor", "positive_id", "positive_score").orderBy(F.desc("score"), "vec_id")
    return rows.mapInPandas(find, _PAIRS).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95, anchors_at_once: int = 10_000
) -> DataFrame:
    """The best ``negatives`` rows for each anchor and each of its ``positives``.

    ``rows`` has ``vec_id``, ``label`` and ``vector`` (integers); anchors are
    those for which ``is_anchor`` holds.  A negative's score
    is from ``lowest`` to ``highest`` percent of the positive's.  Ties go to
    the smaller ``vec_id``.  Returns ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null in any of the three columns take no part.  Of vectors of
    different length, the shorter counts as ending in zeros.  Repeated rows
    are rows of their own, but a row is never paired with one of its own id.
    Other columns are ignored."""
    spark = rows.sparkSession
    used = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>")).dropna()
    # Rows of one label lie together, so that its anchors find their positives early.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(used.repartitionByRange(parts, "label", "vec_id").sortWithinPartitions("label", "vec_id"), "hard-negative-rows")
    anchors = stored(dealt.where(is_anchor).withColumn("anchor", F.monotonically_increasing_id()), "hard-negative-anchors")
    largest = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    dims, peak, n = dealt.agg(F.max(F.size("vector")), F.max(largest), F.count(F.when(is_anchor, 1))).first()
    dims, turns = dims or 1, max(1, -(-n // anchors_at_once))
    dtype = exact_dtype(peak or 0, dims)

    def mined(turn: int) -> DataFrame:
        some = anchors.where(F.col("anchor") % turns == turn).toPandas().rename(columns={"vec_id": "anchor_id"})
        every = some.assign(positive_id=-1, positive_score=0, low=-np.inf, high=np.inf)
        near = _best_rows(dealt, every, dims, dtype, positives, same_label=True).toPandas()
        pairs = near[["anchor", "vec_id", "score"]].rename(columns={"vec_id": "positive_id", "score": "positive_score"})
        score = pairs["positive_score"]
        pairs = pairs.assign(low=-(-lowest * score // 100), high=highest * score // 100).merge(some, on="anchor")
        return stored(_best_rows(dealt, pairs, dims, dtype, negatives, same_label=False), "hard-negatives")

    found = mined(0)
    for turn in range(1, turns):
        found = found.unionByName(mined(turn))
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
