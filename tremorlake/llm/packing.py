"""Packing documents into training sequences as a cutting-stock problem.

A document is cut into whole sequences and one shorter rest.  The rests are
the orders and a sequence is the stock: a linear program over patterns
(how many rests of which lengths share a sequence) finds how often to use
each pattern.  Patterns are generated as needed, by a knapsack that looks
for the fill worth most at the current dual prices.

The program sees only a histogram of lengths in steps of ``grain`` tokens,
so its size is fixed however many documents there are.  The rounded plan is
a small table from (length class, rank) to (sequence, place), and documents
find their place by their rank within their class.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorlake.llm.store import stored
from tremorlake.llm.tokens import share_tokenizer, text_encoder, tokenizer_file
from tremorlake.sources.tables import read_table


def _best_fill(widths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Copies of each width that are worth most within ``capacity``."""
    worth, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = int(np.searchsorted(widths, room, "right"))
        worth[room], last[room] = worth[room - 1], -1
        if fits:
            options = worth[room - widths[:fits]] + prices[:fits]
            k = int(options.argmax())
            if options[k] > worth[room]:
                worth[room], last[room] = options[k], k
    fill, room = np.zeros(len(widths)), capacity
    while room:
        if last[room] < 0:
            room -= 1
        else:
            fill[last[room]] += 1
            room -= widths[last[room]]
    return fill


def _fullest(left: dict[int, int], capacity: int) -> Counter:
    """The widest order left and those that fill its sequence best."""
    widest = max(left)
    room, reached, sums = capacity - widest, {0: (0, 0)}, 1
    for width in sorted(left, reverse=True):
        for _ in range(min(left[width] - (width == widest), room // width)):
            new = (sums << width) & ((2 << room) - 1) & ~sums
            sums |= new
            while new:
                total = new.bit_length() - 1
                reached[total] = (total - width, width)
                new ^= 1 << total
        if sums >> room & 1:
            break
    fill, total = Counter({widest: 1}), sums.bit_length() - 1
    while total:
        total, width = reached[total]
        fill[width] += 1
    return fill


class _Plan:
    """One pattern (column) per width, the inverse of that matrix, and how
    often each pattern is used.  Sums are written out, as a matrix this small
    gains nothing from threads."""

    def __init__(self, widths: np.ndarray, capacity: int):
        alone = (capacity // widths).astype(float)
        self.patterns, self.inverse, self.uses = np.diag(alone), np.diag(1 / alone), np.zeros(len(widths))

    def change(self, pattern: np.ndarray) -> np.ndarray:
        """How the uses of the other patterns fall for one use of ``pattern``."""
        return (self.inverse * pattern).sum(axis=1)

    def replace(self, column: int, pattern: np.ndarray, change: np.ndarray) -> None:
        row = self.inverse[column] / change[column]
        self.inverse -= np.outer(change, row)
        self.inverse[column] = row
        self.patterns[:, column] = pattern


def _first_plan(widths: np.ndarray, orders: np.ndarray, capacity: int) -> _Plan:
    """A plan that fills the widest order left as well as it can until one width
    runs out, again and again."""
    plan = _Plan(widths, capacity)
    left = dict(zip(widths.tolist(), orders.tolist(), strict=True))
    at = {w: k for k, w in enumerate(widths.tolist())}
    while left:
        copies = _fullest({w: math.ceil(n) for w, n in left.items()}, capacity)
        ends = min(copies, key=lambda w: left[w] / copies[w])
        times, pattern = left[ends] / copies[ends], np.zeros(len(widths))
        for w, c in copies.items():
            pattern[at[w]] = c
            left[w] -= c * times
        # No earlier pattern holds a width that is still left, so the new column always fits in.
        plan.replace(at[ends], pattern, plan.change(pattern))
        plan.uses[at[ends]] = times
        left = {w: n for w, n in left.items() if n > 1e-9 and w != ends}
    return plan


def _relaxed_plan(widths: np.ndarray, orders: np.ndarray, capacity: int, slack: float = 5e-4) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often to use each, by column generation.

    The dual prices bound how far the plan is from the best one.  It is good
    enough within ``slack`` of it, or once as many steps as there are widths
    have gained less than that."""
    plan = _first_plan(widths, orders, capacity)
    step, before = 0, np.inf
    while True:
        if step % len(widths) == 0:
            if plan.uses.sum() >= before * (1 - slack):
                break
            before = plan.uses.sum()
        step += 1
        prices = plan.inverse.sum(axis=0)
        pattern = _best_fill(widths, prices, capacity)
        change = plan.change(pattern)
        falls = change > 1e-9
        if (prices * pattern).sum() <= 1 + slack or not falls.any():
            break
        ratios = np.full(len(widths), np.inf)
        ratios[falls] = np.maximum(plan.uses[falls], 0) / change[falls]
        leaves = int(ratios.argmin())
        plan.uses -= ratios[leaves] * change
        plan.uses[leaves] = ratios[leaves]
        plan.replace(leaves, pattern, change)
    return list(zip(plan.patterns.T, plan.uses.tolist(), strict=True))


def plan_patterns(orders: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns ({width: copies}, how many sequences) that fill exactly ``orders``
    ({width: pieces}), each at most ``capacity`` wide."""
    left = {w: n for w, n in orders.items() if n}
    plan: list[tuple[dict[int, int], int]] = []
    if left:
        widths = np.array(sorted(left))
        for pattern, uses in _relaxed_plan(widths, np.array([left[w] for w in widths.tolist()], float), capacity):
            copies = {int(w): int(c) for w, c in zip(widths, pattern, strict=True) if c}
            times = min([int(uses + 1e-6), *(left[w] // c for w, c in copies.items())])
            if times > 0:
                plan.append((copies, times))
                for w, c in copies.items():
                    left[w] -= c * times
    left = {w: n for w, n in left.items() if n}
    while left:
        copies = _fullest(left, capacity)
        times = min(left[w] // c for w, c in copies.items())
        plan.append((dict(copies), times))
        left = {w: n - times * copies.get(w, 0) for w, n in left.items() if n > times * copies.get(w, 0)}
    return plan


def _places(plan: list[tuple[dict[int, int], int]]) -> pd.DataFrame:
    """Per width, from which rank on its pieces go to which sequences and slots."""
    rows, sequence, ranked = [], 0, Counter()
    for copies, times in plan:
        slot = 0
        for width in sorted(copies, reverse=True):
            rows.append((width, ranked[width], sequence, copies[width], slot))
            ranked[width] += copies[width] * times
            slot += copies[width]
        sequence += times
    return pd.DataFrame(rows, columns=["width", "rank", "sequence", "copies", "slot"]).sort_values(["width", "rank"])


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, length: int, grain: int = 8) -> DataFrame:
    """Place every token of ``docs`` in sequences of at most ``length`` tokens.

    A document is its ids and ``end_id``; a null or empty text is ``end_id``
    alone.  Returns one row per piece: ``doc_id``, ``start`` (its document's
    ids before it), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` (where it begins in its sequence).
    Repeated rows are packed as documents of their own; other columns are
    ignored."""
    spark = docs.sparkSession
    tokenizer = share_tokenizer(spark, tokenizer_path)
    end = np.uint32(end_id).astype("<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, ranked = text_encoder(tokenizer.value), TaskContext.get().partitionId(), Counter()
        for b in batches:
            rows = []
            for doc_id, text in zip(b["doc_id"], b["text"], strict=True):
                ids = encoder.encode(text) + end
                for at in range(0, len(ids), 4 * length):
                    piece = ids[at : at + 4 * length]
                    width = -(-len(piece) // (4 * grain))
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, part, width, ranked[width]))
                    ranked[width] += 1
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "width", "nth"])
            yield out.astype({"doc_id": b["doc_id"].dtype})

    columns = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = stored(texts.mapInPandas(cut, columns + ", part long, width long, nth long"), "packing")

    # Ranks run through the parts in turn; a part has one row per width here.
    counts = pieces.groupBy("part", "width").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("width").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "width", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    orders = {int(r["width"]): int(r["n"]) for r in counts.groupBy("width").agg(F.sum("n").alias("n")).collect()}
    table = _places(plan_patterns(orders, length // grain))
    places = spark.sparkContext.broadcast({int(w): t.drop(columns="width").to_numpy() for w, t in table.groupby("width")})

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            sequence, slot = np.zeros(len(b), np.int64), np.zeros(len(b), np.int64)
            for width, rows in b.groupby("width").indices.items():
                first, start, copies, slots = places.value[width].T
                rank = b["rank"].to_numpy()[rows]
                at = np.searchsorted(first, rank, "right") - 1
                turn = rank - first[at]
                sequence[rows], slot[rows] = start[at] + turn // copies[at], slots[at] + turn % copies[at]
            yield b.drop(columns=["width", "rank"]).assign(sequence_id=sequence, slot=slot)

    ranked = pieces.join(before, ["part", "width"]).withColumn("rank", F.col("before") + F.col("nth")).drop("part", "before", "nth")
    ranked = ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "width", "rank")
    placed = ranked.mapInPandas(place, columns + ", sequence_id long, slot long")
    ahead = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0))).drop("slot")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens of the word-end vocabulary."""
    return pack_documents(read_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1, length=2048)
