"""SimHash near-duplicates by a self-join of binary tries.

Every distinct fingerprint enters a trie bit by bit.  Two nodes are followed
down together while their paths differ in no more bits than the budget, so
whole subtrees are compared, or given up, at once.

The trie is spread over the cluster by the pigeonhole rule: fingerprints
that differ in at most k of 64 bits agree on one of k + 1 blocks.  Each
fingerprint goes to k + 1 tries, one per block, whose first levels are that
block; only nodes below a common block are joined.  A block value that very
many fingerprints share is divided again by the same rule on the other bits.

A task returns links that join what it found near, not every near pair: a
pair of nodes whose fingerprints are all joined already is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.llm.store import stored
from tremorlake.operators.components import connected_components
from tremorlake.sources.tables import read_table

_SEED = 42
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE_OFFSETS = np.arange(8, dtype=np.uint16) * 256
#: Node pairs followed at once; more wait their turn.
_FRONTIER = 1_000_000


def fingerprint(text: str | None, words: int) -> int:
    """64-bit SimHash over shingles of ``words`` words, as a signed integer.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer
    words is one shingle; one without words has fingerprint zero."""
    joined = b" ".join((text or "").encode().lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps[: max(0, len(gaps) + 1 - words)] + 1).tolist()]
    ends = [*gaps[words - 1 :].tolist(), len(joined)]
    shingles = [joined[a:b] for a, b in zip(starts, ends, strict=True)]
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED))), np.uint8).reshape(-1, 8)
    # How often each byte value occurs at each place says how often each bit is set.
    counts = np.bincount((hashes + _BYTE_OFFSETS).ravel(), minlength=2048).reshape(8, 256)
    ones = (counts @ _BITS).ravel()
    return int(np.packbits(2 * ones > len(shingles)).view(">i8")[0])


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest label of everything that links ``a``-``b`` and ``labels`` join."""
    while len(a):
        la, lb = labels[a], labels[b]
        apart = la != lb
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(la, lb)[apart], np.minimum(la, lb)[apart])
        while (flat := labels[labels]).tobytes() != labels.tobytes():
            labels = flat
    return labels


def trie_groups(values: np.ndarray, shared: int, budget: int) -> np.ndarray:
    """For each of the sorted distinct ``values`` (unsigned 64-bit), the first
    one of its group: those linked by steps of ``budget`` differing bits at most
    between values whose first ``shared`` bits agree."""
    n = len(values)
    labels = np.arange(n)
    roots = np.flatnonzero(np.r_[True, (values[1:] ^ values[:-1]) >> np.uint64(64 - shared) != 0]) if n else labels
    ends = np.r_[roots[1:], n]
    big = ends - roots > 1
    roots, ends = roots[big], ends[big]
    # The closest come first: what they join needs no second look under the full budget.
    for near in sorted({min(1, budget), budget}):
        waiting = [(shared, roots, ends, roots, ends, np.zeros(len(roots), np.int64))]
        while waiting:
            depth, *pairs = waiting.pop()
            if len(pairs[0]) > _FRONTIER:
                half = len(pairs[0]) // 2
                waiting += [(depth, *(x[half:] for x in pairs)), (depth, *(x[:half] for x in pairs))]
                continue
            run_end = np.r_[np.flatnonzero(labels[1:] != labels[:-1]) + 1, n]
            alike_until = run_end[np.searchsorted(run_end, np.arange(n), "right")]
            a, a_end, b, b_end, bits = pairs
            joined = (alike_until[a] >= a_end) & (alike_until[b] >= b_end) & (labels[a] == labels[b])
            single = (a_end - a == 1) & (b_end - b == 1) & ~joined
            close = single.copy()
            close[single] = np.bitwise_count(values[a[single]] ^ values[b[single]]) <= near
            labels = _join(labels, a[close], b[close])
            rest = ~(joined | single)
            if rest.any():
                waiting.append((depth + 1, *_children(values, depth, near, *(x[rest] for x in pairs))))
    return labels


def _children(values, depth, budget, a, a_end, b, b_end, bits):
    """Child pairs of trie node pairs; differing branches cost one bit."""
    bit = np.uint64(1 << (63 - depth))
    above = np.uint64((2**64 - 1) ^ ((1 << (64 - depth)) - 1))
    a_mid = np.searchsorted(values, (values[a] & above) | bit)
    b_mid = np.searchsorted(values, (values[b] & above) | bit)
    itself = a == b
    out = []
    for left, right, cost, some in (
        ((a, a_mid), (b, b_mid), 0, True), ((a_mid, a_end), (b_mid, b_end), 0, True),
        ((a, a_mid), (b_mid, b_end), 1, True), ((a_mid, a_end), (b, b_mid), 1, ~itself),
    ):
        keep = (left[0] < left[1]) & (right[0] < right[1]) & (bits + cost <= budget) & some
        out.append([x[keep] for x in (*left, *right, bits + cost)])
    return [np.concatenate(x) for x in zip(*out, strict=True)]


def _turned(value: Column, width: int, by: int) -> Column:
    """The lowest ``width`` bits turned left by ``by``; the others stay."""
    if not by:
        return value
    low = F.lit((1 << width) - 1 if width < 64 else -1).cast("long")
    inside = value.bitwiseAND(low)
    turned = F.shiftleft(inside, by).bitwiseOR(F.shiftrightunsigned(inside, width - by)).bitwiseAND(low)
    return value.bitwiseAND(F.bitwise_not(low)).bitwiseOR(turned)


def near_links(fingerprints: DataFrame, max_bits: int, max_block_rows: int = 1_000_000) -> DataFrame:
    """Links ``src``, ``dst`` that join the distinct ``fingerprint`` values
    within ``max_bits`` of each other (0 to 7), directly or through others.

    A block value of more than ``max_block_rows`` fingerprints is divided
    further, so that no task holds more than a part of it."""
    blocks, width = max_bits + 1, 64 // (max_bits + 1)
    inner = (64 - width) // blocks
    tries = fingerprints.select(
        "fingerprint",
        F.explode(F.array(*(F.struct(F.lit(i * blocks * 2).alias("trie"), _turned(F.col("fingerprint"), 64, i * width).alias("value")) for i in range(blocks)))).alias("t"),
    ).select("fingerprint", "t.trie", "t.value", F.shiftrightunsigned("t.value", 64 - width).alias("block"))
    # At most (max_bits + 1) * 2^width rows exist here, whatever the input.
    crowded = tries.groupBy("trie", "block").count().where(F.col("count") > max_block_rows).select("trie", "block", F.lit(True).alias("crowded"))
    parts = F.array(*(F.struct((F.col("trie") + 1 + j).alias("trie"), _turned(F.col("value"), 64 - width, j * inner).alias("value"), F.lit(width + inner).alias("shared")) for j in range(blocks)))
    whole = F.array(F.struct("trie", "value", F.lit(width).alias("shared")))
    tries = tries.join(F.broadcast(crowded), ["trie", "block"], "left").select(
        "fingerprint", F.explode(F.when(F.col("crowded"), parts).otherwise(whole)).alias("t")
    ).select("fingerprint", "t.*")
    block = F.when(F.col("shared") == width, F.shiftrightunsigned("value", 64 - width)).otherwise(F.shiftrightunsigned("value", 64 - width - inner))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        for (_, shared), part in pd.concat(rows).groupby(["trie", "shared"]):
            values = part["value"].to_numpy(np.int64).view(np.uint64)
            order = np.argsort(values)
            labels = trie_groups(values[order], int(shared), max_bits)
            prints = part["fingerprint"].to_numpy(np.int64)[order]
            joined = labels != np.arange(len(labels))
            yield pd.DataFrame({"src": prints[joined], "dst": prints[labels[joined]]})

    placed = tries.repartition("trie", block).select("fingerprint", "trie", "value", "shared")
    return placed.mapInPandas(link, "src long, dst long")


def _near_groups(docs: DataFrame, words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id``, ``text_key`` and ``fingerprint`` of every row, and the ``group``
    of every distinct fingerprint with the smallest ``doc_id`` under it."""

    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b[["doc_id", "text_key"]].assign(fingerprint=[fingerprint(t, words) for t in b["text"]])

    texts = docs.select(F.col("doc_id").cast("long"), _text_key(), F.col("text").cast("string"))
    rows = stored(texts.mapInPandas(prints, "doc_id long, text_key long, fingerprint long"), "simhash")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    links = stored(near_links(distinct.select("fingerprint"), max_bits), "simhash-links")
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node"))
    groups = connected_components(links, nodes)
    # Fingerprints without links are groups of their own.
    return rows, distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")
    )


def _text_key() -> Column:
    return F.xxhash64(F.col("text").cast("string")).alias("text_key")


def near_duplicates(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row: the smallest
    ``doc_id`` that near-duplicate links reach from it, itself included.

    Links join fingerprints over ``words``-word shingles that differ in at
    most ``max_bits`` bits.  Null and empty texts have fingerprint zero.  A
    component of rows without a ``doc_id`` has no id."""
    rows, grouped = _near_groups(docs, words, max_bits)
    first = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    ids = grouped.join(first, "group").select("fingerprint", "component_id")
    return rows.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, all columns kept.

    The smallest ``doc_id`` stays; rows without one stay only if their whole
    group has none."""
    rows, grouped = _near_groups(docs, words, max_bits)
    identity = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")
    stays = rows.join(grouped, "fingerprint").groupBy("group").agg(F.min(identity).alias("row")).select(
        F.coalesce(F.col("row.doc_id").cast("string"), F.lit("none")).alias("id"), "row.text_key"
    )
    keyed = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col("doc_id").cast("string"), F.lit("none")).alias("id"), _text_key())
    # Rows equal in id and text are still together here; one of them is enough.
    return keyed.join(stays, ["id", "text_key"], "left_semi").dropDuplicates(["id", "text_key"]).select("doc.*")


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, 3 bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``."""
    near = near_duplicates(read_table(spark, base, "documents"), words=3, max_bits=3)
    return near.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
