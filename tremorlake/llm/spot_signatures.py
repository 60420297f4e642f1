"""Document fingerprints from spot signatures.

Common words occur all through running text and barely in menus or lists.
Each is an anchor; together with the next content words after it, it makes
one signature, and a document's fingerprint is the set of its signatures.
Line beginnings are anchors too, so that any text with a word has some.

Fingerprints are compared by the Jaccard likeness of their sets.  Set sizes
alone bound it: a set less than ``least`` times as large as the other can't
reach that likeness, nor can one that has missed too many signatures so far.

Near copies are found among all documents.  Two sets that are alike have
several signatures in common that also follow each other when the sets are
sorted.  So only sets that such runs connect are compared.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.config import broadcast_if_small
from tremorlake.llm.compression import compressed, restored
from tremorlake.llm.store import stored
from tremorlake.operators.components import connected_components
from tremorlake.sources.tables import read_table

#: The commonest words of English, German, French and Spanish.
ANCHORS = frozenset(
    """
    a an and are as at be by for from has he in is it of on or that the this to was were will with
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au dans de des du elle en est et il la le les par pas pour que qui sur un une
    al con de del el en es la las lo los no para por que se su un una y
    """.split()
)
_WORD = re.compile(r"\n|[^\W\d_]+")
_CHAIN = 2
#: Most signatures in a run that alike sets share; unrelated texts rarely have one in common.
_RUN = 4
#: Bytes kept of a run's hash.
_RUN_BYTES = 6
#: Sets that one task compares with each other, or with as many others.
_BLOCK = 2000


def signatures(text: str | None) -> frozenset[int]:
    """Hashes of each anchor with the content words that follow it."""
    content: list[str] = []
    spots = [("\n", 0)]
    for word in _WORD.findall((text or "").lower()):
        if word in ANCHORS or word == "\n":
            spots.append((word, len(content)))
        else:
            content.append(word)
    chains = ((anchor, content[at : at + _CHAIN]) for anchor, at in spots)
    return frozenset(xxhash.xxh32_intdigest(" ".join((anchor, *chain))) for anchor, chain in chains if chain)


def written(found: frozenset[int]) -> str:
    """A fingerprint as text: its sorted 32-bit signatures in base 64."""
    return base64.b64encode(np.sort(np.fromiter(found, "<u4", len(found))).tobytes()).decode()


def read_signatures(fingerprint: str) -> frozenset[int]:
    return frozenset(np.frombuffer(base64.b64decode(fingerprint), "<u4").tolist())


def size_class(size: int, least: float) -> int:
    """Partition of a set size; sets alike by ``least`` lie in the same or in neighbouring ones."""
    return int(np.log(max(size, 1)) / -np.log(least))


def likeness(a: frozenset[int], b: frozenset[int], least: float = 0.0) -> float:
    """Jaccard likeness of two signature sets, or zero where it is below ``least``.

    Two empty sets are alike."""
    few, many = sorted((a, b), key=len)
    if not many:
        return 1.0
    if least and (abs(size_class(len(few), least) - size_class(len(many), least)) > 1 or len(few) < least * len(many)):
        return 0.0
    common = len(few & many)
    found = common / (len(few) + len(many) - common)
    return found if found >= least else 0.0


def with_following(docs: DataFrame, buckets: int) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) dealt out by ranges of ``doc_id``, each range
    followed by the first row of the next, in descending order.

    Adds ``bucket``, ``borrowed`` (the row belongs to another range) and ``packed``,
    which holds the compressed text wherever ``text`` is null and the text isn't.
    After the last row comes the first.  Rows without a ``doc_id`` are last."""
    order = F.coalesce(F.col("doc_id"), F.lit(-(2**63))).cast("double").alias("order")
    keys = docs.select(order)
    points = [i / buckets for i in range(1, buckets)] or [0.5]
    cuts = sorted(set(keys.agg(F.percentile_approx("order", points, 10 * buckets)).first()[0] or [0.0]))
    split = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="order", outputCol="bucket")
    # One row per range: its highest id, which the range above borrows.
    heads = {int(r["bucket"]): r["head"] for r in split.transform(keys).groupBy("bucket").agg(F.max("order").alias("head")).collect()}
    above = dict(zip(sorted(heads), [*sorted(heads)[1:], *sorted(heads)[:1]], strict=True))
    borrowed = docs.sparkSession.createDataFrame([(h, above[b]) for b, h in heads.items()], "order double, to int")
    placed = split.transform(docs.select("doc_id", "text", order)).withColumn("bucket", F.col("bucket").cast("int"))
    # Texts travel compressed, but for those that decide the order of rows with one id.
    repeated = docs.groupBy("doc_id").count().where("doc_id IS NOT NULL AND count > 1").select("doc_id", F.lit(True).alias("repeated"))
    plain = F.col("doc_id").isNull() | F.col("repeated").isNotNull()
    placed = placed.join(broadcast_if_small(repeated), "doc_id", "left").withColumn("packed", compressed(F.when(~plain, F.col("text")))).withColumn("text", F.when(plain, F.col("text")))
    copies = F.array(F.struct(F.col("bucket"), F.lit(False).alias("borrowed")), F.struct(F.col("to").alias("bucket"), F.lit(True).alias("borrowed")))
    both = placed.join(F.broadcast(borrowed), "order", "left").withColumn("copy", F.explode(F.when(F.col("to").isNull(), F.slice(copies, 1, 1)).otherwise(copies)))
    return both.select("doc_id", "text", "packed", "copy.*").repartition(buckets, "bucket").sortWithinPartitions("bucket", "borrowed", F.col("doc_id").desc_nulls_last(), "text")


def compare_with_edits(docs: DataFrame, buckets: int) -> DataFrame:
    """How well fingerprints recognise an edited text and tell the next one apart.

    A text's last third is replaced by the beginning of the next document
    (descending ``doc_id``).  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``.  Null texts count as empty."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for b in batches:
            rows = []
            ids = b["doc_id"].astype(object).where(b["doc_id"].notna(), None)
            for doc_id, text, packed, bucket, borrowed in zip(ids, b["text"], b["packed"], b["bucket"], b["borrowed"], strict=True):
                text = text or restored(packed) or ""
                found = signatures(text)
                if before and before[0] == bucket and not before[1]:
                    rows.append(_compared(*before[2:], text, found))
                before = (bucket, borrowed, doc_id, text, found)
            yield pd.DataFrame(rows, columns=_COMPARED).astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return with_following(texts, buckets).mapInPandas(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


_COMPARED = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def _compared(doc_id, text: str, found: frozenset[int], following: str, following_found: frozenset[int]) -> tuple:
    replaced = len(text) // 3
    edited = text[: len(text) - replaced] + following[:replaced]
    edited_found = signatures(edited)
    digest = hashlib.sha256(edited.encode()).hexdigest()
    return doc_id, len(text), digest, written(found), written(edited_found), likeness(found, edited_found), likeness(found, following_found)


def _meeting_sets(sets: DataFrame, least: float, parts: int) -> DataFrame:
    """Pairs ``src``, ``dst`` of ``sets`` (``key``, ``fingerprint``) whose steps reach
    every set alike by ``least``; some of the sets they reach aren't alike.

    Few signatures of alike sets differ, so in sorted order (the first follows
    the last) both have the same runs of ``run`` signatures, at least a share of
    1 - ``run`` * (1 - ``least``) of all.  The runs with the smallest hashes, as
    many as the others and one more, thus include a common one.  They travel
    packed, as there are hundreds for each document."""
    run = max(1, min(_RUN, math.ceil(1 / max(1 - least, 1e-9) - 1e-6) - 1))
    share = 1 - run * (1 - least)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [np.frombuffer(base64.b64decode(x), "<u4") for x in b["fingerprint"]]
            sizes = np.array([len(x) for x in found], "<u4")
            if not sizes.any():
                continue
            keys, own, every = b["key"].to_numpy("<i8"), np.repeat(np.arange(len(found)), sizes), np.concatenate(found)
            starts = np.cumsum(sizes, dtype=np.int64) - sizes
            place = np.arange(len(every)) - starts[own]
            hashes = np.zeros(len(every), np.uint64)
            for k in range(run):
                hashes = _mixed(hashes + every[starts[own] + (place + k) % sizes[own]])
            order = np.lexsort((hashes, own))
            # Sets smaller than a run are alike only if they are equal.
            kept = np.where(sizes < run, 0, sizes - np.ceil(sizes * share - 1e-9) + 1)
            order = order[place < kept[own]]
            own, hashes = own[order], hashes[order]
            part = (hashes % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            ends = np.cumsum(np.bincount(part, minlength=parts))
            rows = []
            for n, some in enumerate(np.split(order, ends[:-1])):
                if len(some):
                    here, times = np.unique(own[some], return_counts=True)
                    runs = hashes[some].astype("<u8").view(np.uint8).reshape(-1, 8)[:, -_RUN_BYTES:]
                    rows.append((n, runs.tobytes(), keys[here].tobytes(), sizes[here].tobytes(), times.astype("<u4").tobytes()))
            yield pd.DataFrame(rows, columns=["part", "runs", "keys", "sizes", "times"])

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple[np.ndarray, ...]] = []
        for b in batches:
            for runs, keys, sizes, times in zip(b["runs"], b["keys"], b["sizes"], b["times"], strict=True):
                times = np.frombuffer(times, "<u4")
                whole = np.zeros((len(runs) // _RUN_BYTES, 8), np.uint8)
                whole[:, -_RUN_BYTES:] = np.frombuffer(runs, np.uint8).reshape(-1, _RUN_BYTES)
                found.append((whole.view("<u8").ravel(), np.repeat(np.frombuffer(keys, "<i8"), times), np.repeat(np.frombuffer(sizes, "<u4"), times)))
        if not found:
            return
        runs, keys, sizes = (np.concatenate(x) for x in zip(*found, strict=True))
        found.clear()
        order = np.lexsort((keys, sizes, runs))
        runs, keys, sizes = runs[order], keys[order], sizes[order]
        # Between two sets of a run that may be alike by size, all neighbours may be too.
        near = (runs[1:] == runs[:-1]) & (keys[1:] != keys[:-1]) & (sizes[:-1] >= least * sizes[1:] - 1e-9)
        pairs = pd.DataFrame({"src": keys[:-1][near], "dst": keys[1:][near]}).drop_duplicates()
        yield pd.DataFrame(_star_pairs(zip(pairs["src"].tolist(), pairs["dst"].tolist(), strict=True)), columns=["src", "dst"]).astype("int64")

    packed = sets.select("key", "fingerprint").mapInPandas(pack, "part int, runs binary, keys binary, sizes binary, times binary")
    return packed.repartition(parts, "part").drop("part").mapInPandas(meet, "src long, dst long").distinct()


def _star_pairs(pairs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Pairs that join the same keys, each with the smallest key it is joined to."""
    above: dict[int, int] = {}

    def top(key: int) -> int:
        while (up := above.setdefault(key, key)) != key:
            above[key] = above[up]
            key = up
        return key

    for a, b in pairs:
        low, high = sorted((top(a), top(b)))
        above[high] = low
    return [(key, top(key)) for key in list(above) if top(key) != key]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def linked_sets(found: list[np.ndarray], least: float) -> np.ndarray:
    """For each of several non-empty sets the position of the first one that
    steps between sets alike by ``least`` reach.

    A set is compared only with those that no step has reached yet."""
    sizes = np.array([len(x) for x in found])
    names, every = np.unique(np.concatenate(found), return_inverse=True)
    sets = np.split(every, np.cumsum(sizes)[:-1])
    first, waiting, reached = np.arange(len(found)), np.arange(len(found)), []
    has = np.zeros(len(names), bool)
    while len(waiting):
        if reached:
            at = reached.pop()
            has[sets[at]] = True
            common = np.add.reduceat(has[every], np.cumsum(sizes[waiting]) - sizes[waiting], dtype=np.int64)
            has[sets[at]] = False
            near = common / (sizes[at] + sizes[waiting] - common) >= least
            first[waiting[near]] = first[at]
            reached += waiting[near].tolist()
        else:
            near = np.arange(len(waiting)) == 0
            reached.append(int(waiting[0]))
        if near.any():
            every = every[np.repeat(~near, sizes[waiting])]
            waiting = waiting[~near]
    return first


def _links(sets: DataFrame, least: float) -> DataFrame:
    """Pairs ``src``, ``dst`` of alike sets' keys whose steps join all sets that are alike by ``least``.

    Sets that meet are compared in one task.  Larger groups are divided into
    blocks, and each two blocks are compared in a task of their own."""
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    meeting = stored(_meeting_sets(sets, least, parts), "spot-meetings")
    groups = stored(connected_components(meeting, meeting.select(F.explode(F.array("src", "dst")).alias("node"))), "spot-groups")
    blocks = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias("blocks"))
    placed = groups.join(blocks, "component").withColumn("own", F.pmod("node", "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = placed.select(F.col("node").alias("key"), F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for b in batches for r in zip(b["cell"], b["key"], b["fingerprint"], strict=True))
        for _, cell in groupby(rows, key=lambda r: r[0]):
            found = {key: fingerprint for _, key, fingerprint in cell}
            keys = np.fromiter(found, np.int64, len(found))
            first = linked_sets([np.frombuffer(base64.b64decode(x), "<u4") for x in found.values()], least)
            joined = first != np.arange(len(first))
            if joined.any():
                yield pd.DataFrame({"src": keys[joined], "dst": keys[first[joined]]})

    # Of equal sets one is enough.
    own = sets.join(broadcast_if_small(groups.select(F.col("node").alias("key"))), "key", "left_semi").groupBy("key").agg(F.min("fingerprint").alias("fingerprint"))
    together = own.join(cells, "key").select("cell", "key", "fingerprint").repartition("cell").sortWithinPartitions("cell", "key")
    return stored(together.mapInPandas(compare, "src long, dst long"), "spot-links")


def near_copy_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``key`` (hash of a fingerprint), ``class_id`` and ``members`` (documents of
    the class) of every different fingerprint.

    The class is named by the smallest ``doc_id`` that steps between sets alike
    by ``least`` reach.  A class of rows without a ``doc_id`` has no id."""

    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b[["doc_id"]].assign(fingerprint=[written(signatures(t)) for t in b["text"]])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = stored(texts.mapInPandas(prints, "doc_id long, fingerprint string").withColumn("key", F.xxhash64("fingerprint")), "spot-sets")
    links = _links(sets, least)
    groups = connected_components(links, links.select(F.explode(F.array("src", "dst")).alias("node")))
    firsts = sets.groupBy("key").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows"))
    named = firsts.join(groups, F.col("key") == F.col("node"), "left").select("key", "first", "rows", F.coalesce("component", "key").alias("component"))
    classes = named.groupBy("component").agg(F.min("first").alias("class_id"), F.sum("rows").alias("members"))
    return named.join(classes, "component").select("key", "class_id", "members")


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents beside those of their edited texts, and
    the ``class_id`` that near copies share."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = read_table(spark, base, "documents")
    # A document without near copies is a class of its own.
    classes = stored(near_copy_classes(docs).where(F.col("members") > 1).select("key", "class_id"), "spot-classes")
    rows = compare_with_edits(docs, buckets).withColumn("key", F.xxhash64("fingerprint"))
    return rows.join(broadcast_if_small(classes), "key", "left").select(*_COMPARED, F.coalesce("class_id", "doc_id").alias("class_id"))
