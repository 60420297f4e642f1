"""Exact deduplication of texts through a cuckoo-filter index of digests.

Texts are equal when nothing but ASCII white space tells them apart.  Of
equal texts the longest original stays, then the smallest ``doc_id``.

The index keeps a 16-bit mark per live digest in one of two buckets, and
beside it the digest itself with what is known of its group.  A mark that
matches is only a hint; the digest in the bucket decides.  Rows meet their
copies twice: first inside each input partition, so that a text copied
millions of times leaves it as one row, then after a shuffle by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.llm.store import stored
from tremorlake.sources.tables import read_table

_SPACE = b" \t\n\v\f\r"
_SLOTS = 4
_MAX_MOVES = 200


class CuckooIndex:
    """Live digests and their records, with deletion and growth.

    A digest lives in one of two buckets; a full pair of buckets pushes one
    resident to its other bucket, and a chain of moves that is too long
    doubles the table, which is then refilled from the stored digests."""

    def __init__(self, buckets: int = 256):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self._mask = buckets - 1
        self._marks = [0] * (buckets * _SLOTS)
        self._stored: list[tuple[bytes, tuple] | None] = [None] * (buckets * _SLOTS)
        self._count = 0

    def __len__(self) -> int:
        return self._count

    def _mark_and_bucket(self, digest: bytes) -> tuple[int, int]:
        return int.from_bytes(digest[-2:]) or 1, int.from_bytes(digest[-10:-2]) & self._mask

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self._mask)

    def _slot(self, digest: bytes) -> int | None:
        mark, bucket = self._mark_and_bucket(digest)
        for b in (bucket, self._other(bucket, mark)):
            for slot in range(b * _SLOTS, (b + 1) * _SLOTS):
                if self._marks[slot] == mark and self._stored[slot][0] == digest:
                    return slot
        return None

    def get(self, digest: bytes) -> tuple | None:
        slot = self._slot(digest)
        return None if slot is None else self._stored[slot][1]

    def delete(self, digest: bytes) -> bool:
        slot = self._slot(digest)
        if slot is None:
            return False
        self._marks[slot], self._stored[slot] = 0, None
        self._count -= 1
        return True

    def insert(self, digest: bytes, record: tuple) -> None:
        """Add a digest that is not live."""
        mark, bucket = self._mark_and_bucket(digest)
        item = (digest, record)
        if self._place(mark, bucket, item) or self._place(mark, self._other(bucket, mark), item):
            return
        for move in range(_MAX_MOVES):
            slot = bucket * _SLOTS + move % _SLOTS
            mark, self._marks[slot] = self._marks[slot], mark
            item, self._stored[slot] = self._stored[slot], item
            bucket = self._other(bucket, mark)
            if self._place(mark, bucket, item):
                return
        live = [*self.items(), item]
        self._clear(2 * (self._mask + 1))
        for digest, record in live:
            self.insert(digest, record)

    def _place(self, mark: int, bucket: int, item: tuple[bytes, tuple]) -> bool:
        for slot in range(bucket * _SLOTS, (bucket + 1) * _SLOTS):
            if not self._marks[slot]:
                self._marks[slot], self._stored[slot] = mark, item
                self._count += 1
                return True
        return False

    def items(self) -> Iterator[tuple[bytes, tuple]]:
        return (x for x in self._stored if x is not None)


@F.pandas_udf(T.BinaryType())
def _digests(texts: pd.Series) -> pd.Series:
    return pd.Series([hashlib.sha256((t or "").encode().translate(None, _SPACE)).digest() for t in texts])


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without ASCII white space; null counts as empty."""
    return _digests(text.cast("string"))


#: A group: rows so far and, of the row that stays, its length, id and row number.
_GROUP = "digest binary, copies long, n_chars long, doc_id long, row long"


def _rank(n_chars: int, doc_id: int | None, row: int) -> tuple:
    return -n_chars, doc_id is None, doc_id or 0, row


def _collapse(rows: DataFrame, max_live: int) -> DataFrame:
    """One row per digest of each partition.

    Rows come sorted by the digest's first bytes, or unsorted from the
    input.  Finished digests are deleted from the index as soon as the next
    ``prefix`` begins; before the shuffle ``max_live`` also ends a run, as a
    digest may then leave a partition more than once."""

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, live, prefix = CuckooIndex(), [], None

        def finish() -> list[tuple]:
            done = [(digest, *index.get(digest)) for digest in live]
            for digest in live:
                index.delete(digest)
            live.clear()
            return done

        def frame(done: list[tuple]) -> pd.DataFrame:
            out = pd.DataFrame(done, columns=["digest", "copies", "n_chars", "doc_id", "row"])
            return out.astype({"doc_id": "Int64"})

        for b in batches:
            done = []
            ids = b["doc_id"].astype(object).where(b["doc_id"].notna(), None)
            for at, digest, *new in zip(b["prefix"], b["digest"], b["copies"], b["n_chars"], ids, b["row"], strict=True):
                if at != prefix or len(live) >= max_live:
                    done += finish()
                    prefix = at
                old = index.get(digest)
                if old is None:
                    live.append(digest)
                else:
                    index.delete(digest)
                    new = (old[0] + new[0], *min(old[1:], new[1:], key=lambda x: _rank(*x)))
                index.insert(digest, tuple(new))
            yield frame(done)
        yield frame(finish())

    return rows.mapInPandas(merge, _GROUP)


def copy_groups(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` with their digests, and one row per distinct text.

    The first has ``row`` (a number for each row), ``doc_id``, ``n_chars``
    and ``digest``; the second ``digest``, ``copies`` and, of the row that
    stays, ``n_chars``, ``doc_id`` and ``row``.  Rows without a ``doc_id``
    stay only if no other copy is as long; of rows equal in everything the
    first stays.  An empty table gives no groups."""
    rows = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
            F.length(F.coalesce(F.col("text").cast("string"), F.lit(""))).cast("long").alias("n_chars"),
            text_digest(F.col("text")).alias("digest"),
        ),
        "exact-dedup",
    )
    local = _collapse(rows.withColumns({"copies": F.lit(1).cast("long"), "prefix": F.lit("")}), max_live=200_000)
    prefixed = local.withColumn("prefix", F.hex(F.substring("digest", 1, 2)))
    return rows, _collapse(prefixed.repartition("prefix").sortWithinPartitions("prefix"), max_live=2**62)


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept.

    The longest text stays, then the smallest ``doc_id``; rows that agree in
    both are as good as each other, and one of them stays."""
    _, groups = copy_groups(docs)
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))
    stays = groups.select(key.alias("id"), "digest", "n_chars")
    n_chars = F.length(F.coalesce(F.col("text").cast("string"), F.lit(""))).cast("long")
    keyed = docs.select(F.struct("*").alias("doc"), key.alias("id"), text_digest(F.col("text")).alias("digest"), n_chars.alias("n_chars"))
    # Rows equal in id and text are still together here; one of them is enough.
    return keyed.join(stays, ["id", "digest", "n_chars"], "left_semi").dropDuplicates(["id", "digest"]).select("doc.*")


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """For every document, which one stays of those with the same text.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, dropped documents included."""
    rows, groups = copy_groups(read_table(spark, base, "documents"))
    stays = groups.select("digest", "copies", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"))
    return rows.join(stays, "digest").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"), (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
