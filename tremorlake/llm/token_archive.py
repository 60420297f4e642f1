"""Token archive: ids ranked by frequency, in a byte-aligned variable-length code.

An archive is a folder with two Parquet tables.  ``ranks`` lists every id
that occurs, the most frequent first.  ``ids`` holds one row per document
in ascending ``doc_id`` order (files and rows alike).  A document's ranks
take one to four bytes each in ``data``; ``control`` says how many, two bits
per rank and four ranks per byte, so a reader finds all lengths by one table
lookup per control byte and gathers the bytes without a loop.

Frequent ids get small ranks, so most take one byte.  The ranking is
bounded by the vocabulary and is the only thing the driver gathers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.config import run_dir
from tremorlake.llm.store import stored
from tremorlake.llm.tokens import share_tokenizer, text_encoder, tokenizer_file
from tremorlake.sources.tables import read_table

#: For each control byte, how many bytes its four ranks take.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


#: Documents that are encoded and counted together.
_TOGETHER = 4096
_ENCODED = pa.schema({"doc_id": pa.int64(), "planes": pa.binary(), "counts": pa.binary()})


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit ranks."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[: len(ranks)] = extra
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ranks that :func:`pack_ranks` packed."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    ends = np.cumsum(lengths, dtype=np.int64)
    starts = ends - lengths
    source = np.frombuffer(data, np.uint8)
    out = source[starts].astype(np.uint32)
    for k in range(1, int(lengths.max(initial=1))):
        longer = lengths > k
        out[longer] |= source[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def _planes(ids: bytes) -> bytes:
    """Byte planes of 32-bit ids: alike bytes lie together, which compresses well."""
    return np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def write_archive(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every ``text`` of ``docs`` and write the archive to ``path``.

    ``end_id`` closes each document; a null or empty text is that id alone.
    Rows that share a ``doc_id`` are all kept, side by side; those without
    one come first.  Other columns are ignored."""
    spark = docs.sparkSession
    tokenizer = share_tokenizer(spark, tokenizer_path)
    end = np.uint32(end_id).astype("<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total = text_encoder(tokenizer.value), np.zeros(0, np.int64)
        for b in batches:
            for at in range(0, b.num_rows, _TOGETHER):
                some = b.slice(at, _TOGETHER)
                ids = [i + end for i in encoder.encode_all(some["text"])]
                seen = np.bincount(np.frombuffer(b"".join(ids), "<u4"))
                if len(seen) > len(total):
                    seen, total = total, seen
                total[: len(seen)] += seen
                yield pa.record_batch([some["doc_id"], pa.array(map(_planes, ids), pa.binary()), pa.nulls(len(ids), pa.binary())], schema=_ENCODED)
        # The last row of a task has no document but says how often each id occurred.
        yield pa.record_batch([[None], [None], [total.tobytes()]], schema=_ENCODED)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    written = stored(texts.mapInArrow(encode, "doc_id long, planes binary, counts binary"), "token-archive")
    encoded = written.where(F.col("planes").isNotNull()).select("doc_id", "planes")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for counts in b["counts"]:
                total = np.frombuffer(counts, np.int64)
                yield pd.DataFrame({"id": np.flatnonzero(total), "n": total[total > 0]})

    counts = written.where(F.col("counts").isNotNull()).select("counts").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    ranking = counts.toPandas().sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy()
    rank_of = np.zeros(int(ranking.max(initial=0)) + 1, np.uint32)
    rank_of[ranking] = np.arange(len(ranking))
    ranks = pd.DataFrame({"rank": np.arange(len(ranking)), "id": ranking})
    spark.createDataFrame(ranks, "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    shared_ranks = spark.sparkContext.broadcast(rank_of)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, before = TaskContext.get().partitionId(), 0
        for b in batches:
            ranks = [shared_ranks.value[_from_planes(p)] for p in b["planes"]]
            packed = [pack_ranks(r) for r in ranks]
            lengths = np.fromiter(map(len, ranks), np.int64, len(ranks))
            ends = before + np.cumsum(lengths)
            before = int(ends[-1]) if len(b) else before
            yield pd.DataFrame({
                "doc_id": b["doc_id"], "n_tokens": lengths, "control": [c for c, _ in packed], "data": [d for _, d in packed],
                "shard": shard, "first": ends - lengths,
            })

    # Dealt out before packing, as finding the ranges reads all rows once more.
    ordered = encoded.withColumn("tie", F.xxhash64("planes")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    columns = "doc_id long, n_tokens long, control binary, data binary, shard long, first long"
    ordered.mapInPandas(pack, columns).write.option("compression", "zstd").parquet(f"{path}/ids")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit integers) of every document."""
    ranking = spark.read.parquet(f"{path}/ranks").toPandas().sort_values("rank")["id"].to_numpy(np.uint32)
    shared = spark.sparkContext.broadcast(ranking)
    files = spark.read.parquet(f"{path}/ids")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            ids = [shared.value[unpack_ranks(c, d, n)].astype("<u4").tobytes() for c, d, n in zip(b["control"], b["data"], b["n_tokens"], strict=True)]
            yield pd.DataFrame({"shard": b["shard"], "doc_id": b["doc_id"], "first": b["first"], "n_tokens": b["n_tokens"], "ids": ids})

    # One row per written file.
    totals = files.groupBy("shard").agg(F.sum("n_tokens").alias("n")).toPandas().sort_values("shard")
    totals["before"] = totals["n"].cumsum() - totals["n"]
    before = F.broadcast(spark.createDataFrame(totals[["shard", "before"]], "shard long, before long"))
    decoded = files.mapInPandas(decode, "shard long, doc_id long, first long, n_tokens long, ids binary")
    return decoded.join(before, "shard").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")


def document_token_checksums(spark: SparkSession, base: str) -> DataFrame:
    """Archive all documents and read back where each one's ids lie.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, which a
    training job can hold against its own reading of the archive."""
    path = run_dir(spark, "token-archive")
    write_archive(read_table(spark, base, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_archive(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


__all__ = ["document_token_checksums", "pack_ranks", "read_archive", "unpack_ranks", "write_archive"]
