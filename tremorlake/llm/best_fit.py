"""Packing whole documents into as few sequences as possible.

Documents are dealt out to partitions, and each packs its own by best-fit
decreasing: the longest first, each into the fullest sequence with room.
Whether that was good enough is then known, not guessed.  Dual-feasible
functions map lengths to weights such that no sequence can hold more than
weight one, so the total weight is a lower bound on the sequences needed.  A
partition that meets its bound is done, but for its emptiest sequence.  The
others exchange all their documents, and what was left over elsewhere, and
pack them again, for as long as that saves sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.llm.store import stored
from tremorlake.llm.tokens import share_tokenizer, text_encoder, tokenizer_file
from tremorlake.sources.tables import read_table

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED = _PIECES + ", part int, sequence long, offset long, sequences long, bound long, emptiest boolean"
#: The steps of the rounding weights: lengths count in whole shares of 1/(k + 1).
_STEPS = range(1, 65)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences of ``capacity`` that ``lengths`` need."""
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    width = np.arange(capacity + 1)
    number, tokens = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(counts * width))
    # Lengths under a limit weigh nothing, and those that leave less room than it weigh a whole sequence.
    limit = np.arange(capacity // 2 + 1)
    whole = number[-1] - number[capacity - limit + 1]
    best = int((whole + -(-(tokens[capacity - limit + 1] - tokens[limit]) // capacity)).max())
    for k in _STEPS:
        shares, over = np.divmod((k + 1) * width, capacity)
        # An exact share keeps its size; any other is rounded down and counts in k-ths.
        weight = np.where(over == 0, shares * k, shares * (k + 1))
        best = max(best, -(-int((counts * weight).sum()) // (k * (k + 1))))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each of ``lengths``, by best-fit decreasing."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    # Open sequences by the room they have left, and one bit for each room that occurs.
    open_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        sequence[k], offset[k] = chosen, capacity - room
        open_by_room[room - length].append(chosen)
        rooms |= 1 << (room - length)
    return sequence, offset


def _packed(pieces: DataFrame, pieces_a_part: int, capacity: int, turn: int) -> DataFrame:
    """``pieces`` dealt out to parts, each packed on its own, with the sequences
    that its part took, the fewest it could take, and which is its emptiest."""

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        # The same rows in any order give the same packing.
        part = part.sort_values(["length", "doc_id", "start", "ids_crc32"], ascending=False, ignore_index=True)
        lengths = part["length"].to_numpy()
        sequence, offset = best_fit(lengths, capacity)
        full = np.bincount(sequence, lengths)
        return part.assign(sequence=sequence, offset=offset, sequences=len(full), bound=fewest_sequences(lengths, capacity), emptiest=sequence == full.argmin())

    parts = max(1, -(-pieces.count() // pieces_a_part))
    tasks = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Dealt out at random, as repeated rows must not meet in one part.
    dealt = pieces.withColumn("part", (F.rand(seed=turn) * parts).cast("int")).repartition(tasks, "part")
    number = F.lit(turn).cast("long") * 2**56 + F.col("part").cast("long") * 2**24 + F.col("sequence")
    return stored(dealt.groupBy("part").applyInPandas(pack, _PLACED).withColumn("sequence_id", number), "best-fit")


def pack_pieces(pieces: DataFrame, capacity: int, pieces_a_part: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (a stored table with the
    columns of ``_PIECES``), each at most ``capacity`` long.

    A part packs about ``pieces_a_part``.  Those that miss their lower bound
    pass on all their pieces, the others those of their emptiest sequence.
    What is passed on is dealt out and packed again, until that saves nothing."""
    packed, done, turn = _packed(pieces, pieces_a_part, capacity, 0), [], 0
    while packed.select("part").distinct().limit(2).count() > 1:
        passed_on = (F.col("sequences") > F.col("bound")) | F.col("emptiest")
        turn += 1
        again = _packed(packed.where(passed_on).select(*pieces.columns), pieces_a_part, capacity, turn)
        if _sequences(again) >= _sequences(packed.where(passed_on)):
            break
        done.append(packed.where(~passed_on))
        packed = again
    for earlier in done:
        packed = packed.unionByName(earlier)
    return packed.select(*pieces.columns, "sequence_id", "offset")


def _sequences(packed: DataFrame) -> int:
    # Every sequence has one piece at its beginning.
    return packed.where("offset = 0").count()


def pack_whole_documents(docs: DataFrame, tokenizer_path: str, end_id: int, length: int) -> DataFrame:
    """Place all documents in sequences of at most ``length`` tokens, cutting only longer ones.

    A document is its ids and ``end_id``; a null or empty text is ``end_id``
    alone.  Returns one row per piece: ``doc_id``, ``piece`` (from 0),
    ``start`` (its document's ids before it), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.  Repeated rows are documents of their own;
    other columns are ignored."""
    tokenizer = share_tokenizer(docs.sparkSession, tokenizer_path)
    end = np.uint32(end_id).astype("<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer.value)
        for b in batches:
            rows = []
            for doc_id, text in zip(b["doc_id"].astype("Int64"), b["text"], strict=True):
                ids = encoder.encode(text) + end
                for k, at in enumerate(range(0, len(ids), 4 * length)):
                    piece = ids[at : at + 4 * length]
                    rows.append((doc_id, k, at // 4, len(piece) // 4, zlib.crc32(piece)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return pack_pieces(stored(texts.mapInPandas(cut, _PIECES), "best-fit-pieces"), length)


def documents_in_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents, whole where they fit, in sequences of 4,096 tokens."""
    return pack_whole_documents(read_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1, length=4096)
