"""From raw documents to packed training sequences.

Each stage works on all documents that the one before kept: documents of
low quality go, then exact copies, then near copies, and what is left is
packed into sequences of 2,048 tokens.  Stages hand over through Parquet in
the shared folder, so any of them can be run again alone.

In every stage a null text counts as empty, texts are read whole, extra
columns are passed on whatever their names, and an empty table gives an
empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.llm.exact_dedup import drop_copies
from tremorlake.llm.packing import pack_documents
from tremorlake.llm.quality import GOOD_FROM, fit_quality, quality_score
from tremorlake.llm.simhash import drop_near_duplicates
from tremorlake.llm.store import stored
from tremorlake.llm.tokens import tokenizer_file
from tremorlake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    Only the text decides, so repeated rows stay or go together.  Empty texts
    get the score that the model starts from."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(spark, model, F.col("text")) >= GOOD_FROM)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text but for white space.

    The longest stays, then the one with the smallest ``doc_id``; one without
    a ``doc_id`` only if no other is as long.  All empty texts are one group."""
    return drop_copies(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies.

    The smallest ``doc_id`` stays; rows without one stay only if their whole
    group has none.  All empty texts are one group."""
    return drop_near_duplicates(docs, words=3, max_bits=3)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences.

    Every row is packed, repeated ones too; an empty text is one end token."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, length=2048)


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_first_copies),
    ("near copies", keep_distinct),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packing."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
