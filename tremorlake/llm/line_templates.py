"""Line deduplication by log templates.

Lines that documents share often differ in a date, a number or a name.  As
in log parsing, a tree of fixed depth sorts lines by their number of tokens
and their first tokens; below each leaf, lines whose tokens agree in most
places share a template, and the places where they differ become variable
fields.  A template found in several documents stays in the one with the
smallest ``doc_id`` and is dropped from the others.

Tokens with a digit are fields from the start, but only in lines that words
make recognisable.  Rows of a table, prices and readings are mostly numbers,
which are their content; such lines recur only if they are equal.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.llm.compression import compressed, restored
from tremorlake.llm.store import stored
from tremorlake.sources.tables import read_table

_FIELD = re.compile(rb"[^ \t\v\f\r\n]*[0-9][^ \t\v\f\r\n]*")
_LETTER = re.compile(r"[^\W\d_]")
#: Begins the code of a line that recurs only if it is equal; no token has one.
_LITERAL = b"\n"
_LEADING = 3
#: Words that a line needs for each of its tokens with a digit, for these to be fields.
_WORDS_A_FIELD = 2
#: Lines that one task merges before it passes them on.
_MERGED = 200_000
_NO_ID = 2**63 - 1


def _has_template(tokens: list[bytes], min_words: int) -> bool:
    """Whether enough words remain in a line beside its fields."""
    fields = tokens.count(b"0")
    if not fields:
        return True
    needed = max(min_words, _WORDS_A_FIELD * fields)
    if len(tokens) - fields < needed:
        return False
    # Most words are plain ASCII; only lines that these don't settle need a closer look.
    if sum(map(bytes.isalpha, tokens)) >= needed:
        return True
    return sum(_LETTER.search(t.decode()) is not None for t in tokens) >= needed


def line_codes(text: str | None, min_tokens: int) -> list[tuple[int, bytes]]:
    """Number and code of every line of at least ``min_tokens`` tokens.

    A code is the line's tokens with single spaces between them; those with a
    digit are written ``0``.  A line with fewer than ``min_tokens`` words, or too
    few for its numbers, keeps all its tokens and begins with a line break."""
    out = []
    written = (text or "").encode()
    own: list[bytes] = []
    for n, line in enumerate(_FIELD.sub(b"0", written).split(b"\n")):
        tokens = line.split()
        if len(tokens) < min_tokens:
            continue
        if _has_template(tokens, min_tokens):
            out.append((n, b" ".join(tokens)))
        else:
            own = own or written.split(b"\n")
            out.append((n, _LITERAL + b" ".join(own[n].split())))
    return out


class LeafTemplates:
    """Templates of lines of one length that begin alike.

    Lines join a template if they agree with it in a share of ``alike`` of
    their tokens, fields not counted."""

    def __init__(self, tokens: int, alike: float):
        self._apart = 1 - alike
        self._differ = int(tokens * self._apart + 1e-9)
        # Lines that differ in k places agree in one of any k + 1.
        self._probes = range(max(0, min(_LEADING, tokens - self._differ - 1)), tokens)[: self._differ + 1]
        self._by_token: dict[tuple[int, int], list[int]] = defaultdict(list)
        # Tokens are numbered as they turn up; a field is number 0.
        self._numbers: dict[bytes, int] = {b"0": 0}
        self.templates: list[np.ndarray] = []
        self._fields: list[np.ndarray] = []

    def add(self, tokens: list[bytes]) -> int:
        """The template that a line joins, or its own if none is close."""
        numbers = self._numbers
        line = np.array([numbers.setdefault(t, len(numbers)) for t in tokens])
        differ = int((len(line) - tokens.count(b"0")) * self._apart + 1e-9)
        seen = set()
        for p in self._probes:
            for k in self._by_token[p, int(line[p])]:
                if k not in seen:
                    seen.add(k)
                    apart = (self.templates[k] != line) | self._fields[k]
                    if apart.sum() <= differ:
                        self._fields[k] = apart
                        return k
        k = len(self.templates)
        self.templates.append(line)
        self._fields.append(np.zeros(len(line), bool))
        for p in self._probes:
            self._by_token[p, int(line[p])].append(k)
        return k


def _merge_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Smallest and largest ``id`` of each line of a partition."""
    lines: dict[bytes, tuple[int, int]] = {}

    def frame() -> pd.DataFrame:
        out = pd.DataFrame([(c, *ids) for c, ids in lines.items()], columns=["code", "first", "last"])
        lines.clear()
        return out

    for b in batches:
        for code, first, last in zip(b["code"], b["first"], b["last"], strict=True):
            old = lines.get(code)
            lines[code] = (first, last) if old is None else (min(old[0], first), max(old[1], last))
        if len(lines) > _MERGED:
            yield frame()
    yield frame()


def _recurring(rows: Iterator[tuple[int, bytes, int, int]], alike: float) -> Iterator[tuple[bytes, int]]:
    """Lines whose template several documents have, with the first of these."""
    for _, leaf in groupby(rows, key=lambda r: r[0]):
        found: dict[bytes | tuple[int, int], list] = {}
        tree: dict[int, LeafTemplates] = {}
        for _, code, first, last in leaf:
            if code.startswith(_LITERAL):
                key = code
            else:
                tokens = code.split(b" ")
                if len(tokens) not in tree:
                    tree[len(tokens)] = LeafTemplates(len(tokens), alike)
                key = len(tokens), tree[len(tokens)].add(tokens)
            template = found.setdefault(key, [first, last, set()])
            template[0], template[1] = min(template[0], first), max(template[1], last)
            template[2].add(code)
        for first, last, codes in found.values():
            if first != last:
                yield from ((code, first) for code in codes)


def drop_recurring_lines(docs: DataFrame, min_tokens: int = 3, alike: float = 0.8) -> DataFrame:
    """``doc_id``, ``text`` without the lines that an earlier document has,
    ``n_lines`` (before) and ``n_dropped`` for every row.

    Lines of fewer than ``min_tokens`` tokens stay.  A null text stays null.
    Rows without a ``doc_id`` come after all others; rows equal in id and
    text are treated alike.  Other columns are ignored."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    keyed = texts.withColumns({"id": F.coalesce("doc_id", F.lit(_NO_ID)), "key": F.xxhash64("text")})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [(i, k, *line) for i, k, t in zip(b["id"], b["key"], b["text"], strict=True) for line in line_codes(t, min_tokens)]
            yield pd.DataFrame(rows, columns=["id", "key", "line", "code"])

    lines = stored(keyed.select("id", "key", "text").mapInPandas(read, "id long, key long, line int, code binary"), "line-templates")
    merged = lines.select("code", F.col("id").alias("first"), F.col("id").alias("last")).mapInPandas(_merge_copies, "code binary, first long, last long")

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for b in batches for r in zip(b["leaf"], b["code"], b["first"], b["last"], strict=True))
        found = _recurring(rows, alike)
        while some := list(islice(found, 50_000)):
            yield pd.DataFrame(some, columns=["code", "stays"])

    # Lines of one leaf have as many spaces and begin with the same tokens; a literal line is alone.
    line = F.col("code").cast("string")
    beginning = F.when(line.startswith(_LITERAL.decode()), line).otherwise(F.substring_index(line, " ", _LEADING))
    leaf = F.xxhash64(F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))), beginning)
    leaves = merged.withColumn("leaf", leaf).repartition("leaf").sortWithinPartitions("leaf", "code").select("leaf", "code", "first", "last")
    stays = leaves.mapInPandas(match, "code binary, stays long").select(F.xxhash64("code").alias("code"), "stays")
    repeats = lines.select("id", "key", "line", F.xxhash64("code").alias("code")).join(stays, "code").where(F.col("id") != F.col("stays"))
    dropped = repeats.groupBy("id", "key").agg(F.collect_set("line").alias("dropped"))

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for text, numbers in zip(map(restored, b["packed"]), b["dropped"], strict=True):
                old = [] if text is None else text.split("\n")
                gone = set() if numbers is None else set(numbers)
                rows.append((None if text is None else "\n".join(x for n, x in enumerate(old) if n not in gone), len(old), len(gone)))
            out = pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])
            out.insert(0, "doc_id", b["doc_id"].to_numpy())
            yield out

    # Whole texts move to where their dropped lines are known, so they travel compressed.
    packed = keyed.select("id", "key", "doc_id", compressed("text").alias("packed"))
    marked = packed.join(dropped, ["id", "key"], "left").select("doc_id", "packed", "dropped")
    return marked.mapInPandas(rewrite, "doc_id long, text string, n_lines long, n_dropped long")


def documents_without_shared_lines(spark: SparkSession, base: str) -> DataFrame:
    """All documents, each recurring line template kept in one of them only."""
    return drop_recurring_lines(read_table(spark, base, "documents"))
