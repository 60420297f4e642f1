"""Byte-pair encoding by a deterministic automaton over tokens.

The automaton reads tokens and accepts exactly the sequences that applying
the merges in order would produce.  It starts as one state that every byte
leads back to.  Each merge (a, b) -> c then adds one gadget: the state
after ``a`` loses its arc ``b``, every state with an arc ``a`` gets an arc
``c``, and the state after ``c`` is a copy of the one after ``b``.

Written out, the table would have a cell for every pair of tokens.  It is
kept as the gadgets themselves, and a cell is worked out from them, once,
when a word first needs it.  A word has exactly one accepted path; it is
found from the longest arcs first.  Decoding writes the arcs' labels.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.llm.tokens import BYTE_CHARS, share_tokenizer, tokenizer_file, words_of
from tremorlake.sources.tables import read_table

#: How byte-level vocabularies split a text before merging: a published pattern.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_LAST = 2**62


class MergeAutomaton:
    """The automaton of an ordered list of merges of byte strings."""

    def __init__(self, merges: list[tuple[bytes, bytes]], ids: dict[bytes, int]):
        self._ids = ids
        self.labels = {i: label for label, i in ids.items()}
        self._longest = max(map(len, ids))
        #: The merge that made a token (-1: a byte) and its two parts.
        self._made = {ids[bytes([b])]: -1 for b in range(256)}
        self._parts: dict[int, tuple[int, int]] = {}
        #: When the state after the first token lost the arc of the second.
        self._lost: dict[tuple[int, int], int] = {}
        self._arcs: dict[tuple[int, int], bool] = {}
        for at, (a, b) in enumerate(merges):
            self._add_gadget(at, ids[a], ids[b], ids[a + b])

    def _add_gadget(self, at: int, a: int, b: int, c: int) -> None:
        self._lost.setdefault((a, b), at)
        if c not in self._made:
            self._made[c], self._parts[c] = at, (a, b)
        if a == b:
            # Of three in a row the first two merge, so the pair never follows a single one.
            self._lost.setdefault((a, c), at)

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow the token that led to ``state``."""
        arc = self._arcs.get((state, token))
        if arc is None:
            arc = self._arcs[state, token] = self._resolve(state, token)
        return arc

    def _resolve(self, state: int, token: int) -> bool:
        until = _LAST
        while self._lost.get((state, token), _LAST) >= until:
            new, arc = self._made[state], self._made[token]
            if new < 0 and arc < 0:
                return True
            # The later gadget copied this cell from the state or arc it was made of.
            if new > arc:
                until, state = new, self._parts[state][1]
            else:
                until, token = arc, self._parts[token][0]
        return False

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        """The labels' ids along the one path that spells ``word``."""
        ids, arcs, longest, end = self._ids, self._arcs, self._longest, len(word)
        path, starts, dead = [], [], set()
        at, stop = 0, min(end, longest)
        while at < end:
            while stop > at:
                token = ids.get(word[at:stop])
                if token is not None and stop not in dead:
                    if not path:
                        break
                    arc = arcs.get((path[-1], token))
                    if self.has_arc(path[-1], token) if arc is None else arc:
                        break
                stop -= 1
            if stop > at:
                path.append(token)
                starts.append(at)
                at, stop = stop, min(end, stop + longest)
            else:
                # Each prefix has one path, so a place without a way on is never tried again.
                dead.add(at)
                path.pop()
                at, stop = starts.pop(), at - 1
        return tuple(path)


class AutomatonEncoder:
    """Encodes and decodes whole texts of one byte-level vocabulary."""

    def __init__(self, tokenizer_json: str, max_words: int = 700_000):
        spec = json.loads(tokenizer_json)
        to_bytes = {ord(char): byte for byte, char in BYTE_CHARS.items()}

        def raw(token: str) -> bytes:
            return token.translate(to_bytes).encode("latin-1")

        merges = [tuple(map(raw, m.split(" ") if isinstance(m, str) else m)) for m in spec["model"]["merges"]]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in added}
        self.automaton = MergeAutomaton(merges, ids)
        self._added = {content: [i] for content, i in added.items()}
        self._labels = self.automaton.labels | {i: content.encode() for content, i in added.items()}
        self._split = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self._max_words = max_words
        self._pieces: dict[str, tuple[int, ...]] = {}
        self._words: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; the vocabulary's added strings are ids of their own."""
        parts = self._split.split(text) if self._split and any(a in text for a in self._added) else [text]
        return list(chain.from_iterable(self._added.get(p) or self._plain(p) for p in parts))

    def _plain(self, text: str) -> Iterator[int]:
        # A piece never holds a space that follows something and precedes a word.
        first, *words = words_of(text)
        known = self._words
        new = {w for w in words if w not in known}
        if len(known) + len(new) > self._max_words:
            known.clear()
            self._pieces.clear()
            new = set(words)
        for word in new:
            known[word] = self._split_word(" " + word)
        return chain(self._split_word(first), chain.from_iterable(map(known.__getitem__, words)))

    def _split_word(self, word: str) -> tuple[int, ...]:
        ids = []
        for piece in PIECES.findall(word):
            path = self._pieces.get(piece)
            if path is None:
                path = self._pieces[piece] = self.automaton.encode_word(piece.encode())
            ids += path
        return tuple(ids)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self._labels.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def automaton_encoder(tokenizer_json: str) -> AutomatonEncoder:
    """One automaton per Python worker, so that its cells and words outlive a task."""
    return AutomatonEncoder(tokenizer_json)


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and the text ``decoded`` from them for every row.

    A null or empty text has no ids and decodes to an empty text.  Other
    columns are ignored."""
    return _encoded(docs, tokenizer_path, "ids array<int>, decoded string", lambda ids, text: (ids, text))


def _encoded(docs: DataFrame, tokenizer_path: str, columns: str, result) -> DataFrame:
    tokenizer = share_tokenizer(docs.sparkSession, tokenizer_path)
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = automaton_encoder(tokenizer.value)
        for b in batches:
            rows = []
            for text in b["text"]:
                ids = encoder.encode(text or "")
                rows.append(result(ids, encoder.decode(ids)))
            out = pd.DataFrame(rows, columns=names)
            out.insert(0, "doc_id", b["doc_id"].to_numpy())
            yield out

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInPandas(run, f"doc_id long, {columns}")


#: Ids as text, each written once.
_decimal = lru_cache(maxsize=None)(str)


def _digests(ids: list[int], text: str) -> tuple[int, str, str]:
    return len(ids), hashlib.sha256(",".join(map(_decimal, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()


def document_token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by commas) and ``decoded_sha256``; two systems that tokenise alike
    agree in all three."""
    return _encoded(
        read_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"),
        "n_tokens long, ids_sha256 string, decoded_sha256 string", _digests,
    )
