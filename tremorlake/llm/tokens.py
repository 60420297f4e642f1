"""Token ids of whole texts inside executor tasks.

The tokenizers library spends most of its time on words it has seen
before.  Byte-level and word-end vocabularies never let a token span the
space before a word, so a text may be cut at every single space that a
non-space follows, and each distinct piece needs encoding only once per
Python worker.  Ids are kept as little-endian 32-bit integers.
"""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

_BEFORE_WORD = re.compile(r" (?=\S)")
_SPACE_RUN = re.compile(r" (?:\s|$)")
#: Marks that form a piece of their own after a word; an apostrophe may begin a contraction.
_MARKS = string.punctuation.replace("'", "")
_BROKEN = re.compile(r"(\S+)(\n+)(\S.*)", re.DOTALL)


def _byte_chars() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte:
    itself where it is visible, else the next free one from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


BYTE_CHARS = _byte_chars()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer's JSON (a few MB, fixed by its vocabulary) to the executors."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def words_of(text: str) -> list[str]:
    """``text`` cut at every space before a non-space, without those spaces."""
    return _BEFORE_WORD.split(text) if _SPACE_RUN.search(text) else text.split(" ")


def _is_latin(word: str) -> bool:
    return word.isalpha() and (word.isascii() or max(word) < "\u0100")


class KnownWords(dict[str, bytes]):
    """Ids of words, worked out by ``find`` when first asked for.

    At most ``most`` words are kept.  Once half as many are new, all that
    were not asked for since the last time are forgotten."""

    def __init__(self, find: Callable[[str], bytes], most: int):
        super().__init__()
        self._find, self._half, self._before = find, most // 2, {}

    def __missing__(self, word: str) -> bytes:
        ids = self._before.get(word)
        if ids is None:
            ids = self._find(word)
        if len(self) >= self._half:
            self._before = dict(self)
            self.clear()
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes whole texts exactly as ``Tokenizer.encode`` without special tokens.

    ``max_words`` bounds the worker's memory."""

    def __init__(self, tokenizer_json: str, max_words: int = 300_000):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        norm = self._tokenizer.normalizer
        self._lower = norm is not None and norm.normalize_str("A") == "a"
        self._lead = self._tokenizer.pre_tokenizer.pre_tokenize_str(" a")[-1][0][:-1]
        self._words = KnownWords(self._after_space, max_words)
        self._line_starts = KnownWords(self._after_break, max_words // 8)
        self._marks = KnownWords(self._steps, max_words // 64)
        self._breaks = KnownWords(self._break, max_words // 64)

    def _whole(self, text: str) -> bytes:
        return _pack(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _steps(self, text: str) -> bytes:
        """Ids of a text without special strings, by the tokenizer's own steps."""
        t = self._tokenizer
        if t.normalizer is not None:
            text = t.normalizer.normalize_str(text)
        return b"".join(self._piece(piece) for piece, _ in t.pre_tokenizer.pre_tokenize_str(text))

    def _piece(self, piece: str) -> bytes:
        return _pack([token.id for token in self._model.tokenize(piece)])

    def _letters(self, word: str, lead: str) -> bytes | None:
        """Ids of a run of Latin letters, which is one piece and so skips the
        normaliser and the split pattern; None for any other word."""
        if not _is_latin(word):
            return None
        if self._lower:
            word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_CHARS)
        return self._piece(lead + word)

    def _after_space(self, word: str) -> bytes:
        """Ids of a space and ``word``."""
        ids = self._letters(word, self._lead)
        if ids is None:
            ids = self._parts(word, self._words)
        return self._steps(" " + word) if ids is None else ids

    def _after_break(self, word: str) -> bytes:
        """Ids of ``word`` after a line break, less those of the break."""
        ids = self._letters(word, "")
        if ids is None:
            ids = self._parts(word, self._line_starts)
        return self._steps("\n" + word)[len(self._steps("\n")) :] if ids is None else ids

    def _parts(self, word: str, known: KnownWords) -> bytes | None:
        """Ids of a word with closing marks or with line breaks inside, from those of
        its parts; None for any other."""
        broken = _BROKEN.fullmatch(word)
        if broken:
            head, breaks, tail = broken.groups()
            return known[head] + self._breaks[breaks] + self._line_starts[tail]
        letters = word.rstrip(_MARKS)
        if len(letters) < len(word) and _is_latin(letters):
            return known[letters] + self._marks[word[len(letters) :]]
        return None

    def _break(self, breaks: str) -> bytes:
        """Ids of line breaks between two words."""
        return self._steps(f" a{breaks}a")[len(self._piece(self._lead + "a")) : -len(self._piece("a"))]

    def encode(self, text: str | None) -> bytes:
        """Little-endian 32-bit ids; none for a null or empty text."""
        if not text:
            return b""
        if any(s in text for s in self._special):
            return self._whole(text)
        first, *rest = words_of(text)
        return (self._steps(first) if first else b"") + b"".join(map(self._words.__getitem__, rest))

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """What :meth:`encode` gives for each text, in less time: a word that occurs
        often in ``texts`` is looked up once, and only runs of letters are kept for later."""
        texts = texts.fill_null("")
        split = pc.split_pattern(texts, " ")
        cut = split.flatten().dictionary_encode()
        words, places, firsts = cut.dictionary.to_pylist(), cut.indices.to_numpy().copy(), split.offsets.to_numpy()[:-1]
        ids = [self._words[w] if w.isalpha() else self._marked(w) for w in words]
        # A text's first word follows no space, so it has ids of its own.
        ids += [self._steps(words[p]) if words[p] else b"" for p in places[firsts]]
        places[firsts] = np.arange(len(words), len(ids))
        found = pa.array(ids, pa.large_binary()).take(pa.array(places))
        joined = pc.binary_join(pa.LargeListArray.from_arrays(split.offsets.cast(pa.int64()), found), pa.scalar(b"", pa.large_binary()))
        special = np.zeros(len(texts), bool)
        for s in self._special:
            special |= pc.match_substring(texts, s).to_numpy(zero_copy_only=False)
        return [self.encode(texts[i].as_py()) if own or b is None else b for i, (b, own) in enumerate(zip(joined.to_pylist(), special, strict=True))]

    def _marked(self, word: str) -> bytes | None:
        """Ids of a space and a word that is not all letters; None if white space
        follows that space, where a text must not be cut."""
        return None if not word or word[0].isspace() else self._after_space(word)


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder per Python worker, so that its known words outlive a task."""
    return TextEncoder(tokenizer_json)
