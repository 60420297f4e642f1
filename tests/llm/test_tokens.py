"""The word-by-word encoder against the tokenizer itself, on random strings."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tremorlake.llm.tokens import TextEncoder, tokenizer_file

# Letters with odd case rules, marks, contractions, breaks and rare spaces.
PARTS = ["a", "B", "the", "ing", "é", "ß", "İ", "日", "1", "²", "'", "'s", "'ll", "_", "*", "<", "|", ".", ",", *["\n"] * 4, "\r", "\t", *[" "] * 5, "　", " ", "́", "\x1c", "\x85", "​"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_the_tokenizer(name):
    path, rng = tokenizer_file(name), random.Random(4)
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        encoder = TextEncoder(f.read(), max_words=2000)
    for _ in range(20_000):
        text = "".join(rng.choices(PARTS, k=rng.randint(1, 12)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_texts_encoded_together_match_the_tokenizer(name):
    path, rng = tokenizer_file(name), random.Random(5)
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        encoder = TextEncoder(f.read(), max_words=2000)
    texts = ["".join(rng.choices([*PARTS, "<|endoftext|>"], k=rng.randint(0, 12))) for _ in range(20_000)]
    for some in ([None, "", " ", "  ", "a ", " a", *texts], [None, ""], []):
        expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in some]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all(pa.array(some, pa.string()))] == expected


def test_a_word_is_looked_up_once_for_many_texts():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    asked, find = [], encoder._after_space
    encoder._after_space = lambda word: asked.append(word) or find(word)
    encoder.encode_all(pa.array(["see note-7, then note-7,"] * 50))
    assert asked.count("note-7,") == 1
