"""Word-by-word encoding gives the tokenizer's own ids for any text."""

from __future__ import annotations

from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from prepwright.llm.tokens import WordEncoder, tokenizer_path

PARTS = ["a", "Wort", "it's", "'re", " ", "  ", "\n", "\n\n", "\n\n\n", "\t", "\r\n", " ", " ", "\x1c", "\x85", "é", "漢字",
         "1234", "&&&", "...", "<|endoftext|>", "🙂", ".", "x|y"]


@cache
def _tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def _same(texts):
    got = WordEncoder.shared(tokenizer_path()).encode(texts)
    for text, ids in zip(texts, got, strict=True):
        want = _tokenizer().encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, dtype="<u4").tolist() == want, repr(text)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=9).map("".join), min_size=1, max_size=4))
def test_white_space_and_symbols(texts):
    _same(texts)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=4))
def test_any_text(texts):
    _same(texts)


def test_added_token_has_one_id():
    texts = ["<|endoftext|>", "one <|endoftext|> two", "one<|endoftext|>\n\ntwo", "one two"]
    _same(texts)
    end = _tokenizer().token_to_id("<|endoftext|>")
    assert [np.frombuffer(ids, dtype="<u4").tolist().count(end) for ids in WordEncoder.shared(tokenizer_path()).encode(texts)] == [1, 1, 1, 0]


def test_null_long_and_full_cache(monkeypatch):
    monkeypatch.setattr("prepwright.llm.tokens.CACHE_WORDS", 5)
    for k in range(4):
        _same([None, "", f"one two three{k} four five six seven", "word " * 5000, "x" * 5000])
