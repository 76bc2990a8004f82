"""Token ids of texts, through the tokenizers library and a cache of encoded words."""

from __future__ import annotations

import os
import re
import string
import struct

import numpy as np

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

from tokenizers import Tokenizer

TOKENIZER = "byte_bpe_50k.json"
#: Encoded words in each of the two generations that a Python worker keeps, about 200 bytes each.
CACHE_WORDS = 600_000
_GROUP = 400
_FEED = 198
_FEED_BYTES = _FEED.to_bytes(4, "little")
#: Byte-level vocabularies spell a byte as a visible character: itself where it is one, else the next one from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_SPELLING = {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
_INSIDE_SPACE = re.compile(r"\s\n(?:\s|\Z)")


def tokenizer_path(folder: str | None = None) -> str:
    """Path of the byte-level BPE vocabulary; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


class WordEncoder:
    """Encode texts to little-endian 32-bit ids.

    The vocabulary's split pattern starts a new token at a space or line feed, unless white space stands on both
    sides of it.  Such texts are encoded whole, as are those that spell out a token added to the vocabulary, such as
    <|endoftext|>, which has one id wherever it stands.  All others are encoded word by word, each with the space or
    line feed in front of it, and most words are in the cache.
    """

    _open: dict[str, WordEncoder] = {}

    def __init__(self, path: str, cached_words: int = CACHE_WORDS) -> None:
        self.cached_words = cached_words
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @classmethod
    def shared(cls, path: str, cached_words: int | None = None) -> WordEncoder:
        """The worker's encoder for a vocabulary; ``cached_words`` holds until another caller asks for a different number."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        encoder = cls._open[path]
        encoder.cached_words = CACHE_WORDS if cached_words is None else cached_words
        return encoder

    def _learn(self, words: set[str]) -> None:
        """Encode new words in groups.  A line feed between two words is a token of its own and parts them again."""
        plain, signed = [], []
        for w in words:
            stem = w.rstrip(string.punctuation)
            if len(stem) < len(w) and stem[-1:].isalnum():
                signed.append((w, stem, "\n" + w[len(stem):]))
        if signed:  # a letter or digit and the signs after it are always in different tokens
            words = words.difference([w for w, _, _ in signed])
            words |= {part for _, *parts in signed for part in parts if part not in self.words}
        for w in words:
            if w == "\n":
                self.words[w] = _FEED_BYTES
            elif w.isalpha():  # one split of the vocabulary's pattern, which the merges apply to directly
                spelt = "\u0120" + (w if w.isascii() else w.encode().decode("latin-1").translate(_SPELLING))
                ids = [token.id for token in self.model.tokenize(spelt)]
                self.words[w] = struct.pack(f"<{len(ids)}I", *ids)
            elif "\n" in w[1:] or w[-1].isspace():
                text = w if w[0] == "\n" else " " + w
                self.words[w] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
            else:
                plain.append(w)
        groups = [plain[k: k + _GROUP] for k in range(0, len(plain), _GROUP)]
        joined = ["".join([f"{w[1:]}\n" if w[0] == "\n" else f" {w}\n" for w in g]) for g in groups]
        for group, e in zip(groups, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(e.ids, dtype="<u4")
            data, start = ids.tobytes(), 0
            for w, end in zip(group, np.flatnonzero(ids == _FEED).tolist(), strict=True):
                found = data[4 * start: 4 * end]
                self.words[w] = _FEED_BYTES + found if w[0] == "\n" else found
                start = end + 1
        for w, stem, signs in signed:
            self.words[w] = self.words[stem] + self.words[signs][4:]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as bytes; null counts as empty."""
        if len(self.words) > self.cached_words:
            self.older, self.words = self.words, {}
        out: list[bytes] = [b""] * len(texts)
        split, whole, new = [], [], set()
        get = self.words.get
        for k, text in enumerate(texts):
            if not text:
                continue
            if any(token in text for token in self.added):
                whole.append(k)
                continue
            # A line feed in front makes the first word like any other; its id is dropped again below.
            text = "\n" + text
            words = text.replace("\n", " \n").split(" ")
            del words[0]
            found = list(map(get, words))
            missing = {w for w, ids in zip(words, found) if ids is None} if None in found else ()
            if "" in missing or any(w[:2].lstrip("\n")[:1].isspace() for w in missing) or (
                    ("\n\n" in text or "\n " in text or text[-1] == "\n") and _INSIDE_SPACE.search(text)):
                whole.append(k)
                continue
            new.update(missing)
            if missing:
                split.append((k, words, found))
            else:
                out[k] = b"".join(found)[4:]
        again = {w: self.older[w] for w in new if w in self.older}
        self.words |= again
        if len(again) < len(new):
            self._learn(new.difference(again))
        for k, words, found in split:
            out[k] = b"".join([get(w) if ids is None else ids for w, ids in zip(words, found)])[4:]
        for k, e in zip(whole, self.tokenizer.encode_batch_fast([texts[k] for k in whole], add_special_tokens=False)):
            out[k] = np.array(e.ids, dtype="<u4").tobytes()
        return out
