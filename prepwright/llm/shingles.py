"""Word-shingle sets and their one-permutation MinHash signatures, in numpy.

A word is a run of characters other than ASCII white space; A-Z count as a-z.
A text's set holds its distinct five-word shingles, each as a 64-bit hash.  A
text of fewer words has one shingle, its whole word sequence; a text without
words has none.
"""

from __future__ import annotations

import numpy as np

WIDTH = 5
BINS = 128
BANDS = 32

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_U = np.uint64
_SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
_BASE = 0x9E3779B97F4A7C15
_POSITION = np.array([0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                      0xA0761D6478BD642F, 0xE7037ED1A0B428DB], dtype=_U)
_EDGES = np.arange(BINS, dtype=_U) << _U(57)
_PROBES = np.random.default_rng(20_11).integers(0, BINS, size=(BINS, 1024))
_BAND_SALT = np.arange(1, BANDS + 1, dtype=_U) * _U(0x9FB21C651E98DF25)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=_U)
    out[0] = 1
    return np.cumprod(out, dtype=_U)


_CHUNK = 1 << 16
_UP = _powers(_BASE, _CHUNK)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _CHUNK)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> _U(29))) * _U(0xA0761D6478BD642F)
    return h ^ (h >> _U(32))


def _word_hashes(data: bytes) -> np.ndarray:
    """One hash per word, from prefix sums of a polynomial modulo 2**64."""
    codes = np.frombuffer(data, dtype=np.uint8)
    edge = np.flatnonzero(np.diff(_SPACE[codes], prepend=True, append=True))
    start, end = edge[::2], edge[1::2]
    if len(codes) > len(_UP):
        up, down = _powers(_BASE, len(codes)), _powers(pow(_BASE, -1, 1 << 64), len(codes))
    else:
        up, down = _UP, _DOWN
    total = np.zeros(len(codes) + 1, dtype=_U)
    np.cumsum((codes.astype(_U) + _U(1)) * up[: len(codes)], out=total[1:])
    return _mix((total[end] - total[start]) * down[start])


def shingle_set(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles of ``width`` words, five at most."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER)
    if not data.strip():
        return np.empty(0, dtype=_U)
    words = _word_hashes(data)
    n = max(1, len(words) - width + 1)
    total = np.zeros(n, dtype=_U)
    for k in range(min(width, len(words))):
        total += words[k: k + n] * _POSITION[k]
    if len(words) < width:
        total += _U(len(words))
    return np.unique(_mix(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash of each bin; an empty bin borrows from the first filled bin of its own probe order.

    One hash per shingle serves all bins (one-permutation hashing).  The probe
    order depends on the empty bin alone, so similar sets borrow alike.
    """
    at = np.searchsorted(shingles, _EDGES)
    found = shingles[np.minimum(at, len(shingles) - 1)]
    filled = (found >> _U(57)) == np.arange(BINS, dtype=_U)
    filled &= at < len(shingles)
    empty = np.flatnonzero(~filled)
    width = 32
    while len(empty):
        hit = filled[_PROBES[empty, :width]]
        first = hit.argmax(axis=1)
        done = hit[np.arange(len(empty)), first]
        found[empty[done]] = found[_PROBES[empty[done], first[done]]]
        empty = empty[~done]
        if width == _PROBES.shape[1]:
            found[empty] = shingles[0]
            break
        width = min(width * 8, _PROBES.shape[1])
    return found


def band_keys(sig: np.ndarray) -> np.ndarray:
    """One bucket key per band of four bins; the band number is part of the key."""
    rows = sig.reshape(BANDS, BINS // BANDS)
    return _mix((rows * _POSITION[: rows.shape[1]]).sum(axis=1, dtype=_U) + _BAND_SALT).view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, percent: int = 75) -> bool:
    """Whether the shared shingles are at least ``percent`` of all shingles of both sets."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if not len(small) or 100 * len(small) < percent * len(large):
        return False
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    shared = int((large[at] == small).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)
