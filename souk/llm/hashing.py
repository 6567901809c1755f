"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

Texts are never turned into Python strings: one pass over the UTF-8 buffer
finds the words, and every word gets a 64-bit hash of its bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Bytes that are looked at in one go; a cut lies between words, so it changes nothing.
SLICE = 1 << 18

_RANDOM = np.random.default_rng(20260301)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
# First and last characters of the scripts written without spaces between words.
UNSPACED = [(0x0E00, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF),
            (0xF900, 0xFAFF), (0xFF66, 0xFF9F)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[32, *range(9, 14)]] = True


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


UNBASE = pow(BASE, -1, 1 << 64)
_UP, _DOWN = (powers(b, SLICE + 1) for b in (BASE, UNBASE))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each text begins and the last ends; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def character_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes with wide and no-break spaces as plain ones, and where words begin or end without a space.

    Scripts that put no spaces between words (Chinese, Japanese, Thai, Lao,
    Tibetan, Burmese, Khmer) have a word for each character."""
    if not len(data) or data.max() < 128:
        return data, np.empty(0, np.int64)
    at = np.flatnonzero((data[:-2] & 0xF0) == 0xE0)
    code = (data[at].astype(np.int32) & 15) << 12 | (data[at + 1].astype(np.int32) & 63) << 6 | data[at + 2] & 63
    alone = np.zeros(len(code), dtype=bool)
    for first, last in UNSPACED:
        alone |= (code >= first) & (code <= last)
    rare = np.flatnonzero((data[:-3] == 0xF0) & (data[1:-2] >= 0xA0))  # further Chinese characters, of four bytes
    wide, tied = at[code == 0x3000], np.flatnonzero((data[:-1] == 0xC2) & (data[1:] == 0xA0))
    if len(wide) or len(tied):
        data = data.copy()
        data[np.concatenate([wide, wide + 1, wide + 2, tied, tied + 1])] = 32
    return data, np.concatenate([at[alone], at[alone] + 3, rare, rare + 4])


def word_hashes(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z in lower case, and the number of words before each text.

    A word is a run of bytes other than space, tab, line feed, vertical tab,
    form feed and carriage return.  It also ends at each of ``cuts``."""
    apart = np.zeros(len(data) + 1, dtype=bool)  # a text or a cut word begins here
    apart[offsets] = True
    if cuts is not None:
        apart[cuts] = True
    inside = ~_WHITE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1] | apart[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | apart[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        begin = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, begin + SLICE, side="right")))
        span = data[begin:ends[upto - 1]]
        up, down = _UP, _DOWN
        if len(span) > SLICE:  # one word longer than a slice
            up, down = (powers(b, len(span) + 1) for b in (BASE, UNBASE))
        sums = np.zeros(len(span) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[_LOWER[span]] * up[:len(span)], out=sums[1:])
        a, b = starts[done:upto] - begin, ends[done:upto] - begin
        hashes[done:upto] = mix((sums[b] - sums[a]) * down[a])
        done = upto
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words, and where each text's begin.

    A text of fewer words, but not none, has its whole word sequence as its one shingle."""
    hashes, first = word_hashes(*utf8(texts))
    runs = np.zeros(len(hashes) + words, dtype=np.uint64)
    for k in range(words):
        runs[:len(hashes)] = runs[:len(hashes)] * np.uint64(BASE)
        runs[:len(hashes) - k] += hashes[k:]
    counts = np.diff(first)
    sets = []
    for begin, count in zip(first, counts):
        if count >= words:
            sets.append(np.unique(mix(runs[begin:begin + count - words + 1])))
        else:
            whole = np.uint64(count)
            with np.errstate(over="ignore"):
                for h in hashes[begin:begin + count]:
                    whole = whole * np.uint64(BASE) + h
            sets.append(mix(np.array([whole] if count else [], dtype=np.uint64)))
    return (np.concatenate(sets) if sets else np.empty(0, np.uint64),
            np.concatenate([[0], np.cumsum([len(x) for x in sets], dtype=np.int64)]).astype(np.int64))
