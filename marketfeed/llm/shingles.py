"""Word shingles of a text as sorted 64-bit fingerprints, computed on whole byte arrays."""

from __future__ import annotations

import numpy as np

MASK = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15 | 1
_rng = np.random.Generator(np.random.PCG64(20250201))
#: One random 64-bit value per byte, so that the polynomial below mixes well.
BYTE_VALUES = _rng.integers(0, MASK, 256, dtype=np.uint64, endpoint=True)
#: A-Z become a-z, and every white space character becomes a blank.
FOLD = bytes(32 if 9 <= c <= 13 else c + 32 if 65 <= c <= 90 else c for c in range(256))

#: Texts are handled together up to so many bytes, which fit a processor's cache.
GROUP_BYTES = 1 << 17


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse, modulo 2^64."""
    row = lambda base: np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)]))
    return row(BASE), row(pow(BASE, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingle_sets(texts: list[bytes | None], k: int = 5) -> list[np.ndarray]:
    """The distinct k-word shingles of each UTF-8 text, as sorted fingerprints.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. A text of
    fewer than k words has its whole word sequence as one shingle. A text that is null or has no
    words has none.
    """
    out: list[np.ndarray] = []
    group, held = [], 0
    for text in texts:
        group.append(text or b"")
        held += len(group[-1])
        if held >= GROUP_BYTES:
            out += _shingle_group(group, k)
            group, held = [], 0
    return out + _shingle_group(group, k) if group else out


def _shingle_group(texts: list[bytes], k: int) -> list[np.ndarray]:
    chars = np.frombuffer(b" ".join([b"", *texts, b""]).translate(FOLD), np.uint8)
    blank = chars == 32
    begins = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    n = len(begins)
    if not n:
        return [np.empty(0, np.uint64) for _ in texts]
    # Words before the end of each text, and the text of each word.
    before = np.searchsorted(begins, np.cumsum([len(t) + 1 for t in texts]) + 1)
    counts = np.diff(before, prepend=0)
    # Runs of white space shrink to one blank, so that words alone decide on a shingle.
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    keep[0] = False
    chars = chars[keep]
    ends = np.flatnonzero(chars == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    power, inverse = powers(len(chars) + 1)
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[chars] * power[:-1], out=sums[1:])
    sizes = np.minimum(counts, k)
    windows = np.where(counts > 0, counts - sizes + 1, 0)
    cuts = np.cumsum(windows)
    first = np.arange(cuts[-1]) + np.repeat(before - counts - (cuts - windows), windows)
    last = first + np.repeat(sizes, windows) - 1
    hashes = mix((sums[ends[last]] - sums[starts[first]]) * inverse[starts[first]])
    out = []
    for part in np.split(hashes, cuts[:-1]):
        part.sort()
        out.append(part[np.concatenate([[True], part[1:] != part[:-1]])] if len(part) > 1 else part)
    return out
