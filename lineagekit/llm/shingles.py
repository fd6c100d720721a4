"""Word shingles of whole texts as 64-bit hashes, computed with numpy for many texts at once."""

from __future__ import annotations

import numpy as np

SPACES = b" \t\n\v\f\r"
WORDS = 5  # words in a shingle
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Each value scrambled so that all its bits depend on all bits of the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A random value for each byte; A-Z have those of a-z.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
IS_SPACE = np.isin(np.arange(256), list(SPACES))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    space = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    length = int((ends - starts).max())
    # Within a word the byte at place k counts BASE ** k times its value; sums wrap around.
    values = BYTE_VALUES[data]
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.append(np.append(0, starts), len(data))))
    values *= powers(0x2545F4914F6CDD1D, max(length, int(place.max()) + 1))[place]
    values[space] = 0
    hashes = mixed(np.add.reduceat(values, starts) + (ends - starts).astype(np.uint64) * MULTIPLIER)
    bounds = np.cumsum([1 + len(t) for t in texts])
    return hashes, np.diff(np.searchsorted(starts, bounds, side="right"), prepend=0)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted.

    Words are what ASCII white space separates, A-Z lower-cased. A text of fewer words than a shingle
    has, has its whole sequence as one; one without words has none.
    """
    words, counts = word_hashes([t.encode("utf-8", "replace") for t in texts])
    padded = np.append(words, np.zeros(WORDS - 1, np.uint64))
    steps = powers(0xD6E8FEB86659FD93, WORDS)
    runs = mixed(sum(padded[k:len(words) + k] * steps[k] for k in range(WORDS)) + MULTIPLIER)
    sets, start = [], 0
    for n in counts:
        if n >= WORDS:
            shingles = np.sort(runs[start:start + n - WORDS + 1])
            sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
        else:
            whole = (words[start:start + n] * steps[:n]).sum(dtype=np.uint64, keepdims=True)
            sets.append(mixed(whole + np.uint64(n)) if n else np.empty(0, np.uint64))
        start += n
    return sets
