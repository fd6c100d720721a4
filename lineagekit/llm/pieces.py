"""Token ids of whole texts from the ids of their distinct pieces.

A tokenizer that first splits a text into words gives equal words equal ids. Texts are therefore
cut into pieces, each distinct piece is encoded once, and the ids of a text are gathered from a
flat array with numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

# White_Space characters, the \s of tokenizers' split patterns.
BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


class _Codes(dict):
    """Numbers pieces in order of first sight; `fresh` lists those not yet encoded."""

    def __init__(self):
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, piece: str) -> int:
        code = self[piece] = len(self)
        self.fresh.append(piece)
        return code


class PieceEncoder:
    """Encodes lists of pieces; `encode` maps distinct pieces to (flat ids, count for each piece).

    About `limit` pieces are remembered. Beyond that, those met only once since the last time are
    forgotten, or all if too many were met again; this only costs time. `within` is an encoder that
    `encode` itself uses.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 limit: int = 400_000, within: PieceEncoder | None = None):
        self.encode, self.limit, self.within = encode, limit, within
        self._forget()

    def _forget(self) -> None:
        self.codes = _Codes()
        self.store = np.empty(0, np.int32)
        self.counts = np.empty(0, np.int64)
        self.starts = np.empty(0, np.int64)
        self.met = np.empty(0, np.int64)

    def _forget_rare(self) -> None:
        kept = np.flatnonzero(self.met > 1)
        if len(kept) > self.limit // 2:
            return self._forget()
        pieces, ids, counts = list(self.codes), self._ids(kept), self.counts[kept]
        self.codes = _Codes()
        self.codes.update((pieces[k], n) for n, k in enumerate(kept.tolist()))
        self._remember(ids, counts, fresh=True)

    def rest(self) -> None:
        """Keep only pieces met again, as at the limit, and give unused memory back.

        Worker processes outlive their tasks, so call this at the end of each: other work follows there.
        """
        self._forget_rare()
        if self.within:
            self.within.rest()
        pa.default_memory_pool().release_unused()

    def _remember(self, ids: np.ndarray, counts: np.ndarray, fresh: bool = False) -> None:
        self.store = ids if fresh else np.concatenate([self.store, ids.astype(np.int32)])
        self.counts = counts if fresh else np.concatenate([self.counts, counts])
        self.starts = np.cumsum(self.counts) - self.counts
        # Pieces that were kept must be met again to be kept once more.
        self.met = np.ones(len(counts), np.int64) if fresh else np.append(self.met, np.zeros(len(counts), np.int64))

    def _ids(self, code: np.ndarray) -> np.ndarray:
        counts = self.counts[code]
        at = np.repeat(self.starts[code] - np.cumsum(counts) + counts, counts)
        at += np.arange(len(at))
        return self.store[at]

    def _codes_of(self, pieces: Iterable[str], n: int) -> np.ndarray:
        """Numbers of `n` pieces, which are encoded if they are new."""
        if len(self.codes) > self.limit:
            self._forget_rare()
        code = np.fromiter(map(self.codes.__getitem__, pieces), np.int64, n)
        if self.codes.fresh:
            self._remember(*self.encode(self.codes.fresh))
            self.codes.fresh = []
        self.met += np.bincount(code, minlength=len(self.met))
        return code

    def __call__(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The ids of each text, given as its pieces in order."""
        return self._cut(*self.flat_ids(texts))

    def split_texts(self, texts: pa.ListArray) -> list[np.ndarray]:
        """The ids of each text, given as its pieces in order; each distinct piece is looked up once."""
        pieces = texts.flatten().dictionary_encode()
        code = self._codes_of(pieces.dictionary.to_numpy(zero_copy_only=False), len(pieces.dictionary))
        return self._cut(*self._gather(code[pieces.indices.to_numpy()], texts.value_lengths().to_numpy()))

    def flat_ids(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each text."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        return self._gather(self._codes_of(chain.from_iterable(texts), int(sizes.sum())), sizes)

    def _gather(self, code: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ends = np.cumsum(self.counts[code])
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(sizes)])]
        return self._ids(code), np.diff(bounds)

    @staticmethod
    def _cut(ids: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum(counts)
        return [ids[a:b] for a, b in zip(ends - counts, ends)]


def in_blocks(texts: list[str], chars: int = 2_000_000) -> Iterator[list[str]]:
    """Consecutive texts of about `chars` characters together, to bound memory."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block
