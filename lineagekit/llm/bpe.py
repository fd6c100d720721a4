"""Byte-level BPE encoding and decoding in batched numpy merge rounds."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

from lineagekit.llm.pieces import BLANK, PieceEncoder, in_blocks

# A run of non-blanks with the blank before it, or the blanks between runs.
RUNS = re.compile(f" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
# The published split pattern of byte-level BPE, for one run.
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{BLANK}\p{{L}}\p{{N}}]+|[{BLANK}]+")
NEVER = np.iinfo(np.int64).max
CHARS = 1_000_000  # characters, about, encoded at once: merge rounds take some 60 bytes for each


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, mapped to the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class BytePairs:
    """A vocabulary file as arrays: pair keys in sorted order with their rank and merged id."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        vocab, letters = data["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        self.width = max([*vocab.values(), *self.special.values()]) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in merges], np.int64)
        self.rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank]
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)[self.rank]
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.of_byte[byte] = vocab[letter]
        strings = [b""] * self.width
        for token, number in vocab.items():
            strings[number] = bytes(letters[c] for c in token) if all(c in letters for c in token) \
                else token.encode()
        for token, number in self.special.items():
            strings[number] = token.encode()
        self.sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(strings), np.uint8)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one flat array, and the number of ids of each word.

        In each round every unfinished word merges all occurrences of its lowest-rank pair, left to
        right; a word without a known pair is finished and leaves the arrays.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        done_symbols, done_words = [], []
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            pair = symbols[:-1] * self.width + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            known = (self.keys[at] == pair) & (word[1:] == word[:-1])
            rank = np.append(np.where(known, self.rank[at], NEVER), NEVER)
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(word)))
            open_ = lowest < NEVER
            take = np.flatnonzero((rank == lowest) & open_)
            # In a run such as "aaa" only every other pair can merge.
            run = np.diff(take, prepend=-2) != 1
            since = np.arange(len(take)) - np.maximum.accumulate(np.where(run, np.arange(len(take)), 0))
            take = take[since % 2 == 0]
            symbols[take] = self.merged[at[take]]
            keep = open_.copy()
            keep[take + 1] = False
            done_symbols.append(symbols[~open_])
            done_words.append(word[~open_])
            symbols, word = symbols[keep], word[keep]
        if not done_words:
            return np.empty(0, np.int64), sizes
        word = np.concatenate(done_words)
        return (np.concatenate(done_symbols)[np.argsort(word, kind="stable")],
                np.bincount(word, minlength=len(words)))

    def encode_runs(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of runs; a run that is a special token's string has that token's id."""
        split = [[r] if r in self.special else WORDS.findall(r) for r in runs]
        ids, counts = self.merge([w.encode("utf-8", "replace") for ws in split for w in ws])
        if self.special:
            which = np.array([self.special.get(w, -1) for ws in split for w in ws], np.int64)
            if (which >= 0).any():
                owner = np.repeat(np.arange(len(counts)), counts)
                first = np.diff(owner, prepend=-1) > 0
                keep = first | (which[owner] < 0)
                ids = np.where(which[owner] >= 0, which[owner], ids)[keep]
                counts = np.where(which >= 0, 1, counts)
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        total = np.concatenate([[0], np.cumsum(counts)])
        ends = np.cumsum(sizes)
        return ids, total[ends] - total[ends - sizes]

    def runs(self, text: str) -> list[str]:
        """Runs of a text; special tokens' strings are cut out first, longest first."""
        if not any(token in text for token in self.special):
            return RUNS.findall(text)
        names = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        return [run for part in re.split(f"({names})", text)
                for run in ([part] if part in self.special else RUNS.findall(part))]

    def decode(self, ids: np.ndarray) -> str:
        sizes = self.sizes[ids]
        at = np.repeat(self.starts[ids] - np.cumsum(sizes) + sizes, sizes)
        at += np.arange(len(at))
        return self.bytes[at].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _encoder(path: str) -> tuple[BytePairs, PieceEncoder]:
    """One vocabulary and its remembered runs serve all tasks of a worker process."""
    pairs = BytePairs(path)
    return pairs, PieceEncoder(pairs.encode_runs)


def _with_column(df: DataFrame, name: str, kind: DataType) -> StructType:
    return StructType([*(f for f in df.schema if f.name != name), StructField(name, kind)])


def encode(df: DataFrame, vocabulary_path: str, text: str = "text", to: str = "ids") -> DataFrame:
    """`df` with the ids of each whole text in column `to`, an array of integers.

    Null and empty texts have no ids. Strings of special tokens in a text become their ids. Rows are
    neither dropped nor merged; other columns stay, and one named `to` is replaced.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, ids_of = _encoder(vocabulary_path)
        for batch in batches:
            at = 0
            for block in in_blocks([t or "" for t in batch.column(text).to_pylist()], CHARS):
                ids = ids_of([pairs.runs(t) for t in block])
                ends = np.cumsum([0, *map(len, ids)])
                column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                part = batch.slice(at, len(block))
                at += len(block)
                yield _replaced(part, to, column)

    return df.mapInArrow(run, _with_column(df, to, ArrayType(IntegerType())))


def decode(df: DataFrame, vocabulary_path: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """`df` with the text of each array of ids in column `to`; no or null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, _ = _encoder(vocabulary_path)
        for batch in batches:
            column = batch.column(ids)
            texts = [pairs.decode(np.asarray(x.values if x.is_valid else [], np.int64)) for x in column]
            yield _replaced(batch, to, pa.array(texts, pa.string()))

    return df.mapInArrow(run, _with_column(df, to, StringType()))


def _replaced(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    kept = [k for k, n in enumerate(batch.schema.names) if n != name]
    return pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), column],
                                      names=[*(batch.schema.names[k] for k in kept), name])
