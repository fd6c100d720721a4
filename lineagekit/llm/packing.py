"""Packing documents into training sequences by power-of-two decomposition.

A document's token count is written as a sum of powers of two, and the document is cut into pieces
of these lengths (pieces of the longest length repeat). Each piece is a sequence of its own, and
pieces of one length form a bucket from which equal-shaped batches are drawn: no sequence crosses
documents, and nothing is padded.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineagekit.llm.pieces import BLANK, PieceEncoder, in_blocks

# The split pattern of tokenizer files with end-of-word tokens: the parts of a normalised word.
PARTS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{BLANK}\p{{L}}\p{{N}}]+")


def piece_lengths(n: int, longest: int) -> list[int]:
    """Powers of two that sum to `n`, none above `longest` (itself a power of two), largest first."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1)
                                         if rest >> b & 1]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> PieceEncoder:
    """Encodes blank-separated words with a BPE tokenizer file whose tokens mark the ends of words.

    Unseen words are normalised and split as the file says; their distinct parts are encoded in one
    text, and an end-of-word token closes the ids of each part. One encoder serves all tasks of a
    worker process.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer, plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
    for t in (tokenizer, plain):
        t.no_truncation()
        t.no_padding()
    normalize, special = plain.normalizer.normalize_str, [
        t.content for t in plain.get_added_tokens_decoder().values()]
    plain.normalizer = None
    closes = np.zeros(plain.get_vocab_size(), bool)
    closes[[i for token, i in plain.get_vocab().items() if token.endswith("</w>")]] = True

    def encode_parts(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        texts = [" ".join(parts[k:k + 2000]) for k in range(0, len(parts), 2000)]
        found = plain.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.int32) for e in found])
        return ids, np.diff(np.flatnonzero(closes[ids]), prepend=-1)

    part_ids = PieceEncoder(encode_parts)

    letters = "".join(map(chr, range(33, 127)))
    lowers = normalize(letters) == letters.lower()

    def normalized(words: list[str]) -> list[str]:
        found = normalize(" ".join(words)).split(" ") if words else []
        # Other white space inside words changes their number.
        return found if len(found) == len(words) else list(map(normalize, words))

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = " ".join(words)
        whole = [k for k, w in enumerate(words) if any(s in w for s in special)] if any(s in joined for s in special) else []
        if lowers:  # ASCII words need no more than lower case
            others = iter(normalized([w for w in words if not w.isascii()]))
            plain_words = [w.lower() if w.isascii() else next(others) for w in words]
        else:
            plain_words = normalized(words)
        parts = [[w] if w.isalpha() else PARTS.findall(w) for w in plain_words]
        if not whole:
            return part_ids.flat_ids(parts)
        ids = part_ids(parts)
        for k in whole:
            ids[k] = np.array(tokenizer.encode(words[k], add_special_tokens=False).ids, np.int32)
        return np.concatenate(ids), np.fromiter(map(len, ids), np.int64, len(ids))

    return PieceEncoder(encode, within=part_ids)


def pack(docs: DataFrame, tokenizer_path: str, longest: int = 4096, end_id: int = 2) -> DataFrame:
    """One row for each piece of each document: a sequence without padding.

    `docs` has doc_id and text; other columns are ignored. Every document ends with `end_id`, so a
    null or empty text is one piece with that id alone. A repeated row gives its pieces again, as
    other sequences. An empty table gives no rows.

    Returns doc_id, start (ids of the document before the piece), length, tokens (the ids as
    little-endian unsigned 32-bit integers, as memory-mapped training files hold them), doc_tokens,
    bucket (log2 of length), sequence_id and offset (always 0).
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            doc_ids = batch.column(0)
            at = 0
            for block in in_blocks([t or "" for t in batch.column(1).to_pylist()]):
                rows, starts, lengths, totals, tokens = [], [], [], [], []
                for k, ids in enumerate(encoder.split_texts(pc.split_pattern(pa.array([t.replace("\n", " ") for t in block], pa.string()), " "))):
                    data, n, start = np.append(ids, end_id).astype("<u4").tobytes(), len(ids) + 1, 0
                    for length in piece_lengths(n, longest):
                        rows.append(at + k)
                        starts.append(start)
                        lengths.append(length)
                        totals.append(n)
                        tokens.append(data[4 * start:4 * (start + length)])
                        start += length
                at += len(block)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(tokens, pa.binary()),
                     pa.array(totals, pa.int64())],
                    names=["doc_id", "start", "length", "tokens", "doc_tokens"])
        encoder.rest()

    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, start bigint, length bigint, tokens binary, doc_tokens bigint")
    return pieces.select("*", F.log2("length").cast("int").alias("bucket"),
                         F.monotonically_increasing_id().alias("sequence_id"),
                         F.lit(0).cast("bigint").alias("offset"))
