"""Pieces of texts are encoded once for as long as they keep coming."""

import numpy as np
import pyarrow as pa

from lineagekit.llm.pieces import PieceEncoder


def spelling(seen):
    """Encodes a piece as the code points of its letters and notes what it was asked."""
    def encode(pieces):
        seen.extend(pieces)
        return np.array([ord(c) for p in pieces for c in p], np.int32), np.array([len(p) for p in pieces], np.int64)
    return encode


def test_common_pieces_are_remembered_when_rare_ones_are_forgotten():
    seen = []
    encoder = PieceEncoder(spelling(seen), limit=10)
    for k in range(50):
        words = ["the", f"rare{k}", "", "of", "the"]
        ids, = encoder.split_texts(pa.array([words]))
        assert "".join(map(chr, ids)) == "".join(words)
    assert seen.count("the") == seen.count("of") == 1
    assert len(encoder.codes) <= 14


def test_only_common_pieces_stay_between_tasks():
    seen, seen_within = [], []
    within = PieceEncoder(spelling(seen_within))
    encoder = PieceEncoder(lambda pieces: (seen.extend(pieces), within.flat_ids([[p] for p in pieces]))[1], within=within)
    for task in range(3):
        for k in range(5):
            words = ["the", f"rare{task}-{k}", "of"]
            ids, = encoder.split_texts(pa.array([words]))
            assert "".join(map(chr, ids)) == "".join(words)
        encoder.rest()
        assert set(encoder.codes) == {"the", "of"} and len(within.codes) <= 2
    assert seen.count("the") == seen.count("of") == 1


def test_split_texts_gives_the_ids_of_each_text():
    texts = [["a", "bc", "a"], [""], [], ["é", "bc"]]
    encoder = PieceEncoder(spelling([]), limit=2)
    for found in (encoder.split_texts(pa.array(texts)), encoder(texts), encoder.split_texts(pa.array(texts[2:]).slice(1))):
        expected = texts if len(found) == 4 else texts[3:]
        assert ["".join(map(chr, ids)) for ids in found] == ["".join(t) for t in expected]
