"""Operators on documents against brute force and exact round trips; all texts are made up for the test."""

import os
import re

import numpy as np
import pytest

from lineagekit.llm import bpe, exact, minhash, packing, suffixes, toxicity

LONG = " ".join(f"word{k * 7919 % 1000}" for k in range(400))
TEXTS = [LONG, LONG, LONG.replace("word919 ", "other "), None, "", " \n\t", "one two", "One  two", "a" * 3000,
         "intro " + LONG[500:900] + " end", "naïve ☃ text <|endoftext|> it's 12ab", LONG.upper()]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", 1) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string, n_spans int").repartition(3)


def tokenizer(name):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, tokenizers.Tokenizer.from_file(path)


def test_byte_pairs_match_the_library_and_decode_to_the_text(docs):
    path, library = tokenizer("byte_bpe_50k.json")
    for row in bpe.decode(bpe.encode(docs, path), path).collect():
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_packed_pieces_are_powers_of_two_and_hold_every_token(docs):
    path, library = tokenizer("word_bpe_49k.json")
    found = {}
    rows = packing.pack(docs, path, longest=64).orderBy("doc_id", "start").collect()
    for row in rows:
        assert row.length == len(row.tokens) // 4 == 2 ** row.bucket <= 64
        assert row.start == len(found.setdefault(row.doc_id, []))
        found[row.doc_id] += np.frombuffer(row.tokens, "<u4").tolist()
    assert found == {k: [*library.encode(t or "", add_special_tokens=False).ids, 2] for k, t in enumerate(TEXTS)}
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_copies_are_equal_once_white_space_is_collapsed(docs):
    groups = {}
    for k, text in enumerate(TEXTS):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(k)
    expected = {k: (g[0], len(g)) for g in groups.values() for k in g}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in exact.mark_copies(docs).collect()} == expected


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def test_near_copies_match_all_pairs(docs):
    sets, root = [shingles(t) for t in TEXTS], list(range(len(TEXTS)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    rows = minhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(sets[k]), root[k]) for k in range(len(root))}


@pytest.mark.parametrize("block", [1000, 20])
def test_near_copies_among_many_texts_that_are_just_too_different(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    # Texts of one template have a similarity of 0.73; each of the last forty has 0.77 with one of the first.
    start = [f"form{k}" for k in range(274)]
    tails = [[f"own{n}x{k}" for k in range(50)] for n in range(200)]
    tails += [tails[n][:8] + [f"late{n}x{k}" for k in range(42)] for n in range(40)]
    docs = spark.createDataFrame([(n, " ".join(start + tail)) for n, tail in enumerate(tails)], "doc_id bigint, text string")
    rows = minhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in rows if not r.kept} == {200 + n: n for n in range(40)}


@pytest.mark.parametrize("crowded", [2000, 1])
def test_repeats_match_a_search_for_every_string(docs, monkeypatch, crowded):
    monkeypatch.setattr(suffixes, "CROWDED", crowded)
    seen, expected = set(), {}
    for k, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            gone[at:at + 100] |= data[at:at + 100] in seen
            seen.add(data[at:at + 100])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        expected[k] = (kept, int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()))
    rows = suffixes.remove_repeats(docs).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in rows} == expected


def test_disguised_insults_score_like_plain_ones(spark):
    clean = [f"the quiet garden number {k} has a narrow path and some old trees" for k in range(60)]
    rude = [f"the quiet garden {k} belongs to an idiot and a moron" for k in range(60)]
    labelled = spark.createDataFrame([(t, int(t in rude)) for t in clean + rude] + [(None, 1), ("x", None)], "text string, toxic int")
    asked = ["you are an idiot", "you are an 1d1ot", "you are a m0r0n", "you are an i.d.i.o.t", "you are iiidiooot",
             "you are an idio7", "you #1diot", "you are an idioot", "you are an (!diot)!", "a quiet/m0ron",
             "a path in the garden", "", None]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id bigint, text string")
    rows = toxicity.score_toxicity(docs, labelled).orderBy("doc_id").collect()
    assert [r.predicted for r in rows] == [1] * 10 + [0, 0, 0]
    assert all(0 <= r.score <= 1 for r in rows)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert exact.mark_copies(none).count() == minhash.near_duplicates(none).count() == suffixes.remove_repeats(none).count() == 0
