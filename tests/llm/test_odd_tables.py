"""Every operator and the pipeline on empty tables and on odd rows; all rows are made up for the test."""

import os

import pytest

import corpus_pipeline
from lineagekit.llm import bpe, chats, exact, html, minhash, packing, suffixes, toxicity, urls, vectors

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LONG = " ".join(f"word{k * 7919 % 1000}" for k in range(400))
FIRST, SECOND, SHARED = (" ".join(f"{name}{k}" for k in range(30)) for name in ("first", "second", "shared"))


def vocabulary(name):
    pytest.importorskip("tokenizers")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], DOCS)
    labelled = spark.createDataFrame([], "text string, toxic int")
    byte_file = vocabulary("byte_bpe_50k.json")
    results = [
        urls.judge_urls(spark.createDataFrame([], "page_id bigint, url string"), {"org/": "allow"}),
        toxicity.score_toxicity(docs, labelled),
        chats.render_conversations(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")),
        suffixes.remove_repeats(docs),
        bpe.decode(bpe.encode(docs, byte_file), byte_file),
        vectors.similar_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")),
        packing.pack(docs, vocabulary("word_bpe_49k.json")),
        exact.mark_copies(docs),
        html.extract_text(spark.createDataFrame([], "page_id bigint, url string, html string")),
        minhash.near_duplicates(docs),
    ]
    assert [r.count() for r in results] == [0] * len(results)


@pytest.fixture()
def tables(spark, scratch):
    """Documents with copies, near copies, a shared passage, an insult, and null and empty columns."""
    texts = [LONG, LONG.replace(" ", " \n"), LONG.replace("word919 ", "other "), None, "", f"{FIRST} {SHARED} end", f"{SECOND} {SHARED} end",
             "you are an idiot and a m0r0n", "a quiet garden"]
    clean = [f"garden{k} has a path{k} and tree{k} near house{k}" for k in range(40)]
    rude = [f"garden{k} belongs to an idiot and a moron" for k in range(40)]
    rows = [(k, t, None, None, len(t or "")) for k, t in enumerate(texts + clean + rude)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    labels = [(k, None, int(k >= len(texts) + len(clean))) for k in range(len(texts), len(rows))]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_each_stage_takes_effect_and_keeps_the_columns(spark, tables):
    vocabulary("word_bpe_49k.json")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, tables), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept.append({r.doc_id: r.text for r in docs.collect()})
    toxic, copies, near, cut = kept
    assert 7 not in toxic and set(range(49)) - {7} == set(toxic)
    assert set(toxic) - set(copies) == {1, 4}
    assert set(copies) - set(near) == {2}
    # The passage begins with the digits before it, which are alike too.
    assert cut[5] == near[5] and cut[6] == SECOND.removesuffix("29")
    assert cut[0] == LONG and cut[3] is None and cut[8] == "a quiet garden"
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(cut)


def test_the_pipeline_runs_on_empty_documents(spark, scratch):
    vocabulary("word_bpe_49k.json")
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
