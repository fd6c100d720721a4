"""Named jobs `(spark, tables_dir) -> DataFrame` over documents, pages, labels, chats and vectors."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineagekit.llm import bpe, chats, divergence, exact, html, minhash, mixing, packing, suffixes, toxicity, urls, vectors, whitening
from lineagekit.sources.tables import read_table

# Parts of the web that the team has judged by hand.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, kept from training to measure scores."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """text and toxic of labelled documents that are not held out."""
    labels = read_table(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return read_table(spark, tables_dir, "documents").select("doc_id", "text").join(labels, "doc_id").select("text", "toxic")


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to crawl each page: by rule, else by the templates of its host."""
    return urls.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def toxicity_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, and whether it was kept from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, training_labels(spark, tables_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def chat_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest logged form of each conversation as training text."""
    return chats.render_conversations(read_table(spark, tables_dir, "conversations"))


def token_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    path = tokenizer_file("byte_bpe_50k.json")
    ids = bpe.encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), path).drop("text")
    return bpe.decode(ids, path).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of at most 4096 tokens."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def exact_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of all with the same text."""
    return exact.mark_copies(read_table(spark, tables_dir, "documents"))


def page_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return html.extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates."""
    return minhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages that stand earlier in the corpus are removed."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return suffixes.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near-duplicates and its group."""
    return vectors.similar_vectors(read_table(spark, tables_dir, "embeddings"))


def source_divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far apart the sources of each language are, and which words set each of them apart."""
    return divergence.source_divergence(read_table(spark, tables_dir, "documents").select("lang", "source", "text"))


def whitened_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the 16 main directions of all embeddings, at unit variance."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 3, 1 and 2 in turn."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    taken = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["words"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))
