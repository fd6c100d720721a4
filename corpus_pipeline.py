"""From raw documents to training sequences: filter, deduplicate, cut repeats and pack.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as Parquet before the
next stage reads it. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineagekit.llm import exact, minhash, packing, suffixes, toxicity
from lineagekit.llm.jobs import tokenizer_file, training_labels
from lineagekit.llm.store import stored
from lineagekit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    scored = toxicity.score_toxicity(docs, training_labels(spark, sf_dir))
    return scored.filter("predicted = 0").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    kept = exact.mark_copies(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    kept = minhash.near_duplicates(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that stand earlier in the corpus; documents of which nothing is left go.

    A removed span can begin or end inside a character; such rests of characters are dropped. Documents
    that were empty before stay as they are.
    """
    cut = suffixes.remove_repeats(docs)
    text = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\uFFFD", "")
    changed = F.col("n_removed") > 0
    return (cut.filter(~changed | (F.length("kept") > 0))
            .withColumn("text", F.when(changed, text).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(changed, F.length("text").cast("bigint")).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of power-of-two lengths, each from one document."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
