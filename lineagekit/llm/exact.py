"""Exact deduplication by hash and text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collapsed(text: Column) -> Column:
    """Text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def mark_copies(docs: DataFrame) -> DataFrame:
    """Every row with the row that stays of all rows with an equal text.

    Texts are equal if identical once white space is collapsed; a null text counts as empty. Of equal
    texts the smallest doc_id stays. Returns doc_id, keep_id, group_size, kept and text_sha256.
    A repeated doc_id gives a row for each of its rows, each kept if it is the smallest.

    Rows are grouped by the hash of their text and then by the text itself, so texts whose hashes
    collide stay apart. Copies are merged before texts are shuffled, whatever share of the rows they are.
    """
    texts = docs.select("doc_id", collapsed(F.col("text")).alias("text")).select("*", F.xxhash64("text").alias("hash"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    groups = (texts.groupBy("hash", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select("hash", digest, "keep_id", "group_size"))
    return (texts.select("doc_id", "hash", digest).join(groups, ["hash", "digest"])
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
