"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lineagekit.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet under the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs
    only its own tasks, and a table that several steps use is computed once.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def send_few_texts(spark: SparkSession, rows: int = 1_000) -> None:
    """Let tasks exchange at most `rows` texts at a time with their Python workers, for this session.

    Both sides hold a batch several times over, which Spark's default of 10,000 long texts makes the
    largest part of an executor's memory.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, str(rows))
