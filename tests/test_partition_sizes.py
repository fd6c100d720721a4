"""Tokens are sorted in partitions that do not grow with the corpus."""

import pytest

from lineagekit.operators import sqltext as st


@pytest.mark.parametrize("unique", [True, False])
def test_partitions_follow_the_length_of_the_texts(spark, monkeypatch, unique):
    rows = [(i, f"SELECT a FROM t{i} -- {'x' * 500}") for i in range(40)]
    docs = spark.createDataFrame(rows, "id long, sql string")
    few = st.table_refs(st.prepare(docs, "id", "sql", unique=unique))
    expected = sorted(map(tuple, few.collect()))
    monkeypatch.setattr(st, "TASK_TEXT", 1000)
    prepared = st.prepare(docs, "id", "sql", unique=unique)
    assert prepared.rdd.getNumPartitions() == -(-sum(len(sql) for _, sql in rows) // 1000)
    assert len(expected) == 40 and sorted(map(tuple, st.table_refs(prepared).collect())) == expected
