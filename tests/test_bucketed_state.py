"""Upsert tables rewrite only the buckets a batch touches, and a replayed batch changes nothing."""

import os

from lineagekit.streaming import jobs
from lineagekit.streaming.buckets import BucketedTable

SCRIPTS = ("path string, repo string, script_id bigint, version int, sql string, "
           "committed_at timestamp, loaded_at timestamp")


def load(spark, source, rows):
    full = [(path, "r", script_id, version, sql, None, None) for path, script_id, version, sql in rows]
    spark.createDataFrame(full, SCRIPTS).coalesce(1).write.mode("append").parquet(source)


def forget_commit(checkpoint):
    """Leave the checkpoint as it is when a run dies after writing a batch, before committing it."""
    commits = f"{checkpoint}/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")


def buckets_written(table, batch):
    folder = f"{table}/buckets=32/batch={batch:012d}"
    return {n for n in os.listdir(folder) if n.startswith("bucket=")}


def test_batch_rewrites_only_touched_buckets_and_replays(spark, scratch):
    source, table, chk = f"{scratch}/source", f"{scratch}/table", f"{scratch}/chk"
    load(spark, source, [(f"p{i}.sql", i, 1, f"select a from t{i}") for i in range(200)])
    jobs.current_refs_upsert_stream(spark, source, table, chk)
    assert len(buckets_written(table, 0)) == 32
    load(spark, source, [("p7.sql", 900, 3, "select a from u join v on u.x = v.x"), ("p7.sql", 901, 2, "select a from w")])
    for _ in range(2):
        rows = jobs.current_refs_upsert_stream(spark, source, table, chk).collect()
        assert len(buckets_written(table, 1)) == 1
        assert sorted((r.version, r.table_name) for r in rows if r.path == "p7.sql") == [(3, "u"), (3, "v")]
        assert sorted(r.table_name for r in rows if r.path != "p7.sql") == sorted(f"t{i}" for i in range(200) if i != 7)
        forget_commit(chk)


def log(spark, source, *rows):
    df = spark.createDataFrame(rows, "query_id bigint, day int, sql string")
    (df.selectExpr("query_id", "timestamp_seconds(day * 86400) logged_at", "'u' run_by", "'OK' status",
                   "cast(null as timestamp) started_at", "sql")
     .coalesce(1).write.mode("append").parquet(source))


def test_replayed_log_batch_mines_its_runs_again(spark, scratch):
    source, out, chk = f"{scratch}/source", f"{scratch}/out", f"{scratch}/chk"
    log(spark, source, (1, 5, "select a from t1"), (2, 5, "select a from t2"))
    jobs.query_log_refs_stream(spark, source, out, chk)
    log(spark, source, (1, 6, "select a from t3"), (2, 4, "select a from t4"))
    for _ in range(2):
        rows = jobs.query_log_refs_stream(spark, source, out, chk).collect()
        assert sorted((r.query_id, r.table_name) for r in rows) == [(1, "t3"), (2, "t2")]
        forget_commit(chk)


def test_usage_returned_earlier_stays_readable(spark, scratch):
    source, table, chk = f"{scratch}/source", f"{scratch}/table", f"{scratch}/chk"
    log(spark, source, (1, 5, "select a from t1"), (2, 5, "select a from t1"))
    first = jobs.table_usage_stream(spark, source, table, chk)
    jobs.table_usage_stream(spark, source, table, chk)
    log(spark, source, (1, 6, "select a from t3"))
    last = jobs.table_usage_stream(spark, source, table, chk)
    assert [(r.name, r.n_queries) for r in first.collect()] == [("t1", 2)]
    assert sorted((r.name, r.n_queries) for r in last.collect()) == [("t1", 1), ("t3", 1)]


def test_superseded_folders_of_the_same_run_go(spark, scratch):
    table = BucketedTable(spark, f"{scratch}/table", "k int, v int", "k", buckets=4)
    for n in range(4):
        batch = spark.createDataFrame([(1, n)], "k int, v int")
        assert [r.v for r in table.held(batch, n).collect()] == ([n - 1] if n else [])
        table.replace(batch, n)
    assert [r.v for r in table.current().collect()] == [3]
    left = [n for n in range(4) if any(x.startswith("bucket=") for x in os.listdir(f"{table.root}/batch={n:012d}"))]
    assert left == [2, 3]
    # A table opened later keeps the number of buckets and leaves the folders of earlier runs.
    again = BucketedTable(spark, f"{scratch}/table", "k int, v int", "k", buckets=9)
    assert again.buckets == 4 and [r.v for r in again.current().collect()] == [3]
