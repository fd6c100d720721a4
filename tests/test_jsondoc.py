"""Key lookup in JSON documents, checked against a direct recursive walk."""

import json
import os

import pytest

from lineagekit.operators.jsondoc import key_lookup
from lineagekit.plans import configs as config_jobs


def walk_lookup(doc, key):
    """Last value of `key` in depth-first pre-order, arrays not entered."""
    if doc is None:
        return None
    try:
        root = json.loads(doc, object_pairs_hook=lambda pairs: ("obj", pairs))
    except ValueError:
        return None
    if not (isinstance(root, tuple) and root[0] == "obj"):
        return None
    found = [None, False]

    def visit(pairs):
        for k, v in pairs:
            if k == key:
                found[0], found[1] = v, True
            if isinstance(v, tuple) and v[0] == "obj":
                visit(v[1])

    visit(root[1])
    return found[0] if found[1] else None


def plain(v):
    if isinstance(v, tuple) and v[0] == "obj":
        return {k: plain(x) for k, x in v[1]}
    if isinstance(v, list):
        return [plain(x) for x in v]
    return v


def same(got, expected):
    if expected is None:
        return got is None
    if isinstance(expected, str):
        return got == expected
    return json.loads(got) == plain(expected)


# Made-up configuration documents for the test, including broken ones.
DOCS = [
    '{"owner": "a"}',
    '{"owner": 1, "x": {"owner": 2}, "owner": 3}',
    '{"owner": {"owner": 5}, "y": 1}',
    '{"a": [{"owner": "in array"}], "b": {"c": {"owner": "deep"}}}',
    '{"k": "{\\"owner\\": \\"json text\\"}"}',
    '{"Owner": "other case"}',
    '{"owner": null}',
    '{"owner": true, "n": {"owner": 1.50}}',
    '{"owner": [1, {"a": 2}]}',
    '{"cl\\u00e9": {"owner": "\\u00fcber \\"q\\""}}',
    '[{"owner": "top array"}]',
    '{"owner": "x"} trailing',
    '{"owner": ',
    '',
    None,
    '{"owner": "a", "owner": "b"}',
]


def test_hand_built_documents(spark):
    df = spark.createDataFrame(list(enumerate(DOCS)), "config_id bigint, doc string")
    got = dict(key_lookup(df, "config_id", "doc", "owner").collect())
    assert set(got) == set(range(len(DOCS)))
    for i, doc in enumerate(DOCS):
        assert same(got[i], walk_lookup(doc, "owner")), (doc, got[i])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_configs(spark, data_dir, scale):
    configs = spark.read.parquet(os.path.join(data_dir, scale, "job_configs.parquet"))
    got = dict(key_lookup(configs, "config_id", "doc", "owner").collect())
    rows = configs.select("config_id", "doc").collect()
    assert len(got) == len(rows)
    for r in rows:
        assert same(got[r.config_id], walk_lookup(r.doc, "owner")), r.config_id


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_config_owner_by_job(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    latest = {}
    for r in spark.read.parquet(os.path.join(tables, "job_configs.parquet")).collect():
        if r.job_name is None:
            continue
        key = (r.updated_at, r.config_id)
        if r.job_name not in latest or key > latest[r.job_name][0]:
            latest[r.job_name] = (key, r)
    got = {r.job_name: (r.config_id, r.owner) for r in config_jobs.config_owners_job(spark, tables).collect()}
    assert set(got) == set(latest)
    for name, (_, r) in latest.items():
        assert got[name][0] == r.config_id
        assert same(got[name][1], walk_lookup(r.doc, "owner")), name
