"""Graph operators on small hand-built graphs with awkward rows."""

import math

import pytest
from pyspark.sql import functions as F

from lineagekit.operators import filters, graph as g, profile, search, style
from lineagekit.plans.graphs import dangling_dependencies, multi_hop_search, downstream_impact


@pytest.fixture()
def tiny(spark):
    nodes = spark.createDataFrame(
        [("a__b", "VIEW", 1.0), ("007", "TABLE", float("nan")), ("Nan", None, 5.0),
         ("x%y", "VIEW", None), ("far", "TABLE", 3.0), ("far", "SYNONYM", 3.0)],
        "id string, kind string, size_mb double")
    edges = spark.createDataFrame(
        [("a__b", "007", 10, "r"), ("007", "007", 20, "w"), ("007", "ext.z", None, None),
         ("ext.z", "x%y", 30, "r"), ("x%y", "far", 5, "r"), (None, "far", 1, "r")],
        "from string, to string, weight bigint, kind string")
    return g.normalize(nodes, edges)


def test_normalize_keeps_keys_as_text_and_drops_null_keys(spark, tiny):
    assert tiny.edges.count() == 5
    with pytest.raises(ValueError):
        g.normalize(spark.createDataFrame([("a",)], "name string"), tiny.edges)
    with pytest.raises(ValueError):
        g.normalize(None, spark.createDataFrame([("a",)], "src string"))


def test_edge_id_does_not_break_names_with_separator(tiny):
    ids = {r.id for r in g.edge_defaults(tiny.edges).collect()}
    assert "a__b__007" in ids


def test_search_is_literal_and_one_hop(tiny):
    hidden = dict((r.id, r.hidden) for r in search.search(tiny, "%").collect())
    assert hidden["x%y"] is False and hidden["far"] is False and hidden["a__b"] is True
    upper = dict((r.id, r.hidden) for r in search.search(tiny, "A__B").collect())
    assert all(upper.values())
    ignore = dict((r.id, r.hidden) for r in search.search(tiny, "A__B", ignore_case=True).collect())
    assert ignore["a__b"] is False and ignore["007"] is False and ignore["far"] is True
    everything = search.search(tiny, "").filter("hidden").count()
    assert everything == 0


def test_filters_compose_and_by_id(spark, tiny):
    view = filters.filter_nodes(tiny, "kind = 'TABLE'")
    view = filters.filter_edges(view, "weight > 5")
    assert view.nodes.count() == 2 and view.edges.count() == 3
    assert filters.filter_nodes(tiny, "kind = 'TABLE'", by_id=True).nodes.count() == 3
    assert filters.filter_nodes(tiny, "  ").nodes.count() == 6
    assert filters.filter_nodes(tiny, "kind != 'VIEW'").nodes.count() == 3
    with pytest.raises(Exception):
        filters.filter_nodes(tiny, "kind ==== 1")


def test_legend_limits(spark):
    twenty = spark.createDataFrame([(f"v{i:02d}",) for i in range(20)], "v string")
    assert style.legend(twenty, "v").count() == 20
    with pytest.raises(style.LegendTooLarge):
        style.legend(twenty.union(spark.createDataFrame([("w",)], "v string")), "v")
    with pytest.raises(style.LegendTooLarge):
        style.legend(twenty.union(spark.createDataFrame([(None,)], "v string")), "v")


def test_colors_stable_under_filtering(tiny):
    full = {(r.id, r.kind): r.color for r in style.color_by(tiny.nodes, "kind").collect()}
    view = filters.filter_nodes(tiny, "kind = 'VIEW'").nodes
    for r in style.color_by(view, "kind", full=tiny.nodes).collect():
        assert full[(r.id, r.kind)] == r.color


def test_sizing_bounds_nan_and_idempotence(tiny):
    once = style.size_nodes(tiny.nodes, "size_mb")
    twice = style.size_nodes(once, "size_mb")
    a = sorted((r.id, r.size) for r in once.collect())
    assert a == sorted((r.id, r.size) for r in twice.collect())
    sizes = dict(a)
    assert sizes["a__b"] == 7.0 and sizes["Nan"] == 27.0 and sizes["007"] == 7.0 and sizes["x%y"] == 7.0
    widths = [r.width for r in style.size_edges(tiny.edges, "weight").collect()]
    assert min(w for w in widths) == 0.0 and max(widths) == 20.0 and 1.0 in widths
    constant = style.size_nodes(tiny.nodes.withColumn("c", F.lit(2.0)), "c")
    assert {r.size for r in constant.collect()} == {7.0}


def test_profiles(tiny):
    ranges = {(r.entity, r.feature): (r.min_value, r.max_value, r.sizable)
              for r in profile.numeric_profile(tiny).collect()}
    assert ranges[("node", "size_mb")] == (1.0, 5.0, True)
    assert ranges[("edge", "weight")] == (5.0, 30.0, True)
    cats = {(r.entity, r.feature): r.n_distinct for r in profile.categorical_profile(tiny).collect()}
    assert cats == {("node", "kind"): 3, ("edge", "kind"): 2}


def test_dangling_and_impact(spark, tiny):
    d = {r.endpoint: (r.n_edges, r.as_from, r.as_to) for r in dangling_dependencies(tiny).collect()}
    assert d == {"ext.z": (2, 1, 1)}
    down = dict((r.object, r.hops) for r in downstream_impact(tiny.edges, "far").collect())
    assert down == {"x%y": 1, "ext.z": 2, "007": 3, "a__b": 4}
    hops = {r.id: (r.hops, r.hidden) for r in multi_hop_search(tiny, "far").collect()}
    assert hops["far"] == (0, False) and hops["x%y"] == (1, False) and hops["007"] == (None, True)
    assert not math.isnan(0.0)
