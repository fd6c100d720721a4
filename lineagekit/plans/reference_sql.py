"""Reference SQL for the graph jobs, runnable in DuckDB over the estate tables.

Each statement states what the job of the same name returns, with `db_objects`,
`object_deps` and the other tables registered as views. Tests run both and
compare the rows.
"""

NODES = "(SELECT * FROM db_objects WHERE id IS NOT NULL)"
EDGES = "(SELECT * FROM object_deps WHERE \"from\" IS NOT NULL AND \"to\" IS NOT NULL)"

# Kelly's contrast colors, legend slot 1 first (as in lineagekit.operators.style).
PALETTE_SQL = ("['#FFB300', '#803E75', '#FF6800', '#A6BDD7', '#C10020', '#CEA262', '#817066', "
               "'#007D34', '#F6768E', '#00538A', '#FF7A5C', '#53377A', '#FF8E00', '#B32851', "
               "'#F4C800', '#7F180D', '#93AA00', '#593315', '#F13A13', '#232C16']")

NODE_LEGEND = f"""(SELECT value, CAST(row_number() OVER (ORDER BY value ASC NULLS LAST) AS INTEGER) AS rank
   FROM (SELECT DISTINCT type_desc AS value FROM {NODES}))"""

EDGE_LEGEND = f"""(SELECT value, CAST(row_number() OVER (ORDER BY first ASC, value ASC NULLS LAST) AS INTEGER) AS rank
   FROM (SELECT dep_kind AS value, min(first_seen) AS first FROM {EDGES} GROUP BY dep_kind))"""

REFERENCE_SQL = {
    "filter_nodes": f"SELECT * FROM {NODES} WHERE type_desc = 'VIEW' AND owner = 'dbo'",
    "filter_nodes_by_id": f"""SELECT * FROM {NODES} WHERE id IN
        (SELECT id FROM {NODES} WHERE type_desc = 'VIEW' AND owner = 'dbo')""",
    "filter_edges": f"SELECT * FROM {EDGES} WHERE weight >= 20 AND dep_kind = 'reads'",
    "filter_edges_by_id": f"""SELECT e.* FROM {EDGES} e WHERE EXISTS
        (SELECT 1 FROM {EDGES} m WHERE m.weight >= 20 AND m.dep_kind = 'reads'
           AND m."from" = e."from" AND m."to" = e."to")""",
    "edge_weight_threshold": f"SELECT * FROM {EDGES} WHERE weight > 10",
    "graph_search": f"""SELECT n.id, NOT (contains(lower(n.id), '_agg') OR n.id IN (
          SELECT e."from" FROM {EDGES} e WHERE contains(e."from", '_agg') OR contains(e."to", '_agg')
          UNION SELECT e."to" FROM {EDGES} e WHERE contains(e."from", '_agg') OR contains(e."to", '_agg'))
        ) AS hidden FROM {NODES} n""",
    "graph_search_ignore_case": f"""SELECT n.id, NOT (contains(lower(n.id), 'dim_') OR n.id IN (
          SELECT e."from" FROM {EDGES} e WHERE contains(lower(e."from"), 'dim_') OR contains(lower(e."to"), 'dim_')
          UNION SELECT e."to" FROM {EDGES} e WHERE contains(lower(e."from"), 'dim_') OR contains(lower(e."to"), 'dim_'))
        ) AS hidden FROM {NODES} n""",
    "graph_normalize": f"""SELECT 'node' AS entity, id, CAST(NULL AS VARCHAR) AS "from", CAST(NULL AS VARCHAR) AS "to"
        FROM {NODES} UNION ALL
        SELECT 'edge', NULL, "from", "to" FROM {EDGES}""",
    "node_defaults": f"SELECT *, id AS label, 'dot' AS shape, 7.0::DOUBLE AS size FROM {NODES}",
    "edge_defaults": f"""SELECT *, "from" || '__' || "to" AS id, '#97C2FC' AS color FROM {EDGES}""",
    "node_tooltip": f"""SELECT id, 'type:' || coalesce(type_desc, '') || '<br>create date: ' || coalesce(create_date, '')
        || '<br>modify date: ' || coalesce(modify_date, '') AS title FROM {NODES}""",
    "edge_label": f"""SELECT "from", "to", weight, CAST(weight AS VARCHAR) AS label FROM {EDGES}""",
    "nodes_from_edges": f"""SELECT id, id AS label, 'dot' AS shape, 7.0::DOUBLE AS size FROM
        (SELECT "from" AS id FROM {EDGES} UNION SELECT "to" FROM {EDGES})""",
    "numeric_profile": f"""
        SELECT 'node' AS entity, 'row_count' AS feature, min(row_count)::DOUBLE AS min_value,
               max(row_count)::DOUBLE AS max_value, true AS sizable FROM {NODES}
        UNION ALL SELECT 'node', 'size_mb', min(CASE WHEN isnan(size_mb) THEN NULL ELSE size_mb END),
               max(CASE WHEN isnan(size_mb) THEN NULL ELSE size_mb END), true FROM {NODES}
        UNION ALL SELECT 'edge', 'weight', min(weight)::DOUBLE, max(weight)::DOUBLE, true FROM {EDGES}""",
    "categorical_profile": f"""SELECT * FROM (
        SELECT 'node' AS entity, 'type_desc' AS feature, count(DISTINCT type_desc) AS n_distinct FROM {NODES}
        UNION ALL SELECT 'node', 'create_date', count(DISTINCT create_date) FROM {NODES}
        UNION ALL SELECT 'node', 'modify_date', count(DISTINCT modify_date) FROM {NODES}
        UNION ALL SELECT 'node', 'owner', count(DISTINCT owner) FROM {NODES}
        UNION ALL SELECT 'edge', 'strength', count(DISTINCT strength) FROM {EDGES}
        UNION ALL SELECT 'edge', 'dep_kind', count(DISTINCT dep_kind) FROM {EDGES}) WHERE n_distinct <= 20""",
    "color_legend": f"SELECT value, rank, {PALETTE_SQL}[rank] AS color FROM {EDGE_LEGEND}",
    "color_nodes": f"""SELECT n.id, n.type_desc, {PALETTE_SQL}[l.rank] AS color
        FROM {NODES} n JOIN {NODE_LEGEND} l ON n.type_desc IS NOT DISTINCT FROM l.value""",
    "color_edges": f"""SELECT e."from", e."to", e.dep_kind, {PALETTE_SQL}[l.rank] AS color
        FROM {EDGES} e JOIN {EDGE_LEGEND} l ON e.dep_kind IS NOT DISTINCT FROM l.value""",
    "size_nodes": f"""SELECT id, size_mb, coalesce(CASE WHEN r.hi > r.lo AND NOT isnan(size_mb)
            THEN 7 + 20 * (size_mb - r.lo) / (r.hi - r.lo) END, 7.0) AS size
        FROM {NODES} CROSS JOIN (SELECT min(CASE WHEN isnan(size_mb) THEN NULL ELSE size_mb END) AS lo,
                                        max(CASE WHEN isnan(size_mb) THEN NULL ELSE size_mb END) AS hi FROM {NODES}) r""",
    "size_edges": f"""SELECT "from", "to", weight, coalesce(CASE WHEN r.hi > r.lo
            THEN 20.0 * (weight - r.lo) / (r.hi - r.lo) END, 1.0) AS width
        FROM {EDGES} CROSS JOIN (SELECT min(weight) AS lo, max(weight) AS hi FROM {EDGES}) r""",
    "style_reset": f"""SELECT 'node' AS entity, id, NULL::VARCHAR AS "from", NULL::VARCHAR AS "to",
            '#97C2FC' AS color, 7.0::DOUBLE AS size, NULL::DOUBLE AS width FROM {NODES}
        UNION ALL SELECT 'edge', NULL, "from", "to", '#97C2FC', NULL, 1.0 FROM {EDGES}""",
    "view_restyle": f"""SELECT n.id, n.owner, n.type_desc, {PALETTE_SQL}[l.rank] AS color
        FROM {NODES} n JOIN {NODE_LEGEND} l ON n.type_desc IS NOT DISTINCT FROM l.value
        WHERE n.owner = 'dbo'""",
    "dangling_dependencies": f"""SELECT endpoint, count(*) AS n_edges,
            count(*) FILTER (WHERE "from" = endpoint) AS as_from, count(*) FILTER (WHERE "to" = endpoint) AS as_to
        FROM (SELECT "from", "to", "from" AS endpoint FROM {EDGES}
              UNION ALL SELECT "from", "to", "to" FROM {EDGES} WHERE "to" <> "from")
        WHERE endpoint NOT IN (SELECT id FROM {NODES}) GROUP BY endpoint""",
    "filter_then_style_view": f"""
        WITH v AS (SELECT * FROM {NODES} WHERE owner = 'dbo'),
             e AS (SELECT * FROM {EDGES} WHERE weight > 10),
             r AS (SELECT min(CASE WHEN isnan(size_mb) THEN NULL ELSE size_mb END) AS lo,
                          max(CASE WHEN isnan(size_mb) THEN NULL ELSE size_mb END) AS hi FROM {NODES})
        SELECT v.id, {PALETTE_SQL}[l.rank] AS color,
               coalesce(CASE WHEN r.hi > r.lo AND NOT isnan(v.size_mb)
                   THEN 7 + 20 * (v.size_mb - r.lo) / (r.hi - r.lo) END, 7.0) AS size,
               (SELECT count(*) FROM e WHERE e."from" = v.id OR e."to" = v.id) AS n_edges
        FROM v JOIN {NODE_LEGEND} l ON v.type_desc IS NOT DISTINCT FROM l.value CROSS JOIN r""",
}
