"""DuckDB reference queries that define the expected results of ``plans.graphs``."""

from tallygrid.plans.common_sql import components, parse_integer

_ADJACENCY = f"""(
    SELECT ids[1] AS id, ids[2:] AS neighbours
    FROM (
        SELECT [{parse_integer("t")} FOR t IN string_split(line, ',') IF trim(t, ' ') <> ''] AS ids
        FROM adjacency_lines)
    WHERE len(ids) > 0 AND list_count(ids) = len(ids))"""


def _graph_ctes(source: str = "graph_edges", prefix: str = "") -> str:
    """Build CTEs for the valid source rows, distinct edges, vertices and symmetric links."""
    return f"""
    {prefix}listed AS (SELECT src, dst FROM {source} WHERE src IS NOT NULL),
    {prefix}edges AS (SELECT DISTINCT src, dst FROM {prefix}listed WHERE dst IS NOT NULL),
    {prefix}vertices AS (SELECT src AS id FROM {prefix}listed UNION SELECT dst FROM {prefix}edges),
    {prefix}links AS (
        SELECT src, dst FROM {prefix}edges WHERE src <> dst
        UNION
        SELECT dst, src FROM {prefix}edges WHERE src <> dst)"""


def _rounds(num_rounds: int) -> str:
    """Build CTEs ``round_0`` to ``round_<num_rounds>`` with the vertex labels after each propagation round."""
    round_ctes = [f"""round_{i + 1} AS MATERIALIZED (
            SELECT id, min(label) AS label
            FROM (
                SELECT id, label FROM round_{i}
                UNION ALL
                SELECT dst, label FROM round_{i} JOIN edges ON src = id)
            GROUP BY id)""" for i in range(num_rounds)]
    return ", ".join(
        [
            "round_0 AS (SELECT DISTINCT src AS id, src AS label FROM listed)",
            *round_ctes,
        ]
    )


_COMPONENTS_CTE = components("components", "vertices", "links")

# Vertex labels after each round, up to and including the first round with no changes.
_HISTORY_CTE = """history(round_no, id, label, changed) AS (
    SELECT DISTINCT 0, src, src, true FROM listed
    UNION ALL
    SELECT max(round_no) + 1, dst, min(label),
        min(label) IS DISTINCT FROM min(label) FILTER (src = dst)
    FROM (SELECT * FROM history QUALIFY bool_or(changed) OVER ())
    JOIN (SELECT src, dst FROM edges UNION SELECT id, id FROM vertices) ON src = id
    GROUP BY dst)"""

EXPLODE_NEIGHBOURS = f"""
SELECT id AS src, unnest(if(len(neighbours) = 0, [NULL], neighbours)) AS dst FROM {_ADJACENCY}
"""

TABLE_ROUNDTRIP = f"""
SELECT id, position::INT AS position, neighbours[position + 1] AS neighbour
FROM (
    SELECT *, unnest(if(len(neighbours) = 0, [NULL], range(len(neighbours)))) AS position
    FROM {_ADJACENCY})
"""

SCAN_ADJACENCY = f"""
SELECT src, dst, count(dst) AS n_listed
FROM ({EXPLODE_NEIGHBOURS})
GROUP BY src, dst
QUALIFY dst IS NOT NULL OR count(*) OVER (PARTITION BY src) = 1
"""

GRAPH_COMPONENT_SIZES = f"""
WITH {_graph_ctes(f"({EXPLODE_NEIGHBOURS})")}, {_rounds(5)}
SELECT label, count(*) AS size FROM round_5 GROUP BY label
"""

GRAPH_ADJACENCY_EXPORT = f"""
WITH {_graph_ctes()}
SELECT id, chunk, concat_ws(',', id, string_agg(dst::VARCHAR, ',' ORDER BY dst)) AS line
FROM (
    SELECT id, dst, ((row_number() OVER (PARTITION BY id ORDER BY dst) - 1) // 1000)::INT AS chunk
    FROM vertices LEFT JOIN links ON src = id)
GROUP BY id, chunk
"""

GRAPH_SEED_LABELS = f"WITH {_graph_ctes()}, {_rounds(0)} SELECT * FROM round_0"

JOIN_LABELS_EDGES = """
SELECT dst AS id, src AS label FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL
"""

GROUP_MIN = f"SELECT id, min(label) AS label FROM ({JOIN_LABELS_EDGES}) GROUP BY id"

GRAPH_PROPAGATE_STEP = f"WITH {_graph_ctes()}, {_rounds(1)} SELECT * FROM round_1"

GROUP_COUNT = (
    f"SELECT label, count(*) AS size FROM ({GRAPH_PROPAGATE_STEP}) GROUP BY label"
)

GRAPH_LABELS = f"WITH {_graph_ctes()}, {_rounds(5)} SELECT * FROM round_5"

GRAPH_LABELS_RESUME = f"""
WITH {_graph_ctes()}, {_rounds(8)}
SELECT id, round_5.label AS saved_label, round_8.label FROM round_5 JOIN round_8 USING (id)
"""

GRAPH_ROUND_PROGRESS = f"""
WITH RECURSIVE {_graph_ctes()}, {_HISTORY_CTE}
SELECT round_no, sum(n_changed)::BIGINT AS n_changed, count(*) AS n_labels,
    max(size) AS largest_size
FROM (
    SELECT round_no, label, count(*) FILTER (changed) AS n_changed, count(*) AS size
    FROM history
    WHERE round_no > 0
    GROUP BY ALL)
GROUP BY round_no
"""

GRAPH_LABELS_CONVERGED = f"""
WITH RECURSIVE {_graph_ctes()}, {_HISTORY_CTE}
SELECT id, min(label) AS label, max(round_no) AS hops FROM history WHERE changed GROUP BY id
"""

GRAPH_LABEL_LINKS = f"""
WITH {_graph_ctes()}, {_rounds(5)},
    sized AS (SELECT *, count(*) OVER (PARTITION BY label) AS size FROM round_5)
SELECT a.label AS src_label, b.label AS dst_label, count(*) AS n_edges, a.size AS src_size,
    b.size AS dst_size
FROM edges JOIN sized a ON a.id = src JOIN sized b ON b.id = dst
WHERE a.label <> b.label
GROUP BY ALL
"""

GRAPH_CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {_graph_ctes()}, {_COMPONENTS_CTE}
SELECT id, component, count(*) OVER (PARTITION BY component) AS size FROM components
"""

_OLD_ROWS = "(SELECT * FROM graph_edges WHERE received_at < TIMESTAMP '2024-02-01')"

GRAPH_COMPONENTS_INCREMENTAL = f"""
WITH RECURSIVE {_graph_ctes()}, {_COMPONENTS_CTE}, {_graph_ctes(_OLD_ROWS, "old_")},
    {components("old_components", "old_vertices", "old_links")}
SELECT id, old_components.component AS old_component, components.component
FROM components LEFT JOIN old_components USING (id)
"""

STREAM_GRAPH_COMPONENT_SIZES = (
    f"SELECT DISTINCT component, size FROM ({GRAPH_CONNECTED_COMPONENTS})"
)

_DEGREES_CTE = """degrees AS (
    SELECT id, count(dst) AS degree FROM vertices LEFT JOIN links ON src = id GROUP BY id)"""

GRAPH_COMPONENT_SUMMARY = f"""
WITH RECURSIVE {_graph_ctes()}, {_COMPONENTS_CTE}, {_rounds(5)}, {_DEGREES_CTE}
SELECT component, count(*) AS n_vertices, (sum(degree) // 2)::BIGINT AS n_edges,
    max(degree) AS max_degree, count(DISTINCT label) AS n_labels
FROM components JOIN degrees USING (id) JOIN round_5 USING (id)
GROUP BY component
"""

GRAPH_LARGEST_COMPONENT = f"""
WITH RECURSIVE {_graph_ctes()}, {_COMPONENTS_CTE}, numbers AS (
    SELECT id, row_number() OVER (ORDER BY id) - 1 AS n
    FROM components
    WHERE component = (
        SELECT component FROM components GROUP BY 1 ORDER BY count(*) DESC, component LIMIT 1))
SELECT a.n AS i, b.n AS j, src, dst
FROM links JOIN numbers a ON a.id = src JOIN numbers b ON b.id = dst
"""

GRAPH_PROFILE = f"""
WITH {_graph_ctes()}
SELECT (SELECT count(*) FROM graph_edges) AS n_rows,
    (SELECT count(*) FROM graph_edges WHERE src IS NULL) AS n_invalid,
    (SELECT count(*) FROM vertices) AS n_vertices,
    (SELECT count(*) FROM vertices ANTI JOIN listed ON src = id) AS n_undeclared,
    (SELECT count(*) FROM vertices ANTI JOIN links ON src = id) AS n_isolated,
    (SELECT count(*) FROM edges) AS n_edges,
    (SELECT count(*) FROM edges WHERE src = dst) AS n_self_loops,
    (SELECT count(*) FROM (SELECT src, dst FROM edges EXCEPT SELECT dst, src FROM edges)) AS n_one_way,
    (SELECT count(dst) FROM listed) - (SELECT count(*) FROM edges) AS n_repeats
"""

GRAPH_DEGREE_DISTRIBUTION = f"""
WITH {_graph_ctes()}, {_DEGREES_CTE}, arcs AS (SELECT * FROM edges WHERE src <> dst)
SELECT direction, degree, count(*) AS n_vertices, min(id) AS first_id
FROM (
    SELECT 'any' AS direction, id, degree FROM degrees
    UNION ALL
    SELECT 'out', id, count(dst) FROM vertices LEFT JOIN arcs ON src = id GROUP BY id
    UNION ALL
    SELECT 'in', id, count(src) FROM vertices LEFT JOIN arcs ON dst = id GROUP BY id)
GROUP BY ALL
"""

GRAPH_TRIANGLES = f"""
WITH {_graph_ctes()}, {_DEGREES_CTE}, corners AS (
    SELECT unnest([a.src, b.src, b.dst]) AS id
    FROM links a JOIN links b ON b.src = a.dst JOIN links c ON c.src = a.src AND c.dst = b.dst
    WHERE a.src < a.dst AND b.src < b.dst)
SELECT id, degree, count(corners.id) AS n_triangles,
    if(degree < 2, 0, 2 * n_triangles / (degree * (degree - 1))) AS clustering
FROM degrees LEFT JOIN corners USING (id)
GROUP BY id, degree
"""

GRAPH_HOP_DISTANCES = f"""
WITH RECURSIVE {_graph_ctes()}, {_COMPONENTS_CTE}, tree(id, root, hops, parent) USING KEY (id) AS (
    SELECT id, id, 0, NULL::BIGINT FROM components WHERE id = component
    UNION ALL
    SELECT dst, min(root), min(hops) + 1, min(src)
    FROM tree JOIN links ON src = id
    WHERE dst NOT IN (SELECT id FROM recurring.tree)
    GROUP BY dst)
SELECT * FROM tree
"""

_PAGERANK_ROUNDS = ", ".join(f"""scores_{i + 1} AS MATERIALIZED (
        SELECT id, n, fanout, 0.15 / n + 0.85 * (
            coalesce(received, 0)
            + (SELECT coalesce(sum(score), 0) FROM scores_{i} WHERE fanout = 0) / n) AS score
        FROM scores_0 LEFT JOIN (
            SELECT dst, sum(score / fanout) AS received
            FROM scores_{i} JOIN edges ON src = id
            GROUP BY dst
        ) ON dst = id)""" for i in range(10))

GRAPH_PAGERANK = f"""
WITH {_graph_ctes()}, scores_0 AS MATERIALIZED (
    SELECT id, (count(*) OVER ())::DOUBLE AS n, count(dst) AS fanout, 1 / n AS score
    FROM vertices LEFT JOIN edges ON src = id
    GROUP BY id
), {_PAGERANK_ROUNDS}
SELECT id, score FROM scores_10
"""

_ADJACENCY_GRAPH_CTES = _graph_ctes(
    f"(SELECT id AS src, unnest(neighbours) AS dst FROM {_ADJACENCY})"
)

GRAPH_LINK_SUGGESTIONS = f"""
WITH {_ADJACENCY_GRAPH_CTES},
pairs AS (
    SELECT one.dst AS id, other.dst AS suggested_id, count(*) AS n_shared
    FROM links one JOIN links other ON one.src = other.src AND one.dst <> other.dst
    GROUP BY ALL HAVING n_shared >= 2)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY n_shared DESC, suggested_id)::INT AS rank, suggested_id, n_shared
FROM pairs ANTI JOIN links ON src = id AND dst = suggested_id
QUALIFY rank <= 5
"""

# k-core decomposition: repeatedly remove vertices of degree at most k, leaving the (k + 1)-core.
GRAPH_CORE_NUMBERS = f"""
WITH RECURSIVE {_graph_ctes()}, peeled(k, src, dst) AS (
    SELECT 1, src, dst FROM links
    UNION ALL
    SELECT if(min(degree) OVER () > k, k + 1, k), src, dst
    FROM (SELECT *, least(count(*) OVER (PARTITION BY src), count(*) OVER (PARTITION BY dst)) AS degree FROM peeled)
    QUALIFY degree > k)
SELECT id, coalesce(max(k), 0) AS core FROM vertices LEFT JOIN peeled ON src = id GROUP BY id
"""

# Remove each vertex in turn and label each resulting component with the removed vertex's lowest-id neighbour in it.
# The cost is quadratic in component size, so this is only suitable for small graphs.
GRAPH_CUT_VERTICES = f"""
WITH RECURSIVE {_ADJACENCY_GRAPH_CTES}, {_COMPONENTS_CTE}, pieces(removed, id, piece) USING KEY (removed, id) AS (
    SELECT src, dst, dst FROM links
    UNION ALL
    SELECT sender.removed, dst, min(sender.piece)
    FROM pieces sender
    JOIN links ON src = sender.id AND dst <> sender.removed
    LEFT JOIN recurring.pieces known ON known.removed = sender.removed AND known.id = dst
    WHERE known.piece IS NULL OR sender.piece < known.piece
    GROUP BY sender.removed, dst)
SELECT id, component, count(*) AS n_pieces, (sum(size) - max(size))::BIGINT AS n_cut_off
FROM (SELECT removed, count(*) AS size FROM pieces GROUP BY removed, piece) JOIN components ON id = removed
GROUP BY id, component HAVING n_pieces > 1
"""
