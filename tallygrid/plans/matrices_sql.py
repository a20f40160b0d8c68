"""DuckDB reference SQL for the queries in ``plans.matrices``."""

from tallygrid.plans.common_sql import (
    components,
    parse_integer,
    number,
    shortest,
    format_three_decimals,
    with_fields,
)

_IS_VALID = "coalesce(i >= 0 AND j >= 0 AND isfinite(v), false)"
_CELLS = f"(SELECT matrix, i, j, min(v) AS v FROM matrix_entries WHERE {_IS_VALID} GROUP BY ALL)"


def matrix_cells_sql(name: str) -> str:
    """Build a subquery that selects ``i, j, v`` for the named matrix."""
    return f"(SELECT i, j, v FROM {_CELLS} WHERE matrix = '{name}')"


def _block_cells_sql(cells: str, n_rows: int = 8, n_cols: int = 6, by: str = "") -> str:
    """Build SQL that zero-fills the blocks occupied by ``cells``; ``by`` is a grouping column with a trailing comma."""
    return f"""(
        WITH given AS {cells}
        SELECT {by} bi, bj, li::INT AS li, lj::INT AS lj, coalesce(nullif(v, 0), 0) AS v
        FROM (
            SELECT *, bi * {n_rows} + li AS i, bj * {n_cols} + lj AS j
            FROM (SELECT DISTINCT {by} i // {n_rows} AS bi, j // {n_cols} AS bj FROM given),
                range({n_rows}) AS block_rows(li), range({n_cols}) AS block_columns(lj))
        LEFT JOIN given USING ({by} i, j))"""


def _row_texts_sql(block_cells: str) -> str:
    return f"""(
        SELECT bi, bj, li, string_agg(chr(9) || {format_three_decimals("v")}, '' ORDER BY lj) AS row_text
        FROM {block_cells}
        GROUP BY ALL)"""


def _matrix_sum_sql(cells: str) -> str:
    return f"(SELECT i, j, sum(v) AS v FROM {cells} WHERE matrix IN ('M', 'N') GROUP BY ALL)"


SCAN_MATRIX_ENTRIES = f"""
SELECT matrix, {parse_integer("f[1]")} AS i, {parse_integer("f[2]")} AS j, min(x) AS v, count(*) AS n_lines,
    count(DISTINCT x) > 1 AS conflicting
FROM (SELECT *, {number("f[3]")} AS x FROM {with_fields("matrix_lines")})
WHERE i >= 0 AND j >= 0 AND x IS NOT NULL
GROUP BY matrix, i, j
"""

MATRIX_ADD = f"""
SELECT * FROM {_row_texts_sql(_block_cells_sql(_matrix_sum_sql(f"({SCAN_MATRIX_ENTRIES})"), 200, 300))}
"""

_M_FROM_LINES = (
    f"(SELECT i, j, v FROM ({SCAN_MATRIX_ENTRIES}) WHERE matrix = 'M' AND v <> 0)"
)

MATRIX_REBLOCK = f"SELECT * FROM {_block_cells_sql(_M_FROM_LINES)}"

BLOCK_COORDINATES = f"""
SELECT matrix, i, j, i // 8 AS bi, j // 6 AS bj, (i % 8)::INT AS li, (j % 6)::INT AS lj
FROM matrix_entries
WHERE {_IS_VALID}
"""

FORMAT_VALUES = f"""
SELECT matrix, i, j, {format_three_decimals("v")} AS rounded, {shortest("v")} AS shortest FROM {_CELLS}
"""

UNION_ALL = f"SELECT i, j, v FROM {_CELLS} WHERE matrix IN ('M', 'N')"

MATRIX_TO_BLOCKS = f"SELECT * FROM {_block_cells_sql(_CELLS, by='matrix,')}"

JOIN_BLOCKS_OUTER = f"""
SELECT bi, bj, li * 6 + lj AS position, m.v AS left_v, n.v AS right_v
FROM {_block_cells_sql(matrix_cells_sql("M"))} m FULL JOIN {_block_cells_sql(matrix_cells_sql("N"))} n USING (bi, bj, li, lj)
"""

BLOCKS_ADD = f"SELECT * FROM {_block_cells_sql(_matrix_sum_sql(_CELLS))}"

STREAM_MATRIX_ADD = BLOCKS_ADD

BLOCKS_ADD_MANY = f"""
SELECT bi, bj, li, lj, sum(v) AS v, count(*)::INT AS n_matrices
FROM ({MATRIX_TO_BLOCKS})
GROUP BY ALL
"""

_M_TRANSPOSED = (
    f"(SELECT m.j AS i, m.i AS j, v FROM {matrix_cells_sql('M')} m WHERE v <> 0)"
)

MATRIX_TRANSPOSE = f"SELECT * FROM {_block_cells_sql(_M_TRANSPOSED)}"

SINK_BLOCK_TEXT = f"""
WITH printed AS {_row_texts_sql(_block_cells_sql(matrix_cells_sql("M")))}
SELECT row_number() OVER (ORDER BY bi, bj, li) AS line_no, row_text AS line
FROM (
    SELECT * FROM printed
    UNION ALL
    SELECT bi, bj, -1, bi || chr(9) || bj || chr(9) FROM printed WHERE li = 0
    UNION ALL
    SELECT bi, bj, 8, '' FROM printed WHERE li = 0)
"""

MATRIX_COMPARE_BLOCKS = f"""
SELECT i // 8 AS bi, j // 6 AS bj,
    CASE WHEN count(n.v) = 0 THEN 'left' WHEN count(m.v) = 0 THEN 'right' ELSE 'both' END AS side,
    count(m.v)::INT AS n_left, count(n.v)::INT AS n_right,
    (count(*) FILTER (abs(coalesce(m.v, 0) - coalesce(n.v, 0)) > 0.0005))::INT AS n_different,
    max(abs(coalesce(m.v, 0) - coalesce(n.v, 0))) AS max_abs_diff
FROM {matrix_cells_sql("M")} m FULL JOIN {matrix_cells_sql("N")} n USING (i, j)
GROUP BY 1, 2
"""

MATRIX_PROFILE = f"""
SELECT matrix, n_entries, n_invalid, coalesce(n_cells, 0) AS n_cells,
    coalesce(n_conflicts, 0) AS n_conflicts, coalesce(n_nonzero, 0) AS n_nonzero,
    coalesce(n_rows, 0) AS n_rows, coalesce(n_cols, 0) AS n_cols, coalesce(n_blocks, 0) AS n_blocks,
    coalesce(frobenius, 0) AS frobenius
FROM (
    SELECT matrix, count(*) AS n_entries, count(*) FILTER (NOT {_IS_VALID}) AS n_invalid
    FROM matrix_entries
    GROUP BY matrix)
LEFT JOIN (
    SELECT matrix, count(*) AS n_cells, count(*) FILTER (n_values > 1) AS n_conflicts,
        count(*) FILTER (x <> 0) AS n_nonzero, max(i) + 1 AS n_rows, max(j) + 1 AS n_cols,
        count(DISTINCT (i // 200, j // 300)) AS n_blocks, sqrt(sum(x * x)) AS frobenius
    FROM (
        SELECT matrix, i, j, min(v) AS x, count(DISTINCT v) AS n_values
        FROM matrix_entries
        WHERE {_IS_VALID}
        GROUP BY ALL)
    GROUP BY matrix
) USING (matrix)
"""

MATRIX_MARGINS = f"""
SELECT matrix, axis, if(axis = 'row', i, j) AS idx, count(*) FILTER (v <> 0) AS n_nonzero,
    sum(v) AS total, sqrt(sum(v * v)) AS norm, max(abs(v)) AS max_abs
FROM (SELECT *, unnest(['row', 'column']) AS axis FROM {_CELLS})
GROUP BY 1, 2, 3
"""

MATRIX_DIFFERENCE = f"""
SELECT i, j, coalesce(m.v, 0) - coalesce(n.v, 0) AS v
FROM {matrix_cells_sql("M")} m FULL JOIN {matrix_cells_sql("N")} n USING (i, j)
WHERE coalesce(m.v, 0) <> coalesce(n.v, 0)
"""

MATRIX_MULTIPLY = f"""
SELECT m.i, n.j, sum(m.v * n.v) AS v
FROM {matrix_cells_sql("M")} m JOIN {matrix_cells_sql("N")} n ON m.j = n.i
GROUP BY 1, 2
"""

MATRIX_VECTOR_PRODUCT = f"""
SELECT m.i, coalesce(sum(m.v * x.v), 0) AS v
FROM {matrix_cells_sql("M")} m LEFT JOIN {matrix_cells_sql("V")} x ON x.i = m.j AND x.j = 0
GROUP BY m.i
"""

_POWER_STEPS = ", ".join(f"""step_{step + 1} AS MATERIALIZED (
        SELECT idx, if(growth = 0, 0, y / growth) AS x, growth
        FROM (
            SELECT idx, coalesce(y, 0) AS y, sqrt(sum(y * y) OVER ()) AS growth
            FROM step_0 LEFT JOIN (
                SELECT i, sum(v * x) AS y FROM m JOIN step_{step} ON idx = j GROUP BY i
            ) ON i = idx))""" for step in range(10))

MATRIX_POWER_ITERATION = f"""
WITH m AS MATERIALIZED {matrix_cells_sql("M")},
    step_0 AS MATERIALIZED (SELECT DISTINCT unnest([i, j]) AS idx, 1::DOUBLE AS x FROM m),
    {_POWER_STEPS}
SELECT * FROM step_10
"""

MATRIX_GRAM = f"""
WITH t AS (SELECT *, sqrt(sum(v * v) OVER (PARTITION BY j)) AS length FROM {matrix_cells_sql("T")})
SELECT a.j AS j1, b.j AS j2, count(*) AS n_shared, sum(a.v * b.v) AS dot,
    dot / nullif(any_value(a.length * b.length), 0) AS cosine
FROM t a JOIN t b ON a.i = b.i AND a.j <= b.j
GROUP BY 1, 2
"""

MATRIX_CELL_UPSERT = f"""
SELECT matrix, i, j, v, received_at AS updated_at
FROM matrix_entries
WHERE {_IS_VALID}
QUALIFY row_number() OVER (PARTITION BY matrix, i, j ORDER BY received_at DESC, v) = 1
"""

MATRIX_CHEAPEST_ROUTES = f"""
WITH RECURSIVE cells AS {matrix_cells_sql("M")},
links AS (SELECT * FROM cells WHERE v > 0 AND i <> j),
costs(id, cost) USING KEY (id) AS (
    SELECT 0::BIGINT, 0::DOUBLE
    UNION ALL
    SELECT i, min(v + sender.cost)
    FROM costs sender JOIN links ON j = sender.id LEFT JOIN recurring.costs known ON known.id = i
    WHERE known.cost IS NULL OR v + sender.cost < known.cost
    GROUP BY i),
steps AS (
    SELECT i AS id, min(j) AS next_id
    FROM links JOIN costs here ON here.id = i JOIN costs there ON there.id = j
    WHERE v + there.cost = here.cost
    GROUP BY i)
SELECT id, cost, next_id
FROM (SELECT i AS id FROM cells UNION SELECT j FROM cells) LEFT JOIN costs USING (id) LEFT JOIN steps USING (id)
"""

# Prim's algorithm: start at each component's smallest vertex ID and repeatedly add the minimum-weight crossing edge.
MATRIX_SPANNING_FOREST = f"""
WITH RECURSIVE links AS (
    SELECT unnest([i, j]) AS src, unnest([j, i]) AS dst, least(i, j) AS low, greatest(i, j) AS high, v + 0 AS cost
    FROM {matrix_cells_sql("M")}
    WHERE i <> j),
{components("components", "(SELECT DISTINCT src AS id FROM links)", "links")},
tree(id, i, j, v, component) USING KEY (id) AS (
    SELECT id, NULL::BIGINT, NULL::BIGINT, NULL::DOUBLE, id FROM components WHERE id = component
    UNION ALL
    SELECT dst, low, high, cost, component
    FROM recurring.tree JOIN links ON src = id
    WHERE component IN (SELECT component FROM tree) AND dst NOT IN (SELECT id FROM recurring.tree)
    QUALIFY row_number() OVER (PARTITION BY component ORDER BY cost, low, high) = 1)
SELECT i, j, v, component FROM tree WHERE id <> component
"""
