"""DuckDB reference SQL for the query in ``plans.quality``."""

from tallygrid.plans.common_sql import parse_integer, number, with_fields

MALFORMED_LINE_REPORT = f"""
WITH lines AS (
    SELECT 'value_lines' AS source, ['integer', 'number'] AS kinds, file_name, line_no, line, f
    FROM {with_fields("value_lines")}
    UNION ALL
    SELECT 'employee_lines', ['text', 'integer', 'text'], file_name, line_no, line, f
    FROM {with_fields("employee_lines")}
    UNION ALL
    SELECT 'department_lines', ['text', 'integer'], file_name, line_no, line, f
    FROM {with_fields("department_lines")}
    UNION ALL
    SELECT 'matrix_lines', ['index', 'index', 'number'], file_name, line_no, line, f
    FROM {with_fields("matrix_lines")}
    UNION ALL
    SELECT 'adjacency_lines', list_transform(f, lambda x: 'token'), file_name, line_no, line, f
    FROM {with_fields("adjacency_lines")}
), fields AS (
    SELECT *, kinds[field_no] AS kind, f[field_no] AS text
    FROM (SELECT *, generate_subscripts(kinds, 1)::INT AS field_no FROM lines)
)
SELECT source, file_name, line_no, field_no,
    CASE WHEN kind = 'token' AND trim(text, ' ') = '' THEN NULL
        WHEN coalesce(text, '') = '' THEN 'missing'
        WHEN kind = 'text' THEN NULL
        WHEN kind = 'number' THEN if({number("text")} IS NULL, 'bad_number', NULL)
        WHEN {parse_integer("text")} IS NULL THEN 'bad_integer'
        WHEN kind = 'index' AND {parse_integer("text")} < 0 THEN 'negative_index'
    END AS reason,
    line
FROM fields
WHERE reason IS NOT NULL
QUALIFY field_no = min(field_no) OVER (PARTITION BY source, file_name, line_no)
"""
