"""DuckDB reference queries that define the expected results of ``plans.keyed``."""

from tallygrid.plans.common_sql import (
    finite_or_null,
    parse_integer,
    number,
    shortest,
    with_fields,
)

SPLIT_AND_CAST = f"""
SELECT file_name, line_no, {parse_integer("f[1]")} AS k, {number("f[2]")} AS v
FROM {with_fields("value_lines")}
WHERE k IS NOT NULL AND v IS NOT NULL
"""

MEAN_BY_KEY = f"SELECT k, avg(v) AS mean FROM ({SPLIT_AND_CAST}) GROUP BY k"

GROUP_MEAN = """
SELECT k, avg(v) AS mean, count(*) AS n_rows FROM keyed_values WHERE isfinite(v) GROUP BY k
"""

SORT_BY_KEY = (
    "SELECT k, v FROM keyed_values WHERE isfinite(v) ORDER BY k NULLS FIRST, v"
)

SINK_TSV = f"""
SELECT row_number() OVER (ORDER BY k, v) AS line_no, k || chr(9) || {shortest("v")} AS line
FROM keyed_values
WHERE k IS NOT NULL AND isfinite(v)
"""

KEY_STATISTICS = f"""
SELECT k, count(*) AS n_rows, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS stddev,
    min(x) AS min_v, median(x) AS median, max(x) AS max_v
FROM (SELECT k, {finite_or_null("v")} AS x FROM keyed_values)
GROUP BY k
"""

APPROX_HEAVY_KEYS = """
SELECT k, count(*) AS n_estimate, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM keyed_values
WHERE k IS NOT NULL
GROUP BY k
QUALIFY 100 * n_estimate >= n_total
"""

STREAM_MEAN_BY_KEY = """
SELECT k, count(*) AS n_values, avg(v) AS mean, max(received_at) AS last_received_at
FROM keyed_values
WHERE isfinite(v)
GROUP BY k
"""
