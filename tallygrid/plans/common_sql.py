"""DuckDB SQL fragments shared by the reference queries."""

_INTEGER_PATTERN = " *[+-]?[0-9]+ *"
_NUMBER_PATTERN = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"


def parse_integer(expr: str) -> str:
    """Build SQL that parses ``expr`` as a 64-bit integer, returning null if invalid."""
    return f"if(regexp_full_match({expr}, '{_INTEGER_PATTERN}'), try_cast(trim({expr}, ' ') AS BIGINT), NULL)"


def number(expr: str) -> str:
    """Build SQL that parses ``expr`` as a finite double, returning null if invalid."""
    parsed = f"try_cast(trim({expr}, ' ') AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{_NUMBER_PATTERN}') AND isfinite({parsed}), {parsed}, NULL)"


def finite_or_null(expr: str) -> str:
    """Build SQL that returns ``expr`` if it is finite, and null otherwise."""
    return f"if(isfinite({expr}), {expr}, NULL)"


def with_fields(table: str) -> str:
    """Build a subquery that splits each non-blank line of ``table`` on commas into the list column ``f``."""
    return f"(SELECT *, string_split(line, ',') AS f FROM {table} WHERE trim(line, ' ') <> '')"


def shortest(expr: str) -> str:
    """Build SQL that formats ``expr`` as its shortest round-trip string, in scientific notation if large or small."""
    mantissa, exponent = (
        f"split_part(abs({expr})::VARCHAR, 'e', {part})" for part in (1, 2)
    )
    padded_digits = f"replace({mantissa}, '.', '')"
    digits = f"trim({padded_digits}, '0')"
    exponent_shift = (
        f"strpos({mantissa} || '.', '.') - 1 - strpos({padded_digits}, {digits})"
    )
    return f"""CASE WHEN {expr} = 0 THEN '0.0'
        WHEN abs({expr}) >= 0.001 AND abs({expr}) < 1e7 THEN {expr}::VARCHAR
        ELSE if({expr} < 0, '-', '') || {digits}[1] || '.' || coalesce(nullif({digits}[2:], ''), '0')
            || 'E' || (coalesce(try_cast({exponent} AS INT), 0) + {exponent_shift}) END"""


def format_three_decimals(expr: str) -> str:
    """Build SQL that formats ``expr`` to three decimals, rounding its shortest form half away from zero."""
    return f"(if({expr} < 0, '-', '') || abs({expr})::VARCHAR::DECIMAL(38, 3)::VARCHAR)"


def components(cte_name: str, vertices_table: str, links_table: str) -> str:
    """Build a recursive connected-components CTE ``cte_name(id, component)`` from vertex ids and symmetric links."""
    return f"""{cte_name}(id, component) USING KEY (id) AS (
        SELECT id, id FROM {vertices_table}
        UNION ALL
        SELECT link.dst, min(sender.component)
        FROM {cte_name} sender
        JOIN {links_table} link ON link.src = sender.id
        JOIN recurring.{cte_name} receiver ON receiver.id = link.dst
        WHERE sender.component < receiver.component
        GROUP BY link.dst)"""
