"""DuckDB reference SQL for the queries in ``plans.staff``."""

from tallygrid.plans.common_sql import parse_integer, with_fields

SCAN_DELIMITED = f"""
SELECT file_name, line_no, f[1] AS ename, {parse_integer("f[2]")} AS dno, f[3] AS address
FROM {with_fields("employee_lines")}
WHERE ename <> '' AND dno IS NOT NULL AND address <> ''
"""

EMPLOYEE_DEPARTMENTS = f"""
SELECT dno, ename, dname
FROM ({SCAN_DELIMITED})
JOIN (SELECT f[1] AS dname, {parse_integer("f[2]")} AS dno FROM {with_fields("department_lines")})
    USING (dno)
WHERE dname <> ''
"""

JOIN_INNER = "SELECT dno, ename, dname FROM employees JOIN departments USING (dno)"

DEPARTMENT_HEADCOUNT = """
SELECT d.dno, n_listings, count(e.dno) AS n_employees, count(DISTINCT ename) AS n_names,
    n_listings * count(e.dno) AS n_pairs
FROM (SELECT dno, count(*) AS n_listings FROM departments WHERE dno IS NOT NULL GROUP BY dno) d
LEFT JOIN employees e ON e.dno = d.dno
GROUP BY d.dno, n_listings
"""

EMPLOYEE_DEPARTMENT_UNMATCHED = """
SELECT *, if(dno IS NULL, 'null_key', 'no_match') AS reason
FROM (
    SELECT 'employee' AS side, dno, ename AS name FROM employees ANTI JOIN departments USING (dno)
    UNION ALL
    SELECT 'department', dno, dname FROM departments ANTI JOIN employees USING (dno))
"""

EMPLOYEE_CURRENT_DEPARTMENT = """
SELECT ename, dno, address, dname, named_at
FROM employees
LEFT JOIN (
    SELECT dno, dname, received_at AS named_at
    FROM departments
    WHERE dname IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dno ORDER BY received_at DESC, dname) = 1
) USING (dno)
"""

STREAM_EMPLOYEE_DEPARTMENTS = """
SELECT dno, ename, dname, greatest(e.received_at, d.received_at) AS matched_at
FROM employees e JOIN departments d USING (dno)
"""
