"""Named queries. Each takes a session and the folder that holds the tables of ``plans.catalog``.

Beside each module, one ending in ``_sql`` states the same results in DuckDB SQL, for the tests.
"""
