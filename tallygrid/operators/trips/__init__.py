"""Operators on taxi trip reports. See ``sources.trip_files`` for the schema.

Unless documented otherwise, resent reports and refunds (negative amounts) are treated like any other row.
"""
