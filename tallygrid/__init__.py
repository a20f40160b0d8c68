"""Batch and streaming analytics on Spark for keyed tables, taxi trips, matrices and graphs."""

__version__ = "0.1.0"
