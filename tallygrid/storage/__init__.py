"""Plain, intermediate and updatable Parquet tables on shared storage."""
