"""Parser for adjacency-list lines: a vertex id followed by zero or more out-neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.parsing import is_blank, parse_integer, split_fields
from tallygrid.sources.quarantine import build_parse_error, with_rejection


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Parse each line containing a token into ``id``, ``neighbours`` and ``rejected``.

    Blank tokens are dropped. The whole line is rejected if any other token is not a 64-bit integer.
    """
    tokenized = (
        lines.filter(F.col("line").rlike("[^, ]"))
        .withColumn("_tokens", split_fields(F.col("line")))
        .withColumn(
            "_values", F.transform("_tokens", lambda token: parse_integer(token))
        )
    )
    invalid_flags = F.zip_with(
        "_tokens", "_values", lambda token, id_: id_.isNull() & ~is_blank(token)
    )
    validated = tokenized.withColumns(
        {
            "_first_bad": F.array_position(invalid_flags, True),
            "_ids": F.array_compact("_values"),
        }
    )
    error_pos = F.col("_first_bad")
    ids = F.col("_ids")
    columns = [
        F.get(ids, 0).alias("id"),
        F.slice(ids, 2, F.size(ids)).alias("neighbours"),
    ]
    return with_rejection(
        validated,
        columns,
        F.when(error_pos > 0, build_parse_error(error_pos, "bad_integer")),
    )
