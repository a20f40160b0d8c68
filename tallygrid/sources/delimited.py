"""Parser for headerless comma-separated lines with positional fields."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numeric import is_false_or_null
from tallygrid.functions.parsing import (
    is_blank,
    parse_integer,
    parse_number,
    parse_time,
    split_fields,
)
from tallygrid.sources.quarantine import build_parse_error, with_rejection

_PARSERS: dict[str, Callable[[Column], Column]] = {
    "string": lambda text: F.when(text != "", text),
    "int": partial(parse_integer, data_type="int"),
    "bigint": parse_integer,
    "double": parse_number,
    "timestamp_ntz": parse_time,
}

# Rejection reason for each data type when its parser returns null.
_REJECTION_REASONS = {
    "string": "missing",
    "int": "bad_integer",
    "bigint": "bad_integer",
    "double": "bad_number",
    "timestamp_ntz": "bad_time",
}


@dataclass(frozen=True)
class Field:
    """Schema of a positional field. Optional fields may be empty; index fields must be non-negative."""

    name: str
    data_type: str
    optional: bool = False
    is_index: bool = False

    def __post_init__(self) -> None:
        if self.data_type not in _PARSERS:
            raise ValueError(
                f"field {self.name} must have one of the types {', '.join(_PARSERS)}"
            )


VALUE_FIELDS = (Field("k", "bigint"), Field("v", "double"))
EMPLOYEE_FIELDS = (
    Field("ename", "string"),
    Field("dno", "bigint"),
    Field("address", "string"),
)
DEPARTMENT_FIELDS = (Field("dname", "string"), Field("dno", "bigint"))
ENTRY_FIELDS = (
    Field("i", "bigint", is_index=True),
    Field("j", "bigint", is_index=True),
    Field("v", "double"),
)


def parse_delimited(
    lines: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each line's leading fields into typed columns, ignoring extra fields and blank lines.

    Returns the ``keep`` columns of ``lines``, one column per field, and ``rejected``.
    """
    line = F.col("line")
    raw_fields = split_fields(line, len(fields) + 1)
    return parse_fields(lines.filter(~is_blank(line)), raw_fields, fields, keep)


def parse_fields(
    lines: DataFrame,
    raw_fields: Column,
    fields: Sequence[Field],
    keep: Sequence[str] = (),
    *,
    exact_width: bool = False,
) -> DataFrame:
    """Parse the ``raw_fields`` array into typed columns, rejecting a line at its first invalid field."""
    tokens = F.col("_texts")
    field_no = F.col("_field_no")
    text_exprs = {}
    value_exprs = {}
    invalid_flags = []
    for index, field in enumerate(fields):
        text_col = f"_text_{index}"
        value_col = f"_value_{index}"
        text_exprs[text_col] = F.get(tokens, index)
        value_exprs[value_col] = _PARSERS[field.data_type](F.col(text_col))
        invalid_flags.append(
            _is_invalid_field(field, F.col(text_col), F.col(value_col))
        )
    validated = (
        lines.withColumn("_texts", raw_fields)
        .withColumns(text_exprs)
        .withColumns(value_exprs)
        .withColumn(
            "_field_no", F.array_position(F.array(*invalid_flags), True).cast("int")
        )
    )

    text_col = F.get(tokens, field_no - 1)
    is_index = F.get(F.lit([field.is_index for field in fields]), field_no - 1)
    reason = (
        F.when(is_false_or_null(text_col != ""), "missing")
        .when(is_index & (parse_integer(text_col) < 0), "negative_index")
        .otherwise(
            F.get(
                F.lit([_REJECTION_REASONS[field.data_type] for field in fields]),
                field_no - 1,
            )
        )
    )
    first_error = F.when(field_no > 0, build_parse_error(field_no, reason))
    if exact_width:
        mismatch_pos = F.least(F.size(tokens), F.lit(len(fields))) + 1
        width_error = F.when(
            F.size(tokens) != len(fields),
            build_parse_error(mismatch_pos, "wrong_width"),
        )
        first_error = width_error.otherwise(first_error)
    field_columns = [
        F.col(column).alias(field.name) for column, field in zip(value_exprs, fields)
    ]
    return with_rejection(validated, [*keep, *field_columns], first_error)


def _is_invalid_field(field: Field, text: Column, value: Column) -> Column:
    is_invalid = is_false_or_null(value >= 0) if field.is_index else value.isNull()
    return is_invalid & (text != "") if field.optional else is_invalid
