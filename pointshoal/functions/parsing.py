"""Parsing of point lines: finite decimal numbers such as ``x,y``, with optional padding and trailing fields."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    regexp_replace,
    size,
    split,
    substring_index,
    when,
)

from pointshoal.functions.geometry import all_finite, is_finite

# Fields may be padded with characters 0x00 to 0x20 (space), the same ones that Spark's cast trims.
PADDING_PATTERN = r"[\x00-\x20]"
# Letters in numeric literals that Spark's cast accepts but this format rejects: 0x1p3, 5f and 5d.
NON_DECIMAL_CHARS = "xXfFdD"


def extract_leading_fields(line: Column, n_fields: int = 2) -> Column:
    """Truncate a line to its first ``n_fields`` comma-separated fields."""
    return substring_index(line, ",", n_fields)


def split_fields(leading_fields: Column, n_fields: int = 2) -> list[Column]:
    """Split ``extract_leading_fields`` output, with nulls for missing fields. Two fields skip the array for speed."""
    if n_fields == 2:
        return [
            substring_index(leading_fields, ",", 1),
            when(
                leading_fields.contains(","), substring_index(leading_fields, ",", -1)
            ),
        ]
    parts = split(leading_fields, ",")
    return [get(parts, index) for index in range(n_fields)]


def parse_number(field: Column) -> Column:
    """Parse a field as a double, which may be non-finite. Return null if it is not a decimal number."""
    has_non_decimal_char = reduce(
        operator.or_, (field.contains(char) for char in NON_DECIMAL_CHARS)
    )
    return when(~has_non_decimal_char, field.try_cast("double"))


def extract_point_text(line: Column, dims: int = 2) -> Column:
    """Return the coordinate fields of a valid line with the padding removed."""
    return regexp_replace(extract_leading_fields(line, dims), f"{PADDING_PATTERN}+", "")


def line_error_reason(line: Column, parsed_cols: Sequence[str]) -> Column:
    """Return the reason a line is invalid, given its parsed coordinate columns, or null if it is a valid point."""
    first_field_error = coalesce(
        *(
            when(~is_finite(col(name)).eqNullSafe(True), f"bad_{name}")
            for name in parsed_cols
        )
    )
    return (
        when(all_finite(parsed_cols), lit(None))
        .when(line.rlike(rf"\A{PADDING_PATTERN}*+\z"), "blank")
        .when(
            size(split(line, ",", len(parsed_cols))) < len(parsed_cols),
            "too_few_fields",
        )
        .otherwise(first_field_error)
    )
