"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
import string
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    get,
    length,
    lit,
    lower,
    octet_length,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)


def null_to_empty(text: str | Column) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def utf8_bytes(text: str | Column) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. ASCII-only strings use ``lower``, which is much faster than ``translate``."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def document_key(text_hash: Column | None = None) -> Column:
    """Build a composite key that identifies documents even with null or duplicate ids. Keys sort by id, nulls last."""
    doc_id = col("doc_id")
    text_hash = xxhash64("text") if text_hash is None else text_hash
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name that does not collide with input columns."""
    return f"_{prefix}_{uuid.uuid4().hex}"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``, so array functions don't recompute it per element."""
    return transform(array(value), lambda x: func(x))[0]


def long_array(values: Sequence[int]) -> Column:
    """Build a constant ``array<long>`` column from a single literal, regardless of its length."""
    return from_json(lit(json.dumps([int(value) for value in values])), "array<long>")


def count_below(bounds: Sequence[int], value: Column) -> Column:
    """Count the ascending ``bounds`` that are less than ``value`` using binary search. Returns 0 for null."""
    bounds_array = long_array(bounds)
    strides = array(*(lit(1 << bit) for bit in range(len(bounds).bit_length(), -1, -1)))

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(bounds_array, count + stride - 1) < value, count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), advance)
