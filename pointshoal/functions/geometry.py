"""Column expressions for coordinates and distances.

Points use one double column per dimension, which keeps their arithmetic in whole-stage codegen. Wide
expressions are built as SQL strings, because building them through the Column API takes seconds.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

XY = ("x", "y")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(value: float) -> str:
    """Format a finite double as a SQL literal that round-trips exactly."""
    return f"({float(value)!r}D)"


def prefix_coords(prefix: str, coords: Sequence[str]) -> dict[str, str]:
    """Map each coordinate name to a prefixed one, such as ``x`` to ``center_x``."""
    return {name: f"{prefix}_{name}" for name in coords}


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinity, and null for null. The range check supports Parquet predicate pushdown."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def all_finite(coords: Iterable[str]) -> Column:
    """Return true if every named column holds a finite number."""
    range_sql = f"BETWEEN {double_sql(-sys.float_info.max)} AND {double_sql(sys.float_info.max)}"
    return expr(" AND ".join(f"{quoted(name)} {range_sql}" for name in coords))


def squared_distance_sql(left: Iterable[str], right: Iterable[str]) -> str:
    """Build the SQL for the squared distance between two points whose coordinates are SQL expressions."""
    return " + ".join(
        f"({a} - {b}) * ({a} - {b})" for a, b in zip(left, right, strict=True)
    )


def squared_distance(left: Iterable[str], right: Iterable[str]) -> Column:
    """Return the squared distance between two points whose coordinates are given as column names."""
    return expr(squared_distance_sql(map(quoted, left), map(quoted, right)))


def squared_distance_to_box(
    coords: Iterable[str], min_corner_col: str, max_corner_col: str
) -> Column:
    """Return the squared distance to a bounding box with array corners, a lower bound for any point inside it."""
    axis_distances = (
        f"greatest({quoted(min_corner_col)}[{axis}] - {name}, {name} - {quoted(max_corner_col)}[{axis}], 0D)"
        for axis, name in enumerate(map(quoted, coords))
    )
    # In high-dimensional joins, aggregate() is three times as fast as the unrolled sum.
    return expr(
        f"aggregate(array({', '.join(axis_distances)}), 0D, (total, gap) -> total + gap * gap)"
    )
