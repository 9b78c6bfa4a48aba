"""Helpers for applying NumPy functions to bounded groups or chunks of a DataFrame via Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pointshoal.functions.geometry import quoted
from pointshoal.plans.sizing import broadcast_rows

Columns = Mapping[str, np.ndarray | pa.Array | pa.ChunkedArray | list] | pa.Table
TableFunction = Callable[[pa.Table], Columns]
CHUNK_ROWS = 1 << 15


def values(rows: pa.Table, name: str) -> np.ndarray:
    """Return a column as a NumPy array. The column must not contain nulls."""
    return rows[name].to_numpy(zero_copy_only=False)


def to_coordinate_array(rows: pa.Table, coords: Sequence[str]) -> np.ndarray:
    """Return the coordinate columns as an array of shape ``(dimensions, points)``."""
    return np.array([values(rows, name) for name in coords], dtype=np.float64)


def double_columns_schema(names: Iterable[str]) -> str:
    """Build a DDL schema string with one double column per name."""
    return ", ".join(f"{quoted(name)} double" for name in names)


def to_arrow(columns: Columns, schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from named columns, ordered and cast to match ``schema``."""
    return pa.Table.from_pydict({name: columns[name] for name in schema.names}, schema)


def inline_table(spark: SparkSession, columns: Columns, schema: str) -> DataFrame:
    """Create a DataFrame from small local data, such as a fitted model, that is inlined in the query plan."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(to_arrow(columns, to_arrow_schema(struct)), struct)


def inline_rows(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Like ``inline_table``, but create the DataFrame from row tuples."""
    names = StructType.fromDDL(schema).names
    return inline_table(
        spark, {name: [row[i] for row in rows] for i, name in enumerate(names)}, schema
    )


def apply_per_group(
    df: DataFrame, keys: Sequence[str], func: TableFunction, schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that every group fits in a task's memory.

    ``schema`` describes the columns that ``func`` returns; the grouping keys are prepended to them.
    """
    keyed_func, output_schema = _wrap_with_keys(df, keys, func, schema)
    return df.groupBy(*keys).applyInArrow(keyed_func, output_schema)


def apply_per_chunk(
    df: DataFrame,
    keys: Sequence[str],
    func: TableFunction,
    schema: str,
    rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Like ``apply_per_group``, but without a shuffle: ``func`` receives up to ``rows`` rows of a group at a time."""
    keyed_func, output_schema = _wrap_with_keys(df, keys, func, schema)

    def apply_to_partition(batches):
        for chunk in _iter_chunks(batches, rows):
            key_changed = np.zeros(len(chunk) - 1, dtype=bool)
            for key in keys:
                key_changed |= values(chunk, key)[1:] != values(chunk, key)[:-1]
            bounds = np.r_[0, np.flatnonzero(key_changed) + 1, len(chunk)]
            for start, stop in zip(bounds, bounds[1:]):
                yield from keyed_func(chunk[start:stop]).to_batches()

    return (df.sortWithinPartitions(*keys) if keys and rows > 1 else df).mapInArrow(
        apply_to_partition, output_schema
    )


def sum_over_chunks(
    df: DataFrame,
    func: Callable[[pa.Table], np.ndarray],
    shape: tuple[int, ...],
    rows: int = CHUNK_ROWS,
) -> np.ndarray:
    """Sum the small arrays that ``func`` returns for each chunk of a scanned or cached table.

    Each task computes a partial sum. If these are too large to collect, they are first aggregated with a shuffle.
    """

    def sum_partition(batches):
        total = sum(map(func, _iter_chunks(batches, rows)), np.zeros(shape)).ravel()
        yield pa.record_batch({"position": np.arange(total.size), "total": total})

    totals = df.mapInArrow(sum_partition, "position long, total double")
    if df.rdd.getNumPartitions() * np.prod(shape) > broadcast_rows(df.sparkSession):
        totals = totals.groupBy("position").agg(F.sum("total").alias("total"))
    totals = totals.toArrow()
    return (
        np.bincount(
            values(totals, "position"), values(totals, "total"), np.prod(shape)
        ).reshape(shape)
        * 1.0
    )


def _wrap_with_keys(
    df: DataFrame, keys: Sequence[str], func: TableFunction, schema: str
):
    output_schema = StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def apply_with_keys(rows):
        columns = dict(func(rows))
        first_row_indices = np.zeros(len(next(iter(columns.values()))), dtype=np.int64)
        return to_arrow(
            columns | {key: rows[key][:1].take(first_row_indices) for key in keys},
            arrow_schema,
        )

    return apply_with_keys, output_schema


def _iter_chunks(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= rows:
            yield table[:rows]
            table = table[rows:]
        buffered = table.to_batches() if len(table) else []
    if buffered:
        yield pa.Table.from_batches(buffered)
