"""Joins that stay balanced when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from pointshoal.functions.geometry import quoted
from pointshoal.plans.sizing import broadcast_rows, fits_broadcast, task_rows

SALT_COL = "_salt"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    salt: bool = True,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key: a broadcast join if it is small, otherwise a salted join.

    The lookup table is read more than once, so it should be stored, inlined or materialized. Detecting hot
    keys takes an extra scan of ``df``; pass ``salt=False`` to skip it when no key can be hot.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    if not salt:
        return df.join(lookup_df, list(on), how)
    df, lookup_df, join_keys = salt_hot_keys(df, lookup_df, on)
    return df.join(lookup_df, join_keys, how).drop(*join_keys[len(on) :])


def salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of ``df``, and replicate the matching rows of ``lookup_df`` for every salt value.

    Returns both sides and the new join keys.
    """
    spark = df.sparkSession
    salts_needed = ceil(count(lit(1)) / (2 * task_rows(spark))).cast("int")
    hot_keys = df.groupBy(*on).agg(salts_needed.alias("_salts")).filter("_salts > 1")
    top_hot_keys = (
        hot_keys.orderBy(desc("_salts")).limit(broadcast_rows(spark)).toArrow()
    )
    if not len(top_hot_keys):
        return df, lookup_df, list(on)

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.join(
            broadcast(spark.createDataFrame(top_hot_keys).toDF(*on, num_salts_col)),
            list(on),
            "left",
        )
        return with_salt_counts.select(*map(quoted, side.columns), salt)

    salt_col, num_salts_col = (
        _unique_name(name, [*df.columns, *lookup_df.columns])
        for name in (SALT_COL, "_salts")
    )
    num_salts = coalesce(num_salts_col, lit(1))
    # Hashing the partition id spreads duplicate rows and, unlike the row position, is stable across task retries.
    row_hash = xxhash64(
        spark_partition_id(),
        *(quoted(field.name) for field in df.schema if _is_hashable(field.dataType)),
    )
    return (
        add_salt(df, pmod(row_hash, num_salts).cast("int").alias(salt_col)),
        add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)).alias(salt_col)),
        [*on, salt_col],
    )


def with_group_values(
    df: DataFrame, lookup_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the columns of an inlined or materialized table with at most one row per group, or in total if ``by`` is empty."""
    if by:
        return lookup_join(df, lookup_df, by, "left")
    return df.withColumns(
        {name: lookup_df.select(name).scalar() for name in lookup_df.columns}
    )


def with_global_aggregates(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates of an inlined or materialized DataFrame to each of its rows, as scalar subqueries."""
    return df.withColumns(
        {name: df.select(expr).scalar() for name, expr in aggregates.items()}
    )


def _unique_name(name: str, existing_names: Sequence[str]) -> str:
    return (
        _unique_name(f"{name}_", existing_names)
        if name in map(str.lower, existing_names)
        else name
    )


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))
