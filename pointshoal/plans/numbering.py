"""Consecutive row numbers, running totals and top-N rows, without moving a table or group to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from pointshoal.plans.joins import lookup_join
from pointshoal.plans.scratch import materialize
from pointshoal.plans.sizing import task_rows
from pointshoal.plans.tasks import inline_table, values

# Spark only pushes a per-group limit below the shuffle for limits up to this threshold.
PARTIAL_TOP_ROWS = 1_000


def with_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a zero-based global row number: range-partition, number the rows of each partition, and add its offset."""
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy("_range").agg(
        count(lit(1)).alias("size"), F.min("_serial").alias("first")
    )
    partition_stats = partition_stats.toArrow().sort_by("_range")
    sizes = values(partition_stats, "size")
    offsets = sizes.cumsum() - sizes - values(partition_stats, "first")
    offsets_df = inline_table(
        df.sparkSession,
        {"_range": partition_stats["_range"], "_shift": offsets},
        "_range int, _shift long",
    )
    row_number = col("_serial") + col("_shift")
    return sorted_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, row_number.alias(output_col)
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[str | Column], weight_col: str, output_col: str
) -> DataFrame:
    """Add the sum of the numeric ``weight_col`` over all preceding rows. Collects one subtotal per task-sized bucket."""
    bucket = expr(f"_number div {task_rows(df.sparkSession)}")
    numbered = with_row_number(df, order_by, "_number").withColumn("_stretch", bucket)
    subtotals = (
        numbered.groupBy("_stretch")
        .agg(F.sum(weight_col).alias("sum"))
        .toArrow()
        .sort_by("_stretch")
    )
    columns = {
        "_stretch": subtotals["_stretch"],
        "_before": values(subtotals, "sum").cumsum() - values(subtotals, "sum"),
    }
    sum_type = df.select(F.sum(weight_col)).dtypes[0][1]
    offsets_df = broadcast(
        inline_table(df.sparkSession, columns, f"_stretch long, _before {sum_type}")
    )
    running_total = (
        col("_before")
        + F.sum(weight_col).over(Window.partitionBy("_stretch").orderBy("_number"))
        - col(weight_col)
    )
    return numbered.join(offsets_df, "_stretch").select(
        *df.columns, running_total.alias(output_col)
    )


def with_row_number_in_group(
    df: DataFrame, by: Sequence[str], row_number_col: str, output_col: str
) -> DataFrame:
    """Add a zero-based row number per group, given a global ``row_number_col`` in which each group is contiguous."""
    if not by:
        return df.withColumn(output_col, col(row_number_col))
    group_offsets = materialize(
        df.groupBy(*by).agg(F.min(row_number_col).alias("_start"))
    )
    return lookup_join(df, group_offsets, by).select(
        *df.columns, (col(row_number_col) - col("_start")).alias(output_col)
    )


def top_rows(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return each group's first ``limit`` rows, with their zero-based rank in ``output_col``."""
    if limit > PARTIAL_TOP_ROWS:
        numbered = with_row_number_in_group(
            with_row_number(df, [*by, *order_by], "_overall"),
            by,
            "_overall",
            output_col,
        )
        return numbered.filter(col(output_col) < limit).drop("_overall")
    if not by:
        return (
            df.orderBy(*order_by)
            .limit(limit)
            .withColumn(output_col, monotonically_increasing_id())
        )
    ranked = df.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(col(output_col) <= limit).withColumn(
        output_col, col(output_col).cast("long") - 1
    )
