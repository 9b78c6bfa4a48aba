"""Agreement metrics for two labelings of the same points, computed from their contingency table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, grouping, lit, when

from pointshoal.plans.sizing import inline_or_materialize


def compare_labelings(points: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Return the count ``n`` for each combination of two label columns, with the overall ``adjusted_rand`` index."""
    contingency = inline_or_materialize(
        points.groupBy(first_col, second_col).agg(count(lit(1)).alias("n"))
    )
    return contingency.withColumn(
        "adjusted_rand",
        rand_indices(contingency, first_col, second_col)
        .select("adjusted_rand")
        .scalar(),
    )


def rand_indices(
    contingency: DataFrame, first_col: str, second_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rand_index`` and ``adjusted_rand`` for each contingency table of counts ``n``.

    Pair counts use decimals because they overflow a bigint beyond four billion points.
    """
    grouping_sets = [
        [*by, first_col, second_col],
        [*by, first_col],
        [*by, second_col],
        list(by),
    ]
    totals = contingency.groupingSets(grouping_sets, *by, first_col, second_col).agg(
        (grouping(first_col) == 0).alias("_by_first"),
        (grouping(second_col) == 0).alias("_by_second"),
        F.sum("n").cast("decimal(18, 0)").alias("n"),
    )

    def count_pairs(by_first: bool, by_second: bool) -> Column:
        in_grouping_set = (col("_by_first") == by_first) & (
            col("_by_second") == by_second
        )
        return F.sum(when(in_grouping_set, col("n") * (col("n") - 1)))

    in_both = count_pairs(True, True)
    total_pairs = count_pairs(False, False)
    in_first = count_pairs(True, False)
    in_second = count_pairs(False, True)
    pair_counts = totals.groupBy(*by).agg(
        in_both.cast("double").alias("both"),
        (in_first - in_both).cast("double").alias("first_only"),
        (in_second - in_both).cast("double").alias("second_only"),
        (total_pairs - in_first - in_second + in_both).cast("double").alias("neither"),
    )
    rand_expr = "try_divide(both + neither, both + neither + first_only + second_only)"
    denominator = "(both + first_only) * (first_only + neither) + (both + second_only) * (second_only + neither)"
    adjusted_expr = f"coalesce(try_divide(2 * (both * neither - first_only * second_only), {denominator}), 1D)"
    return pair_counts.select(
        *by,
        expr(rand_expr).alias("rand_index"),
        expr(adjusted_expr).alias("adjusted_rand"),
    )
