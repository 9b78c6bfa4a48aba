"""Path operations on a forest using pointer doubling (binary lifting), so even a long chain takes few iterations.

A forest is a DataFrame of links from a child id ``below`` to a parent id ``above``, with at most one link per child.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, when

from pointshoal.functions.geometry import prefix_coords
from pointshoal.plans.joins import lookup_join
from pointshoal.plans.scratch import known_row_count, materialize, release

UPWARD = ("below", "above")
DOWNWARD = ("above", "below")


def jump_tables(links: DataFrame) -> list[DataFrame]:
    """Build the tables that map each id to its ancestor 1, 2, 4, ... links above, where one exists.

    Every other column of ``links`` holds its maximum along the path to that ancestor.
    """
    lower_cols = prefix_coords("_lower", links.drop(*UPWARD).columns)
    max_exprs = [
        greatest(name, lower_col).alias(name) for name, lower_col in lower_cols.items()
    ]
    jumps = []
    jump = materialize(links.select(*UPWARD, *lower_cols))
    while known_row_count(jump):
        jumps.append(jump)
        doubled = lookup_join(
            jump.toDF("_start", "below", *lower_cols.values()), jump, ["below"]
        )
        jump = materialize(
            doubled.select(col("_start").alias("below"), "above", *max_exprs)
        )
    return jumps


def ascend_links(
    df: DataFrame, jumps: Sequence[DataFrame], can_traverse: Column
) -> DataFrame:
    """Move each row's ``below`` id up the forest until the next link fails ``can_traverse`` for that row.

    The condition must be an upper bound on the links' values, so that it holds for a jump if it does for all its links.
    """
    next_id = when(can_traverse, col("above")).otherwise(col("below"))
    intermediates = []
    for jump in reversed(jumps):
        df = materialize(
            lookup_join(df, jump, ["below"], "left")
            .withColumn("below", next_id)
            .select(*df.columns)
        )
        release(*intermediates)
        intermediates = [df]
    return df


def aggregate_along_paths(
    df: DataFrame,
    jumps: Sequence[DataFrame],
    direction: tuple[str, str],
    **agg_funcs: Callable[[str], Column],
) -> DataFrame:
    """Propagate each id's values to all its ancestors (``UPWARD``) or descendants (``DOWNWARD``) and aggregate them.

    ``df`` has the id column followed by the columns in ``agg_funcs``, which maps each to an aggregate such as sum or min.
    """
    (source, target), key, intermediates = direction, df.columns[0], []
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    for jump in jumps:
        propagated = lookup_join(
            jump.select(source, target).toDF(key, "_target"),
            df,
            [key],
            salt=direction == DOWNWARD,
        )
        df = materialize(
            df.union(propagated.select("_target", *agg_funcs))
            .groupBy(key)
            .agg(*agg_exprs)
        )
        release(*intermediates)
        intermediates = [df]
    return df
