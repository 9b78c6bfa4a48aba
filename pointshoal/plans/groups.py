"""Separate light groups, which fit in one task, from heavy groups, which must be distributed over many."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from pointshoal.plans.joins import lookup_join
from pointshoal.plans.scratch import (
    known_row_count,
    materialize,
    materialize_with_metrics,
)
from pointshoal.plans.sizing import inline_or_materialize, task_count

SIZE_COL = "_size"
FEW_GROUPS = 256


class _GroupSizeStats(NamedTuple):
    sizes: DataFrame
    groups: int
    rows: int
    largest: int

    @classmethod
    def of(cls, sizes: DataFrame) -> _GroupSizeStats:
        sizes, metrics = materialize_with_metrics(
            sizes, total=F.sum(SIZE_COL), largest=F.max(SIZE_COL)
        )
        return cls(
            sizes, metrics["rows"], metrics["total"] or 0, metrics["largest"] or 0
        )


class Groups:
    """A DataFrame with lazily computed group sizes. Without keys, it is treated as a single group.

    Keys must not be null. Computing the sizes scans the DataFrame once; pass ``rows`` if its row count is known.
    """

    def __init__(self, df: DataFrame, by: Sequence[str] = (), rows: int | None = None):
        self.df = df
        self.by = list(by)
        rows = known_row_count(df) if rows is None else rows
        if rows is not None:
            self.rows = rows

    @classmethod
    def materialized(cls, df: DataFrame, by: Sequence[str] = ()) -> Groups:
        """Materialize a DataFrame that is too expensive to recompute, and return its groups."""
        return cls(materialize(df), by)

    @cached_property
    def rows(self) -> int:
        return self._census.rows if self.by else self.df.count()

    @property
    def largest(self) -> int:
        return self._census.largest if self.by else self.rows

    @property
    def sizes(self) -> DataFrame:
        """The keys and row count of every group."""
        return self._census.sizes

    def with_sizes(self) -> DataFrame:
        """Add the group size to each row."""
        return (
            lookup_join(self.df, self.sizes, self.by)
            if self.by
            else self.df.withColumn(SIZE_COL, lit(self.rows))
        )

    def all_within(self, limit: int) -> bool:
        """Return whether every group has at most ``limit`` rows."""
        return self.rows <= limit or self.largest <= limit

    def by_size(
        self,
        limit: int,
        light: Callable[[DataFrame], DataFrame],
        heavy: Callable[[Groups], DataFrame],
    ) -> DataFrame:
        """Apply ``light`` to the groups of at most ``limit`` rows and ``heavy`` to the rest, and union the results."""
        branches = zip((light, heavy), self.split(limit))
        return union_all(
            transform(subset) for transform, subset in branches if subset is not None
        )

    def split(self, limit: int) -> tuple[DataFrame | None, Groups | None]:
        """Return the rows of the light groups, partitioned by group, and the heavy groups. Either may be None."""
        if self.all_within(limit):
            return self._partitioned(self.df), None
        if self.largest == self.rows:
            return None, self
        heavy_stats = _GroupSizeStats.of(self.sizes.filter(col(SIZE_COL) > limit))
        heavy_keys = inline_or_materialize(
            heavy_stats.sizes.select(*self.by), heavy_stats.groups
        )
        heavy = Groups(lookup_join(self.df, heavy_keys, self.by, "left_semi"), self.by)
        heavy._census = heavy_stats
        return (
            self._partitioned(lookup_join(self.df, heavy_keys, self.by, "left_anti")),
            heavy,
        )

    def in_long_runs(self, tiebreaker: str) -> DataFrame:
        """Range-partition so each partition holds many rows per group. With few groups, no shuffle is needed."""
        if not self.by or self._census.groups <= FEW_GROUPS:
            return self.df
        return self.df.repartitionByRange(
            task_count(self.df.sparkSession, self.rows), *self.by, tiebreaker
        )

    @cached_property
    def _census(self) -> _GroupSizeStats:
        return _GroupSizeStats.of(
            self.df.groupBy(*self.by).agg(count(lit(1)).alias(SIZE_COL))
        )

    def _partitioned(self, df: DataFrame) -> DataFrame:
        return (
            df.repartition(task_count(df.sparkSession, self.rows), *self.by)
            if self.by
            else df
        )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def first_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's first row in ascending ``order_by`` order, with partial aggregation before the shuffle."""
    other_cols = [
        name for name in df.columns if name not in by and name not in order_by
    ]
    first_rows = df.groupBy(*by).agg(
        F.min(struct(*order_by, *other_cols)).alias("_first")
    )
    return first_rows.filter(col("_first").isNotNull()).select(*by, "_first.*")
