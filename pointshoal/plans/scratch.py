"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a result there truncates its lineage, lets several plans reuse it, and preserves it when executors are lost.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from pointshoal.sources.filesystem import TemporaryFolder


class _MaterializedInfo(NamedTuple):
    path: str
    rows: int


_folder_by_application: dict[str, TemporaryFolder] = {}
_materialized_tables: WeakKeyDictionary[DataFrame, _MaterializedInfo] = (
    WeakKeyDictionary()
)
_paths_in_scope: ContextVar[list[str]] = ContextVar("paths_in_scope")


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a new path in shared storage, valid until the application or the enclosing ``scratch_scope`` ends."""
    path = _folder(spark).new_path(name)
    _paths_in_scope.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch paths that this thread created inside the ``with`` statement."""
    paths: list[str] = []
    token = _paths_in_scope.set(paths)
    try:
        yield
    finally:
        _paths_in_scope.reset(token)
        for path in paths:
            _folder(spark).take_back(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return tempfile.gettempdir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it to shared storage, and read it back."""
    return materialize_with_metrics(df)[0]


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame, collecting its row count (``rows``) and any other aggregates during the write."""
    return materialize_step(df.sparkSession, lambda: df, **aggregates)


def materialize_step(
    spark: SparkSession, step: Callable[[], DataFrame], **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize_with_metrics`` for the result of ``step``, whose own scratch tables are deleted afterwards."""
    path = scratch_path(spark, "table")
    observation = Observation()
    metric_exprs = (
        expr.alias(name) for name, expr in {"rows": count(lit(1)), **aggregates}.items()
    )
    with scratch_scope(spark):
        result = step().observe(observation, *metric_exprs)
        result.write.parquet(path)
    materialized_df = spark.read.schema(result.schema).parquet(path)
    metrics = observation.get
    _materialized_tables[materialized_df] = _MaterializedInfo(path, metrics["rows"])
    return materialized_df, metrics


def known_row_count(df: DataFrame) -> int | None:
    """Return the row count of a materialized table, or None for any other DataFrame."""
    return _materialized_tables[df].rows if df in _materialized_tables else None


def release(*dfs: DataFrame) -> None:
    """Delete materialized tables that no plan will read again. Other DataFrames are ignored."""
    for df in dfs:
        if df in _materialized_tables:
            _folder(df.sparkSession).take_back(_materialized_tables.pop(df).path)


def _folder(spark: SparkSession) -> TemporaryFolder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _folder_by_application:
        _folder_by_application[app_id] = TemporaryFolder(
            spark, checkpoint_root(spark), "pointshoal"
        )
    return _folder_by_application[app_id]
