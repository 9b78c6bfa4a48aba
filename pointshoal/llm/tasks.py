"""Helpers for running Python code in Spark tasks without requiring this package on the executors."""

from __future__ import annotations

import itertools
import pickle
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from pointshoal.plans.tasks import to_arrow
from pointshoal.sources.filesystem import get_qualified_uri

ROW_BATCH_SIZE = 256


def apply_arrow_udf(func: Callable, column: Column, return_type: str) -> Column:
    """Apply a function to each value of a column, transferring the data in Arrow batches."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(batch: pa.Array) -> pa.Array:
        return pa.array([func(item.as_py()) for item in batch], arrow_type)

    return arrow_udf(apply, data_type)(column)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through a row generator, holding only a small batch of rows as Python objects."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for offset in range(0, len(batch), ROW_BATCH_SIZE):
                yield from zip(
                    *(
                        column.to_pylist()
                        for column in batch.slice(offset, ROW_BATCH_SIZE).columns
                    )
                )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(iter_rows(batches))
        while rows := list(itertools.islice(results, ROW_BATCH_SIZE)):
            yield from to_arrow(
                dict(zip(arrow_schema.names, zip(*rows))), arrow_schema
            ).to_batches()

    return df.mapInArrow(apply, schema)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size model together with its code. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickledWithCode(model))


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a URI that tasks can open with PyArrow."""
    return re.sub("^s3[an]:", "s3:", get_qualified_uri(spark, path))


class _PickledWithCode:
    def __init__(self, model: object):
        self.pickled = cloudpickle.dumps(model)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)
