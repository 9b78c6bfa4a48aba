"""Versioned Parquet storage for jobs that must recover from an interruption at any point."""

from __future__ import annotations

import itertools
import math
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from pointshoal.sources.filesystem import (
    glob_exists,
    create_marker,
    iter_names_descending,
)

# Commit markers are bucketed by version, dropping this many trailing digits, to keep listings small as history grows.
VERSION_BUCKET_DIGITS = 3


class Versions:
    """A folder of Parquet datasets versioned by iteration, load or micro-batch.

    Each version is written to a unique path and then committed with an empty marker file, so nothing is
    overwritten and readers never see a partial write. Saves are idempotent per version, which makes
    micro-batch retries safe. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __contains__(self, version: int) -> bool:
        return glob_exists(self.spark, f"{self._shelf(version)}/{version:019d}-*")

    def last_number(self) -> int | None:
        """Return the latest committed version number, or None if the store is empty."""
        return next((version for version, _ in self._from_last()), None)

    def save(self, version: int, df: DataFrame) -> None:
        """Write and commit a version, unless it is already committed."""
        if version < 0:
            raise ValueError(f"A version number cannot be negative: {version}.")
        if version not in self:
            name = f"{version:019d}-{uuid.uuid4().hex}"
            df.write.parquet(f"{self.folder}/{name}")
            create_marker(self.spark, f"{self._shelf(version)}/{name}")

    def save_batch(self, batch_id: int, batch: DataFrame) -> None:
        """Save a micro-batch. A retried batch is still evaluated, which is required to update the query's state."""
        if batch_id in self:
            batch.write.format("noop").mode("append").save()
        self.save(batch_id, batch)

    def append(self, df: DataFrame) -> None:
        """Save a DataFrame as the next version."""
        last_version = self.last_number()
        self.save(0 if last_version is None else last_version + 1, df)

    def latest(
        self, up_to: float = math.inf, count: int | None = 1
    ) -> DataFrame | None:
        """Read the latest ``count`` versions up to and including ``up_to``, or return None if there are none."""
        paths = list(
            itertools.islice(
                (path for version, path in self._from_last() if version <= up_to), count
            )
        )
        return self.spark.read.parquet(*paths) if paths else None

    def all(self, after: int = -1) -> DataFrame | None:
        """Read the versions greater than ``after`` (all by default), or return None if there are none."""
        paths = [path for _, path in self._after(after)]
        return self.spark.read.parquet(*paths) if paths else None

    def count(self, after: int = -1) -> int:
        """Count the versions greater than ``after``."""
        return sum(1 for _ in self._after(after))

    def _after(self, version: int) -> Iterator[tuple[int, str]]:
        return itertools.takewhile(lambda entry: entry[0] > version, self._from_last())

    def _from_last(self) -> Iterator[tuple[int, str]]:
        for bucket in iter_names_descending(
            self.spark, f"{self.folder}/_published/[0-9]*"
        ):
            for name in iter_names_descending(
                self.spark, f"{self.folder}/_published/{bucket}/[0-9]*"
            ):
                yield int(name.split("-")[0]), f"{self.folder}/{name}"

    def _shelf(self, version: int) -> str:
        return f"{self.folder}/_published/{version:019d}"[:-VERSION_BUCKET_DIGITS]
