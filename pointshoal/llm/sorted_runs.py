"""An append-only set of hashes, stored as LSM-style sorted runs: Parquet tables bucketed and sorted by hash."""

from __future__ import annotations

import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pointshoal.plans.tasks import inline_rows
from pointshoal.sources.versions import Versions

ENTRY_SCHEMA = "hash binary, owner long"


class SortedRun(NamedTuple):
    """A directory of entries. A run at level n holds the new hashes from ``fanout ** n`` batches."""

    name: str
    level: int
    buckets: int


class SortedRuns:
    """A persistent set of the hashes from all batches so far, each with the ``owner`` that first inserted it.

    All runs use the same bucket count, by default the number of shuffle partitions, so a batch can be sort-merge joined
    against them without shuffling historical data. Once a level has ``fanout`` runs, they are compacted into one run at
    the next level, which keeps the number of runs logarithmic. A batch is committed only when its manifest is published,
    so an interrupted write leaves the set unchanged. This class never deletes data; ``superseded`` lists the paths that
    can be cleaned up. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        fanout: int = 2,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError(f"Compaction needs a fanout of at least 2, not {fanout}.")
        self.spark = spark
        self.folder = base_path
        self.fanout = fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._manifests = Versions(spark, f"{base_path}/manifests")

    def runs(self, batch_id: int | None = None) -> list[SortedRun]:
        """Return the active runs as of a batch (default: the latest), oldest first. Other runs are only needed for replays."""
        manifest_df = (
            self._manifests.latest()
            if batch_id is None
            else self._manifests.latest(batch_id)
        )
        return (
            []
            if manifest_df is None
            else [SortedRun(*row[1:]) for row in sorted(manifest_df.collect())]
        )

    def superseded(self, batch_id: int) -> list[str]:
        """Return the paths replaced by a batch's compaction. They can be deleted once no earlier batch will be replayed."""
        active_runs = self.runs(batch_id)
        return [
            self._path(run) for run in self.runs(batch_id - 1) if run not in active_runs
        ]

    def unseen(self, df: DataFrame, runs: list[SortedRun] | None = None) -> DataFrame:
        """Return the rows whose ``hash`` is not in any of ``runs`` (default: the active runs)."""
        for run in self.runs() if runs is None else runs:
            df = df.join(self._read(run).hint("merge"), "hash", "left_anti")
        return df

    def add(self, batch_id: int, entries_df: DataFrame) -> DataFrame:
        """Store and return the entries not seen in any earlier batch. The input must be deduplicated by ``hash``.

        Batch ids must increase. The call is idempotent: replaying a batch changes nothing and returns the original result.
        """
        if batch_id in self._manifests:
            return self._read(self.runs(batch_id)[-1])
        if batch_id < (self._manifests.last_number() or 0):
            raise ValueError(f"Batch {batch_id} comes after a batch with a higher id.")
        runs = self._compacted(self.runs())
        runs.append(
            self._write(
                self.unseen(entries_df, runs),
                0,
                runs[0].buckets if runs else self.buckets,
            )
        )
        manifest_rows = [(i, *run) for i, run in enumerate(runs)]
        manifest_df = inline_rows(
            self.spark, manifest_rows, "age int, name string, level int, buckets int"
        )
        self._manifests.save(batch_id, manifest_df.coalesce(1))
        return self._read(runs[-1])

    def _compacted(self, runs: list[SortedRun]) -> list[SortedRun]:
        """Compact level 0 if it is full, along with every higher level that the compaction would cascade into."""
        levels = [run.level for run in runs]
        target_level = 0
        while levels.count(target_level) + (target_level > 0) >= self.fanout:
            target_level += 1
        if not target_level:
            return runs
        merged_df = reduce(
            DataFrame.union,
            (self._read(run) for run in runs if run.level < target_level),
        )
        return [
            *(run for run in runs if run.level >= target_level),
            self._write(merged_df, target_level, runs[0].buckets),
        ]

    def _write(self, entries_df: DataFrame, level: int, buckets: int) -> SortedRun:
        run = SortedRun(f"level{level}_{uuid.uuid4().hex}", level, buckets)
        typed_df = entries_df.select("hash", entries_df["owner"].cast("long"))
        writer = (
            typed_df.repartition(buckets, "hash")
            .write.bucketBy(buckets, "hash")
            .sortBy("hash")
        )
        writer.saveAsTable(run.name, "parquet", path=self._path(run))
        self.spark.sql(f"DROP TABLE {run.name}")
        return run

    def _read(self, run: SortedRun) -> DataFrame:
        """Read a run through an external table, as Spark only gets bucketing from the catalog. Dropping it keeps the files."""
        table_name = f"run_{uuid.uuid4().hex}"
        storage_clause = f"USING parquet CLUSTERED BY (hash) SORTED BY (hash) INTO {run.buckets} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE {table_name} ({ENTRY_SCHEMA}) {storage_clause} LOCATION {{path}}",
            path=self._path(run),
        )
        entries_df = self.spark.table(table_name)
        self.spark.sql(f"DROP TABLE {table_name}")
        return entries_df

    def _path(self, run: SortedRun) -> str:
        return f"{self.folder}/runs/{run.name}"
