"""Iterative and streaming jobs clean up their intermediate tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from pointshoal.operators.forests import link_to_roots
from pointshoal.plans.scratch import materialize, release, scratch_path, scratch_scope
from pointshoal.queries import streams


@pytest.fixture
def new_tables(spark):
    scratch_dir = Path(urlparse(scratch_path(spark, "probe")).path).parent
    existing_tables = set(scratch_dir.glob("table-*"))
    return lambda: len(set(scratch_dir.glob("table-*")) - existing_tables)


@pytest.mark.parametrize("length", [16, 256])
def test_loop_retains_one_table_regardless_of_iteration_count(
    spark, limits, new_tables, length
):
    limits(task_rows=1)
    chain = spark.range(1, length).selectExpr("id AS point_id", "id - 1 AS parent_id")
    assert link_to_roots(chain).agg(F.max("parent_id")).first()[0] == 0
    assert new_tables() == 1


def test_stream_cleans_up_tables_of_completed_batches(spark, odd_dir, new_tables):
    assert not streams.stream_cluster_report(spark, odd_dir).isEmpty()
    assert new_tables() == 0


def test_cleanup_preserves_external_and_out_of_scope_tables(
    spark, tmp_path, new_tables
):
    spark.range(3).write.parquet(f"{tmp_path}/table")
    external_df = spark.read.parquet(f"{tmp_path}/table")
    outer_scope_df = materialize(spark.range(2))
    with scratch_scope(spark):
        materialize(external_df)
    release(external_df, outer_scope_df.filter("id > 0"))
    assert (external_df.count(), outer_scope_df.count(), new_tables()) == (3, 2, 1)
