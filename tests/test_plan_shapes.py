"""Physical plans retain the properties required for scalability."""

import contextlib
import io
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, parse_json

from pointshoal.plans.groups import Groups
from pointshoal.plans.joins import SALT_COL, lookup_join, salt_hot_keys
from pointshoal.plans.numbering import top_rows, with_running_total
from pointshoal.plans.pairs import cluster_pairs
from pointshoal.plans.scratch import checkpoint_root, materialize
from pointshoal.plans.sizing import collect_model, inline_or_materialize
from pointshoal.plans.tiling import TILE_COL, Tiling
from pointshoal.queries import evaluation, points, representatives


def get_explain_output(df):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def make_skewed_df(spark, n_rows=30_000):
    return spark.range(n_rows).selectExpr(
        "id AS point_id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )


@pytest.mark.parametrize(
    "query",
    [
        points.assign_to_centers,
        points.assign_to_representatives,
        points.sample_points,
        evaluation.squared_errors,
        representatives.distance_to_representatives,
    ],
)
def test_labeling_pushes_down_filters_and_avoids_shuffle(spark, stored_dir, query):
    plan = get_explain_output(query(spark, stored_dir))
    assert (
        " Exchange" not in plan
        and "source_id" not in plan
        and "GreaterThanOrEqual(x," in plan
    )


def test_small_model_uses_no_udf_and_larger_model_uses_one(spark, stored_dir):
    assert "Python" not in get_explain_output(
        points.assign_to_centers(spark, stored_dir)
    )
    filtered_df = points.assign_to_representatives(spark, stored_dir).filter(
        "sq_dist > 1"
    )
    assert get_explain_output(filtered_df).count(") ArrowEvalPython") == 1


def test_collect_and_broadcast_respect_size_limit(spark, limits):
    limits(task_rows=500, broadcast_rows=10)
    assert (
        inline_or_materialize(spark.range(10)).isLocal()
        and not inline_or_materialize(spark.range(11)).isLocal()
    )
    with pytest.raises(ValueError, match="more than 10 rows"):
        collect_model(spark.range(11))
    joined_df = lookup_join(
        make_skewed_df(spark), spark.range(1000).toDF("key"), ["key"]
    )
    assert SALT_COL in get_explain_output(joined_df) and joined_df.count() == 30_000


def test_salting_distributes_hot_key(spark, limits):
    limits(task_rows=500)
    salted_df, _, join_keys = salt_hot_keys(
        make_skewed_df(spark), spark.range(1000).toDF("key"), ["key"]
    )
    assert salted_df.groupBy(*join_keys).count().agg(F.max("count")).first()[0] < 1200


@pytest.mark.parametrize("halvings", [10, 3], ids=["one pass", "two passes"])
def test_tiles_are_balanced_when_a_third_of_points_are_duplicates(
    spark, monkeypatch, halvings
):
    monkeypatch.setattr("pointshoal.plans.tiling.MAX_HALVINGS", halvings)
    df = make_skewed_df(spark).selectExpr(
        "point_id", "exp(key / 50) AS x", "double(key % 7) AS y"
    )
    sizes = (
        Tiling(Groups(df), ["x", "y"], tile_rows=1000)
        .place(df)
        .groupBy(TILE_COL)
        .count()
        .collect()
    )
    assert len(sizes) == 32 and max(row["count"] for row in sizes) < 1500


@pytest.mark.parametrize("count", [3, 1500])
def test_top_rows_avoids_shuffling_whole_group_to_one_task(spark, count):
    top_df = top_rows(
        make_skewed_df(spark), ["key"], [desc("point_id")], count, "place"
    )
    assert "Partial" in get_explain_output(
        top_df
    ) or "Window" not in get_explain_output(top_df)
    hot_key_rows = sorted(
        top_df.filter("key = 0").select("place", "point_id").collect()
    )
    assert hot_key_rows == list(
        enumerate(
            [i for i in range(30_000) if i % 3 == 0 or i % 1000 == 0][::-1][:count]
        )
    )


def test_cluster_pairs_are_unique_and_use_equi_join(spark):
    pairs_df = cluster_pairs(spark.range(100).toDF("cluster_id"), block_rows=8)
    assert "NestedLoop" not in get_explain_output(
        pairs_df
    ) and "Cartesian" not in get_explain_output(pairs_df)
    assert pairs_df.count() == pairs_df.distinct().count() == 4950


def test_materialize_truncates_lineage_using_checkpoint_dir(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    assert all(root in path for path in materialize(spark.range(3)).inputFiles())


def test_non_local_master_requires_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(fake_spark)


def test_salted_join_supports_arbitrary_column_names_and_types(spark, limits):
    limits(task_rows=500, broadcast_rows=10)
    edge_case_cols = {
        "a.b": expr("array(map('k', key))"),
        "json": parse_json(lit("[1]")),
    }
    input_df = make_skewed_df(spark).withColumns(
        edge_case_cols | {SALT_COL: lit(7), "_salts": lit(8)}
    )
    joined_df = lookup_join(input_df, spark.range(1000).toDF("key"), ["key"])
    assert sorted(joined_df.dtypes) == sorted(input_df.dtypes)
    assert joined_df.filter(f"{SALT_COL} = 7 AND _salts = 8").count() == 30_000


def test_running_totals_span_many_tasks(spark, limits):
    limits(task_rows=70)
    totals_df = with_running_total(
        make_skewed_df(spark, 500), [desc("point_id")], "key", "before"
    )
    rows = sorted(totals_df.collect(), reverse=True)
    assert [row.before for row in rows] == [
        sum(row.key for row in rows[:i]) for i in range(500)
    ]
