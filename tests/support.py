"""Test helpers for loading tables without Spark and comparing rows."""

import contextlib
import importlib
import inspect
import math
import pkgutil
import uuid
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq

from pointshoal import queries
from pointshoal.plans.tasks import inline_rows
from tests import brute_force


class Points(NamedTuple):
    """The valid rows of a table, sorted by ID. ``at`` holds their coordinates."""

    ids: np.ndarray
    at: np.ndarray
    rows: list

    def column(self, name):
        return np.array([row[name] for row in self.rows])

    def groups(self, name):
        indices_by_key = {}
        for index, row in enumerate(self.rows):
            indices_by_key.setdefault(row[name], []).append(index)
        return [
            (key, Points(self.ids[idx], self.at[idx], [self.rows[i] for i in idx]))
            for key, idx in indices_by_key.items()
        ]


def all_queries():
    """Return the built-in query functions, keyed by name."""
    module_names = (
        f"{queries.__name__}.{info.name}"
        for info in pkgutil.iter_modules(queries.__path__)
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and function.__annotations__
        == {"spark": "SparkSession", "data_dir": "str", "return": "DataFrame"}
    }


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def load(data_dir, table_name, id_col="point_id", required=None):
    def get_coords(row):
        return (row["features"] or []) if "features" in row else (row["x"], row["y"])

    def is_valid(row):
        is_complete = (
            len(get_coords(row)) == (16 if "features" in row else 2)
            and row[required or id_col] is not None
        )
        return is_complete and all(
            value is not None and math.isfinite(value) for value in get_coords(row)
        )

    rows = sorted(
        filter(is_valid, read_table_rows(data_dir, table_name)),
        key=lambda row: row[id_col],
    )
    return Points(
        np.array([row[id_col] for row in rows]),
        np.array([get_coords(row) for row in rows]),
        rows,
    )


def load_lines(data_dir):
    """Return the text and parsed coordinates of the valid point lines."""
    valid_pairs = list(
        filter(
            None,
            (
                brute_force.fields(row["line_text"])
                for row in read_table_rows(data_dir, "point_lines")
            ),
        )
    )
    return [",".join(pair) for pair in valid_pairs], np.array(
        [[float(field) for field in pair] for pair in valid_pairs]
    )


def make_df(spark, rows, schema, partitions=3):
    return inline_rows(spark, list(rows), schema).repartition(partitions)


def make_points_df(spark, points, coords=("x", "y"), partitions=3):
    """Create a points DataFrame with sequential IDs starting at 0."""
    schema = ", ".join(["point_id long", *(f"{name} double" for name in coords)])
    return make_df(
        spark,
        [(point_id, *map(float, point)) for point_id, point in enumerate(points)],
        schema,
        partitions,
    )


@contextlib.contextmanager
def shuffle_meter(spark):
    """Yield a function that returns the shuffle ``Records`` or ``Bytes`` written by jobs in the ``with`` block."""
    with stage_meter(spark) as sum_metric:
        yield lambda unit: sum_metric(f"shuffleWrite{unit}")


@contextlib.contextmanager
def stage_meter(spark):
    """Yield a function that sums a metric, such as ``inputRecords``, over the stages run in the ``with`` block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex

    def sum_metric(metric):
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        store = sc._jsc.sc().statusStore()
        stages = {
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        }
        tracked_stages = filter(tracker.getStageInfo, stages)
        return sum(
            getattr(store.lastStageAttempt(stage), metric)() for stage in tracked_stages
        )

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield sum_metric
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def assert_rows(actual, expected, tolerance=1e-7):
    """Assert that a DataFrame or iterable of tuples matches the expected rows, ignoring row order."""
    actual, expected = (
        sorted(
            (
                tuple(row)
                for row in (rows.collect() if hasattr(rows, "collect") else rows)
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    mismatches = [
        (a, b) for a, b in zip(actual, expected) if not _is_close(a, b, tolerance)
    ]
    assert not mismatches[:3], f"{len(mismatches)} of {len(actual)} rows differ"


def _sort_key(row):
    exact_values = [
        str(value)
        for value in row
        if not isinstance(value, (float, list)) and value is not None
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(a, b, tolerance):
    if isinstance(a, (tuple, list)):
        return (
            b is not None
            and len(a) == len(b)
            and all(_is_close(*pair, tolerance) for pair in zip(a, b))
        )
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def assert_kmeans_quality(model, points, k, factor=1.5):
    """Assert correct cluster IDs, sizes and cost, near convergence, and a cost within ``factor`` of the reference."""
    model = model.sort_values("cluster_id")
    centers = (
        np.stack(model.center)
        if "center" in model
        else model[["center_x", "center_y"]].to_numpy()
    )
    sizes, sse = brute_force.compute_cluster_costs(points, centers)
    assert model.cluster_id.tolist() == list(range(k)) and centers.tolist() == sorted(
        centers.tolist()
    )
    assert model.n.tolist() == sizes.tolist() and np.allclose(model.cost, sse.sum())
    assert (
        brute_force.compute_cluster_costs(
            points, brute_force.lloyd_step(points, centers)
        )[1].sum()
        >= 0.9 * sse.sum()
    )
    assert sse.sum() <= factor * brute_force.best_kmeans_cost(points, k)
