"""Select well-scattered representative points that describe clusters of arbitrary shape."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, desc, inline, lit, sqrt

from pointshoal.functions.geometry import XY
from pointshoal.kernels.arrays import squared_distances
from pointshoal.kernels.centers import farthest_first_traversal
from pointshoal.operators.nearest import nearest_join
from pointshoal.plans.blocks import cached_blocks, unpack_ids, unpack_points
from pointshoal.plans.groups import Groups, first_per_group
from pointshoal.plans.joins import lookup_join
from pointshoal.plans.numbering import top_rows
from pointshoal.plans.sizing import inline_or_materialize, task_rows
from pointshoal.plans.tasks import (
    Columns,
    to_coordinate_array,
    double_columns_schema,
    apply_per_chunk,
    apply_per_group,
)

# Number of farthest points retained as candidates for each pick. Keeping the runners-up lets a pass that
# corrects one pick also correct the picks that depend on it.
CANDIDATES_PER_PICK = 32


def scattered_points(
    points: DataFrame, count: int, coords: Sequence[str] = XY, by: Sequence[str] = ()
) -> DataFrame:
    """Select up to ``count`` points per group by farthest-first traversal (Gonzalez, 1985).

    ``rank`` 0 is the point with the lowest id. Each subsequent pick is the point with the largest ``distance``
    to its nearest earlier pick. The traversal stops early if every point coincides with a pick.
    """
    if count < 1:
        raise ValueError(f"At least one point must be picked, not {count}.")
    points = points.select(*by, "point_id", *coords)
    if not by:
        return _traverse_distributed(
            points.withColumn("_all", lit(0)), count, coords, ["_all"]
        ).drop("_all")
    return Groups(points, by).by_size(
        task_rows(points.sparkSession),
        light=lambda df: apply_per_group(
            df,
            by,
            lambda group: _traverse_local(group, count, coords),
            _pick_schema(coords),
        ),
        heavy=lambda groups: _traverse_distributed(
            groups.in_long_runs("point_id"), count, coords, by
        ),
    )


def seed_representatives(
    labeled: DataFrame, coords: Sequence[str] = XY, by: Sequence[str] = ()
) -> DataFrame:
    """Return the member with the lowest id in each cluster as its initial representative."""
    return first_per_group(
        labeled.select(*by, "cluster_id", "point_id", *coords),
        [*by, "cluster_id"],
        ["point_id"],
    )


def select_representatives(
    labeled: DataFrame,
    n_reps: int = 5,
    coords: Sequence[str] = XY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Select up to ``n_reps`` well-scattered members of each cluster, numbered by ``rep_rank``."""
    return scattered_points(
        labeled, n_reps, coords, [*by, "cluster_id"]
    ).withColumnRenamed("rank", "rep_rank")


def shrink_representatives(
    reps: DataFrame,
    shrink: float | Column = 0.2,
    coords: Sequence[str] = XY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Move each cluster's representatives toward their mean by the fraction ``shrink`` to reduce the effect of outliers."""
    window = Window.partitionBy(*by, "cluster_id").orderBy("rep_rank")
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    means = {name: avg(name).over(window) for name in coords}
    return reps.withColumns(
        {name: mean + (1 - shrink) * (col(name) - mean) for name, mean in means.items()}
    )


def distance_to_representatives(
    labeled: DataFrame, reps: DataFrame, coords: Sequence[str] = XY
) -> DataFrame:
    """Add each point's ``distance`` to the nearest representative of its own cluster, if the cluster has any."""
    matched = nearest_join(
        labeled, reps, [], coords=coords, by=["cluster_id"], key=["point_id"]
    )
    return matched.select(*labeled.columns, sqrt("sq_dist").alias("distance"))


def farthest_points(
    labeled: DataFrame, reps: DataFrame, coords: Sequence[str] = XY
) -> DataFrame:
    """Return the member of each cluster farthest from its nearest representative, which is the next one to add."""
    with_distance = distance_to_representatives(labeled, reps, coords).withColumn(
        "_order", -col("distance")
    )
    farthest = first_per_group(with_distance, ["cluster_id"], ["_order", "point_id"])
    return farthest.select("cluster_id", "point_id", *coords, "distance")


def _pick_schema(coords: Sequence[str]) -> str:
    return f"rank int, point_id long, {double_columns_schema(coords)}, distance double"


def _traverse_local(rows: pa.Table, count: int, coords: Sequence[str]) -> dict:
    rows = rows.sort_by("point_id")
    picks, sq_dist = farthest_first_traversal(to_coordinate_array(rows, coords), count)
    selected = {name: rows[name].take(picks) for name in ("point_id", *coords)}
    return selected | {
        "rank": np.arange(len(picks)),
        "distance": pa.array(np.sqrt(sq_dist), mask=np.isnan(sq_dist)),
    }


def _traverse_distributed(
    points: DataFrame, count: int, coords: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Run the traversal speculatively, guessing all picks and verifying them together to avoid one pass per pick.

    For every rank, a pass finds the points farthest from the preceding guessed picks. Traversing only
    these candidates yields the next guess, which is correct for at least one more rank. The result is
    exact once the guess stops changing, usually after a few passes.
    """
    pick_schema = _pick_schema(coords)

    def refine_guess(group: pa.Table) -> Columns:
        picks = pa.table(_traverse_local(group, count, coords))
        previous_picks = group.filter(group["_place"].is_null()).sort_by("rank")
        return {
            "guess": [picks.to_pylist()],
            "settled": [previous_picks["point_id"].equals(picks["point_id"])],
        }

    with cached_blocks(points, coords, by, ids="point_id") as blocks:
        picks, pending_blocks = None, blocks.df
        while True:
            candidates = apply_per_chunk(
                pending_blocks,
                by,
                lambda block: _find_block_candidates(block, count, coords),
                _candidate_schema(coords),
                1,
            )
            top_candidates = top_rows(
                candidates,
                [*by, "rank"],
                [desc("sq_dist"), "point_id"],
                CANDIDATES_PER_PICK,
                "_place",
            )
            candidate_pool = (
                top_candidates
                if picks is None
                else top_candidates.unionByName(picks, allowMissingColumns=True)
            )
            guesses = inline_or_materialize(
                apply_per_group(
                    candidate_pool,
                    by,
                    refine_guess,
                    f"guess array<struct<{pick_schema}>>, settled boolean",
                )
            )
            picks = guesses.select(*by, inline("guess"))
            if guesses.filter("NOT settled").isEmpty():
                return picks
            pending_blocks = lookup_join(blocks.df, guesses, by).filter("NOT settled")


def _candidate_schema(coords: Sequence[str]) -> str:
    return f"rank int, point_id long, {double_columns_schema(coords)}, sq_dist double"


def _find_block_candidates(
    block: pa.Table, count: int, coords: Sequence[str]
) -> Columns:
    """Return a block's farthest points for each rank, using block-local picks for ranks the guess does not cover."""
    ids = unpack_ids(block)
    order = ids.argsort()
    ids = ids[order]
    points = unpack_points(block, len(coords)).take(order, axis=1)
    guess = block["guess"][0].as_py() if "guess" in block.column_names else []
    min_sq_dist = np.full(len(ids), np.inf)
    candidates = []
    for rank in range(count):
        farthest_idx = min_sq_dist.argmax()
        if min_sq_dist[farthest_idx] == 0:
            break
        indices = np.r_[
            farthest_idx,
            min_sq_dist.argpartition(-min(CANDIDATES_PER_PICK, len(ids)))[
                -CANDIDATES_PER_PICK:
            ],
        ]
        candidates.append((np.full(len(indices), rank), indices, min_sq_dist[indices]))
        pick = (
            np.array([guess[rank][name] for name in coords])
            if rank < len(guess)
            else points[:, farthest_idx]
        )
        min_sq_dist = np.minimum(min_sq_dist, squared_distances(points, pick))
    ranks, indices, sq_dist = map(np.concatenate, zip(*candidates))
    return {"rank": ranks, "point_id": ids[indices], "sq_dist": sq_dist} | dict(
        zip(coords, points.take(indices, axis=1))
    )
