"""Find the pairs of fragments of a point set that a minimum spanning tree edge could connect.

Each fragment (``piece``) is summarized by its envelope: a bounding box from ``low`` to ``high``, a sample of its
points (``hubs``), and the longest squared edge needed to connect the hubs (``core``) and all its points (``longest``).
Any two points are connected by a path through their fragments and a spanning tree of the hubs. By the cycle property,
an edge longer than every edge on that path cannot be in the global tree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat_ws, explode, expr

from pointshoal.kernels.boxes import squared_box_distances
from pointshoal.kernels.forests import build_spanning_forest
from pointshoal.kernels.spanning import Edges, minimum_spanning_edges
from pointshoal.plans.scratch import materialize
from pointshoal.plans.sizing import task_rows
from pointshoal.plans.tasks import Columns, apply_per_group, values

ENVELOPE_SCHEMA = "low array<double>, high array<double>, hubs array<double>, core double, longest double"
PAIR_COLUMNS = ("first_piece", "second_piece")
FRAGMENT_PAIR_SCHEMA = "first_piece int, second_piece int, detour double"
MIN_REGION_FRAGMENTS = 32
MAX_HUBS = 128


def build_envelope(
    points: np.ndarray, core_points: np.ndarray, core_sq_dist: float, max_sq_dist: float
) -> dict:
    """Build the envelope of ``points``, sampling hubs from ``core_points``, which edges up to ``core_sq_dist`` connect."""
    hubs = core_points[:, :: math.ceil(core_points.shape[1] / MAX_HUBS)].T.ravel()
    return {
        "low": points.min(axis=1),
        "high": points.max(axis=1),
        "hubs": hubs,
        "core": core_sq_dist,
        "longest": max_sq_dist,
    }


def find_close_fragments(
    outlines: DataFrame, by: Sequence[str], id_span: int
) -> DataFrame:
    """Return candidate pairs, as ``PAIR_COLUMNS``, from materialized envelopes with ``piece`` ids within ``id_span`` of each other.

    A pair's ``detour`` is the longest squared edge on a path that connects all hubs of both fragments.

    Fragments with consecutive ids are spatially close and form a region (``district``). Each task pairs the
    fragments of one region or of two close regions. Close regions are found by recursing on their merged envelopes.
    """
    fragments_per_region = max(
        MIN_REGION_FRAGMENTS, math.isqrt(task_rows(outlines.sparkSession))
    )
    if id_span <= fragments_per_region:
        return apply_per_group(outlines, by, _find_local_pairs, FRAGMENT_PAIR_SCHEMA)
    fragments_df = outlines.withColumn(
        "district", expr(f"int(piece div {fragments_per_region})")
    )
    region_key = [*by, "district"]
    intra_region_df = apply_per_group(
        fragments_df, region_key, _find_local_pairs, FRAGMENT_PAIR_SCHEMA
    ).drop("district")
    regions_df = materialize(
        apply_per_group(
            fragments_df, region_key, _merge_envelopes, ENVELOPE_SCHEMA
        ).withColumnRenamed("district", "piece")
    )
    region_pairs_df = find_close_fragments(
        regions_df, by, id_span // fragments_per_region + 1
    ).withColumn("meeting", concat_ws("-", *PAIR_COLUMNS))
    joined_df = fragments_df.join(
        region_pairs_df.select(
            *by, "meeting", explode(array(*PAIR_COLUMNS)).alias("district")
        ),
        region_key,
    )
    inter_region_df = apply_per_group(
        joined_df,
        [*by, "meeting"],
        partial(_find_local_pairs, apart="district"),
        FRAGMENT_PAIR_SCHEMA,
    )
    return intra_region_df.union(inter_region_df.drop("meeting"))


def _box_corners(outlines: pa.Table) -> list[np.ndarray]:
    return [np.stack(values(outlines, name), axis=1) for name in ("low", "high")]


def _stack_hubs(outlines: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return all hubs as one array, along with the row index of each hub's envelope."""
    hubs = [
        flat.reshape(-1, len(outlines["low"][0])) for flat in values(outlines, "hubs")
    ]
    return np.vstack(hubs).T.copy(), np.repeat(
        np.arange(len(hubs)), [len(fragment_hubs) for fragment_hubs in hubs]
    )


def _build_hub_tree(outlines: pa.Table) -> Edges:
    """Build a spanning tree of the fragments, sorted by weight: the longest edge needed to connect both ends' hubs."""
    (hubs, fragment_idx), core_sq_dist = _stack_hubs(outlines), values(outlines, "core")
    hub_edges, _ = minimum_spanning_edges(hubs)
    left = fragment_idx[hub_edges.left]
    right = fragment_idx[hub_edges.right]
    edges = Edges(
        left,
        right,
        np.max([hub_edges.sq_dist, core_sq_dist[left], core_sq_dist[right]], axis=0),
    )
    edges = edges.take(edges.sq_dist.argsort())
    return edges.take(
        np.sort(build_spanning_forest(len(outlines), edges.left, edges.right)[1])[1:]
    )


def _merge_envelopes(outlines: pa.Table) -> Columns:
    outlines = outlines.sort_by("piece")
    max_sq_dist = _build_hub_tree(outlines).sq_dist.max(
        initial=values(outlines, "longest").max()
    )
    merged = build_envelope(
        np.hstack(_box_corners(outlines)),
        _stack_hubs(outlines)[0],
        max_sq_dist,
        max_sq_dist,
    )
    return {name: [value] for name, value in merged.items()}


def _find_local_pairs(outlines: pa.Table, apart: str = "piece") -> Columns:
    """Pair fragments that differ in the ``apart`` column and whose boxes are within the longest edge on their path."""
    outlines = outlines.sort_by("piece")
    (low, high), max_sq_dist, group_ids = (
        _box_corners(outlines),
        values(outlines, "longest"),
        values(outlines, apart),
    )
    fragment_ids = values(outlines, "piece")
    component = np.arange(len(outlines))
    pairs = []
    for left, right, bottleneck in zip(*_build_hub_tree(outlines)):
        smaller, larger = sorted(
            (
                np.flatnonzero(component == component[endpoint])
                for endpoint in (left, right)
            ),
            key=len,
        )
        boxes = (low[:, larger], high[:, larger])
        upper_bounds = np.maximum(max_sq_dist[larger], bottleneck)
        for idx in smaller:
            is_close = squared_box_distances(
                low[:, idx], high[:, idx], *boxes
            ) <= np.maximum(upper_bounds, max_sq_dist[idx])
            pairs += [
                (fragment_ids[idx], other_id, bottleneck)
                for other_id in fragment_ids[
                    larger[is_close & (group_ids[larger] != group_ids[idx])]
                ]
            ]
        component[smaller] = component[larger[0]]
    return {
        name: [pair[i] for pair in pairs]
        for i, name in enumerate([*PAIR_COLUMNS, "detour"])
    }
