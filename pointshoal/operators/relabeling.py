"""Apply cluster merges to labeled rows."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, getbit, lit, shiftright

from pointshoal.plans.joins import lookup_join
from pointshoal.plans.numbering import with_row_number
from pointshoal.plans.scratch import materialize, materialize_with_metrics
from pointshoal.plans.sizing import collect_if_small, inline_or_materialize, task_rows
from pointshoal.plans.tasks import Columns, inline_table, apply_per_group

MAPPING_SCHEMA = "from_id long, to_id long"


def relabel(
    labeled_df: DataFrame, mapping_df: DataFrame, label_col: str = "cluster_id"
) -> DataFrame:
    """Map labels from ``from_id`` to ``to_id``, leaving unmapped labels unchanged."""
    joined_df = lookup_join(
        labeled_df,
        inline_or_materialize(
            mapping_df.select(col("from_id").alias(label_col), "to_id")
        ),
        [label_col],
        "left",
    )
    return joined_df.withColumn(label_col, coalesce("to_id", label_col)).select(
        *labeled_df.columns
    )


def resolve_merge_log(log_df: DataFrame) -> DataFrame:
    """Collapse a log of merges, applied in ``merge_id`` order, into a single equivalent mapping.

    A large log is resolved in slices, and adjacent slices are then composed until one remains.
    """
    log_df = log_df.select("merge_id", "from_id", "to_id")
    if (entries := collect_if_small(log_df)) is not None:
        return inline_table(
            log_df.sparkSession, _resolve_slice(entries), MAPPING_SCHEMA
        )
    numbered_df = with_row_number(log_df, ["merge_id"], "position")
    sliced_df = numbered_df.withColumn(
        "slice", expr(f"position div {task_rows(log_df.sparkSession)}")
    )
    resolved_df = apply_per_group(sliced_df, ["slice"], _resolve_slice, MAPPING_SCHEMA)
    mappings_df, metrics = materialize_with_metrics(resolved_df, last=F.max("slice"))
    for _ in range(metrics["last"].bit_length()):
        mappings_df = materialize(_compose_adjacent_slices(mappings_df))
    return mappings_df.drop("slice")


def _resolve_slice(entries: pa.Table) -> Columns:
    """Process merges in reverse order, mapping each id to the final id of the cluster it was merged into."""
    final_ids = {}
    for entry in entries.sort_by([("merge_id", "descending")]).to_pylist():
        final_ids[entry["from_id"]] = final_ids.get(entry["to_id"], entry["to_id"])
    return {"from_id": list(final_ids), "to_id": list(final_ids.values())}


def _compose_adjacent_slices(mappings_df: DataFrame) -> DataFrame:
    paired_df = mappings_df.withColumns(
        {"later": getbit("slice", lit(0)) == 1, "slice": shiftright("slice", 1)}
    )
    earlier_df = paired_df.filter("NOT later").drop("later")
    later_df = paired_df.filter("later").drop("later")
    joined_df = lookup_join(
        earlier_df,
        later_df.toDF("slice", "to_id", "end_id"),
        ["slice", "to_id"],
        "left",
    )
    composed_df = joined_df.select(
        "slice", "from_id", coalesce("end_id", "to_id").alias("to_id")
    )
    return composed_df.unionByName(
        later_df.join(earlier_df, ["slice", "from_id"], "left_anti")
    )
