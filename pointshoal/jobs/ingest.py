"""Ingestion jobs for raw point lines: validate files, quarantine invalid lines and load a typed table.

Each job takes a DataFrame with ``file_name``, ``line_no`` and ``line_text``, as returned by ``read_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from pointshoal.plans.numbering import with_row_number
from pointshoal.sources.tables import save_table
from pointshoal.sources.text import (
    get_coord_cols,
    parse_lines,
    parse_points,
    write_lines,
)
from pointshoal.sources.versions import Versions


def validate_files(lines: DataFrame, dims: int = 2) -> DataFrame:
    """Report for each file whether a strict read ``passes``, its first invalid line, and its coordinate bounds."""
    is_invalid = col("reason").isNotNull()
    bounds = [
        agg_func(when(~is_invalid, col(name))).alias(f"{agg_func.__name__}_{name}")
        for name in get_coord_cols(dims)
        for agg_func in (F.min, F.max)
    ]
    lines_by_file = parse_lines(lines, dims).groupBy("file_name")
    return lines_by_file.agg(
        count(lit(1)).alias("n_lines"),
        count_if(is_invalid).alias("n_bad"),
        F.min(when(is_invalid, col("line_no"))).alias("first_bad_line"),
        (count_if(is_invalid) == 0).alias("passes"),
        *bounds,
    )


def quarantine_invalid_lines(
    lines: DataFrame, clean_folder: str, quarantine_path: str, dims: int = 2
) -> DataFrame:
    """Write valid lines to text files with their original names, and save and return a quarantine table of the rest."""
    parsed_df = parse_lines(lines, dims)
    write_lines(parsed_df.filter("reason IS NULL"), clean_folder)
    return save_table(
        parsed_df.filter("reason IS NOT NULL").select(*lines.columns, "reason"),
        quarantine_path,
    )


def load_points(
    lines: DataFrame, table: str, load_id: int = 0, dims: int = 2
) -> DataFrame:
    """Save valid points with consecutive 0-based ids, ordered by file name and line number, and return the table.

    The table stores one full version per ``load_id``. Loads are idempotent: a completed load is skipped.
    """
    store = Versions(lines.sparkSession, table)
    if load_id not in store:
        points = parse_points(lines, dims, strict=False).select(
            "file_name", "line_no", *get_coord_cols(dims)
        )
        numbered_df = with_row_number(points, ["file_name", "line_no"], "point_id")
        store.save(load_id, numbered_df.select("point_id", *points.columns))
    return store.latest(up_to=load_id)
