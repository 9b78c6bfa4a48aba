"""Preprocessing for clustering: validation, feature vectors and deterministic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    col,
    concat,
    count,
    get,
    lit,
    raise_error,
    sort_array,
    when,
)

from pointshoal.functions.draws import is_sampled
from pointshoal.functions.geometry import XY, all_finite, is_finite, quoted
from pointshoal.plans.groups import Groups
from pointshoal.plans.joins import lookup_join
from pointshoal.plans.scratch import materialize_with_metrics


def filter_valid_rows(
    df: DataFrame, is_valid: Column, error_message: Column, strict: bool
) -> DataFrame:
    """Keep the valid rows. In strict mode, the first invalid row fails the job with ``error_message``."""
    return df.filter(
        when(is_valid, True).otherwise(raise_error(error_message))
        if strict
        else is_valid
    )


def filter_finite_points(
    df: DataFrame, coords: Sequence[str] = XY, *, strict: bool = False
) -> DataFrame:
    """Cast coordinates to double and drop rows where any is null, NaN or infinite. Strict mode fails instead.

    A single such value would silently skew every distance comparison it takes part in.
    """
    cast_df = df.withColumns({name: col(name).cast("double") for name in coords})
    error_message = concat(lit("Not a finite point: "), array(*coords).cast("string"))
    return filter_valid_rows(cast_df, all_finite(coords), error_message, strict)


def assemble_features(
    df: DataFrame, columns: Sequence[str], *, strict: bool = False
) -> DataFrame:
    """Replace numeric columns with a single validated, unscaled ``features`` array."""
    return (
        filter_finite_points(df, columns, strict=strict)
        .withColumn("features", array(*columns))
        .drop(*columns)
    )


def vector_status(vector: Column, dims: int) -> Column:
    """Return an array's first validation failure (``missing``, ``wrong_length`` or ``bad_value``), or ``ok``."""
    min_value = get(sort_array(vector), 0)
    return (
        when(vector.isNull(), "missing")
        .when(array_size(vector) != dims, "wrong_length")
        .when(is_finite(min_value) & is_finite(array_max(vector)), "ok")
        .otherwise("bad_value")
    )


def validate_vectors(df: DataFrame, column: str, dims: int) -> DataFrame:
    """Add each array's ``status`` and ``n_dims``. Valid arrays are cast to doubles and invalid ones set to null."""
    status_df = df.withColumns(
        {"status": vector_status(col(column), dims), "n_dims": array_size(column)}
    )
    return status_df.withColumn(
        column, when(col("status") == "ok", col(column).cast("array<double>"))
    )


def filter_valid_vectors(
    df: DataFrame, column: str, dims: int, *, strict: bool = False
) -> DataFrame:
    """Keep the rows whose array holds exactly ``dims`` finite values."""
    status = vector_status(col(column), dims)
    return filter_valid_rows(
        df, status == "ok", concat(lit("Not a valid vector: "), status), strict
    )


def vector_coords(dims: int) -> tuple[str, ...]:
    """Return the names of the coordinate columns created by ``vectors_to_columns``."""
    return tuple(f"v{axis}" for axis in range(dims))


def vectors_to_columns(
    df: DataFrame, column: str, dims: int, *, strict: bool = False
) -> DataFrame:
    """Expand valid arrays into one coordinate column per dimension, the format that all operators expect."""
    coord_exprs = [
        f"double({quoted(column)}[{axis}]) AS {name}"
        for axis, name in enumerate(vector_coords(dims))
    ]
    return (
        filter_valid_vectors(df, column, dims, strict=strict)
        .selectExpr("*", *coord_exprs)
        .drop(column)
    )


def sample_points(
    points_df: DataFrame, fraction: float, seed: int = 42, key: Column | None = None
) -> DataFrame:
    """Return a deterministic sample without replacement, keyed on ``key`` (``point_id`` by default)."""
    if not 0 < fraction <= 1:
        raise ValueError(
            f"The sample fraction must be above 0 and at most 1, not {fraction}."
        )
    return points_df.filter(
        is_sampled(col("point_id") if key is None else key, fraction, seed)
    )


def deduplicate_locations(
    points_df: DataFrame, coords: Sequence[str], by: Sequence[str] = ()
) -> tuple[Groups, DataFrame]:
    """Set repeated locations aside, so that a crowded spot costs a neighbor search nothing.

    Returns one point for each location, that with the lowest id, and the pairs of that ``left_id``
    with each other ``right_id`` there, at ``sq_dist`` 0.
    """
    locations_df, metrics = materialize_with_metrics(
        points_df.groupBy(*by, *coords).agg(
            F.min("point_id").alias("point_id"), count(lit(1)).alias("_points")
        )
    )
    duplicate_locations_df = locations_df.filter("_points > 1").select(
        *by, *coords, col("point_id").alias("left_id")
    )
    duplicates_df = lookup_join(
        points_df.select(*by, *coords, col("point_id").alias("right_id")),
        duplicate_locations_df,
        [*by, *coords],
    )
    pairs_df = duplicates_df.filter("left_id != right_id").select(
        *by, lit(0.0).alias("sq_dist"), "left_id", "right_id"
    )
    return Groups(locations_df.drop("_points"), by, metrics["rows"]), pairs_df
