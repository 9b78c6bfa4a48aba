"""Read and write headerless text files with one point per line: ``x,y``, or any other number of coordinates.

A folder contains either plain files or one ``file_name=<name>`` partition of numbered parts per file,
which lets many tasks write a large file in parallel. Long or unsafe file names are Base64-encoded in the
partition path, and any overflow is stored in the part names. Files are split by size on read, never loaded whole.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_join,
    base64,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    format_string,
    inline,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    row_number,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    unbase64,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from pointshoal.functions.geometry import XY
from pointshoal.functions.parsing import (
    extract_leading_fields,
    line_error_reason,
    parse_number,
    split_fields,
)
from pointshoal.operators.points import filter_valid_rows, vector_coords
from pointshoal.plans.numbering import with_row_number_in_group, with_row_number
from pointshoal.plans.scratch import materialize
from pointshoal.sources.filesystem import glob_exists, iter_names_descending

LINES_PER_BLOCK = 1 << 12
LINES_PER_PART = 1 << 22
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
SAFE_NAME_PATTERN = r"^[A-Za-z0-9][A-Za-z0-9 ._()-]{0,199}\z"
ENCODED_NAME_PREFIX = "~"
# Encoded name characters per partition folder (255-byte limit). Two levels fit a file name of up to 359 bytes.
MAX_NAME_CHARS = 240
PART_DIGITS = 9
# Non-data files left by writers: job markers, checksums and temporary files.
METADATA_FILE_PATTERN = re.compile(
    r"_(SUCCESS|temporary|spark_metadata|(started|committed)_\w+)|.*\.(crc|tmp)|\.DS_Store"
)


def read_lines(
    spark: SparkSession, folder: str, *, numbered: bool = False
) -> DataFrame:
    """Read lines as ``file_name`` and ``line_text``. ``numbered`` adds a 1-based ``line_no``, which requires a sort."""
    if not numbered:
        return _scan_text_files(spark, spark.read, folder)
    position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    lines = materialize(
        _scan_text_files(spark, spark.read, folder, position.alias("_place"))
    )
    lines = with_row_number(lines, ["file_name", "_place"], "_overall")
    lines = with_row_number_in_group(lines, ["file_name"], "_overall", "_index")
    return lines.select("file_name", (col("_index") + 1).alias("line_no"), "line_text")


def stream_lines(spark: SparkSession, folder: str, bytes_per_batch: int) -> DataFrame:
    """Stream lines from files as they arrive in a folder. An empty folder is assumed to use the plain-file layout."""
    return _scan_text_files(
        spark, spark.readStream.option("maxBytesPerTrigger", bytes_per_batch), folder
    )


def get_coord_cols(dims: int) -> tuple[str, ...]:
    """Return the coordinate column names: ``x`` and ``y`` in 2D, otherwise ``v0``, ``v1`` and so on."""
    if dims < 1:
        raise ValueError(f"A point needs at least one coordinate, not {dims}.")
    return XY if dims == 2 else vector_coords(dims)


def parse_lines(
    lines: DataFrame, dims: int = 2, id_column: str | None = None
) -> DataFrame:
    """Add the coordinate columns and a ``reason`` column with the parse error, which is null for valid lines.

    If ``id_column`` is set, each line must start with an integer ID, which is parsed into that column.
    """
    line = col("line_text")
    field_names = [*filter(None, [id_column]), *get_coord_cols(dims)]
    fields = lines.withColumn("_head", extract_leading_fields(line, len(field_names)))
    fields = fields.withColumns(
        dict(zip(field_names, split_fields(col("_head"), len(field_names))))
    )
    numbers = (
        col(name).try_cast("long") if name == id_column else parse_number(col(name))
        for name in field_names
    )
    point = struct(*(number.alias(name) for number, name in zip(numbers, field_names)))
    # The generator blocks predicate pushdown, so downstream filters don't parse the line again.
    parsed = fields.select(*lines.columns, inline(array(point)))
    return parsed.withColumn("reason", line_error_reason(line, field_names))


def parse_points(
    lines: DataFrame,
    dims: int = 2,
    *,
    id_column: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Return valid lines with their coordinates. Malformed lines fail the job if ``strict``, otherwise are dropped."""
    error_message = format_string(
        "Bad point line (%s) in %s: %s", "reason", "file_name", "line_text"
    )
    return filter_valid_rows(
        parse_lines(lines, dims, id_column), isnull("reason"), error_message, strict
    ).drop("reason")


def read_points(
    spark: SparkSession,
    folder: str,
    dims: int = 2,
    *,
    id_column: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Read points as ``file_name`` and coordinate columns. Plain files may start with a byte order mark."""
    return parse_points(
        read_lines(spark, folder), dims, id_column=id_column, strict=strict
    ).drop("line_text")


def write_lines(
    lines: DataFrame,
    folder: str,
    *,
    part_lines: int = LINES_PER_PART,
    append: bool = False,
) -> None:
    """Write ``file_name``, ``line_no`` and ``line_text`` rows as text files that round-trip through ``read_lines``.

    Lines are concatenated into blocks first, so only a few rows are shuffled and sorted for each part.
    """
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))
    blocks = lines.groupBy(
        "file_name", expr(f"line_no div {LINES_PER_BLOCK} AS block")
    ).agg(array_join(sorted_lines["line_text"], "\n").alias("text"))
    name = _encode_folder_name(col("file_name"))
    part_number = expr(f"block div {max(1, part_lines // LINES_PER_BLOCK)}")
    part = format_string(
        f"%0{PART_DIGITS}d%s",
        part_number,
        substring(name, MAX_NAME_CHARS + 1, MAX_NAME_CHARS),
    )
    blocks = blocks.withColumns(
        {"file_name": substring(name, 1, MAX_NAME_CHARS), "part": part}
    )
    # Readers strip a file's leading byte order mark, so prepend an extra one if the data itself starts with one.
    is_first_block = (
        row_number().over(Window.partitionBy("file_name", "part").orderBy("block")) == 1
    )
    extra_bom = when(
        is_first_block & col("text").startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    )
    text = blocks.select("file_name", "part", concat_ws("", extra_bom, "text"))
    text.write.mode("append" if append else "errorifexists").partitionBy(
        "file_name", "part"
    ).text(folder)


def write_labeled_lines(
    labeled: DataFrame, folder: str, coords: Sequence[str] = XY
) -> None:
    """Write points as ``x,y,label`` lines, partitioned by cluster. Large clusters are split across several files."""
    lines = labeled.select("cluster_id", concat_ws(",", *coords, "cluster_id"))
    lines.hint("rebalance", "cluster_id").write.partitionBy("cluster_id").text(folder)


def write_vector_lines(
    vectors: DataFrame, id_column: str, vector_column: str, folder: str
) -> None:
    """Write each row's ID and vector elements as one line, at full double precision. Nulls become empty fields."""
    elements = transform(
        col(vector_column).cast("array<double>"),
        lambda x: coalesce(x.cast("string"), lit("")),
    )
    id_field = coalesce(col(id_column).cast("string"), lit(""))
    vectors.select(concat_ws(",", id_field, elements)).write.text(folder)


def _encode_folder_name(name: Column) -> Column:
    encoded = concat(
        lit(ENCODED_NAME_PREFIX),
        translate(base64(name.cast("binary")), "+/=\r\n", "-_"),
    )
    length_error = raise_error(
        format_string("No file can have so long a name: %s", name)
    )
    return (
        when(name.rlike(SAFE_NAME_PATTERN), name)
        .when(length(encoded) <= 2 * MAX_NAME_CHARS, encoded)
        .otherwise(length_error)
    )


def _scan_text_files(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    *extra_cols: Column,
) -> DataFrame:
    """Read lines from either folder layout. Only LF ends a line; CR is treated as whitespace."""
    hidden_file = next(
        (
            name
            for name in iter_names_descending(spark, f"{folder}/[_.]*")
            if not METADATA_FILE_PATTERN.fullmatch(name)
        ),
        None,
    )
    if hidden_file:
        raise ValueError(
            f"Spark would skip {hidden_file} in {folder} because of its first character. Rename or move it."
        )
    if glob_exists(spark, f"{folder}/file_name=*"):
        reader = reader.schema("value string, file_name string, part string")
        raw_name = col("file_name")
        encoded = concat(
            substring(raw_name, 2, MAX_NAME_CHARS),
            substring("part", PART_DIGITS + 1, MAX_NAME_CHARS),
        )
        decoded_name = when(
            raw_name.startswith(ENCODED_NAME_PREFIX),
            unbase64(translate(encoded, "-_", "+/")).cast("string"),
        )
    else:
        raw_name = col("_metadata.file_name")
        decoded_name = when(
            raw_name.contains("%"), url_decode(replace(raw_name, lit("+"), lit("%2B")))
        )
    columns = decoded_name.otherwise(raw_name).alias("file_name"), col("value").alias(
        "line_text"
    )
    return reader.text(folder, lineSep="\n").select(*columns, *extra_cols)
