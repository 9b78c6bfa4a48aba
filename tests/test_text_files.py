import itertools
import random

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from pointshoal.jobs import ingest
from pointshoal.jobs.clustering import run_representative_clustering, sample_lines
from pointshoal.sources import text
from tests import brute_force
from tests.odd_tables import BAD_LINES, FILE_NAMES, EDGE_CASE_LINES
from tests.support import assert_rows, make_df

LINES_SCHEMA = "file_name string, line_no long, line_text string"
EDGE_CASE_LINE_ROWS = [
    (name, *line)
    for name in FILE_NAMES
    for line in enumerate(BAD_LINES + EDGE_CASE_LINES, start=1)
]


def test_reads_points_from_plain_files(spark, tmp_path):
    (tmp_path / "a (1)+%41.txt").write_bytes(b"1.0,2.0\n-3.5,4e1\n")
    (tmp_path / "b.txt").write_bytes(b" 5 , 6 \r\n7,8,extra\r9,9\n1.0,2.0")
    points_a = [(1.0, 2.0), (-3.5, 40.0)]
    points_b = [(5.0, 6.0), (7.0, 8.0), (1.0, 2.0)]
    expected = [("a (1)+%41.txt", *point) for point in points_a] + [
        ("b.txt", *point) for point in points_b
    ]
    assert_rows(text.read_points(spark, str(tmp_path)), expected)


def test_parsing_matches_number_grammar_for_all_short_fields(spark):
    fields = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("01.e-+ xpf", repeat=length)
    ]
    lines = [f"{field},1" for field in fields] + [
        f"1,{field}" for field in fields[:2000]
    ]
    parsed = text.parse_points(
        make_df(spark, [("f", *line) for line in enumerate(lines)], LINES_SCHEMA),
        strict=False,
    )
    expected = [
        (n, *map(float, pair))
        for n, line in enumerate(lines)
        if (pair := brute_force.fields(line))
    ]
    assert_rows(parsed.select("line_no", "x", "y"), expected, tolerance=0)


@pytest.mark.parametrize("bad_line", ["x,y", "", "9", "NaN,1", "1,1e999"])
def test_strict_mode_fails_on_invalid_line_outside_sample(spark, tmp_path, bad_line):
    (tmp_path / "a.txt").write_text(f"1,2\n{bad_line}\n3,4\n")
    assert text.read_points(spark, str(tmp_path), strict=False).count() == 2
    with pytest.raises(SparkRuntimeException, match="Bad point line .* in a.txt"):
        sample_lines(
            text.read_lines(spark, str(tmp_path)), 1e-9, seed=42, strict=True
        ).count()


def test_lines_round_trip(spark, tmp_path):
    lines = EDGE_CASE_LINE_ROWS + [("long", n, f"{n},0") for n in range(1, 10_000)]
    text.write_lines(
        make_df(spark, lines, LINES_SCHEMA), str(tmp_path / "files"), part_lines=4096
    )
    assert len(list(tmp_path.glob("files/file_name=long/*/*.txt"))) == 3
    assert_rows(text.read_lines(spark, str(tmp_path / "files"), numbered=True), lines)


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    (tmp_path / "a.txt").write_text("".join(f"{n},0\n" for n in range(1, 3000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    try:
        lines = text.read_lines(spark, str(tmp_path), numbered=True)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows(lines, [("a.txt", n, f"{n},0") for n in range(1, 3000)])


def test_quarantine_writes_valid_files_and_does_not_overwrite(spark, tmp_path):
    lines = make_df(spark, EDGE_CASE_LINE_ROWS, LINES_SCHEMA)
    paths = (str(tmp_path / "clean"), str(tmp_path / "bad"))
    assert ingest.quarantine_invalid_lines(lines, *paths).count() == len(
        FILE_NAMES
    ) * len(BAD_LINES)
    assert text.read_points(spark, paths[0], strict=True).count() == len(
        FILE_NAMES
    ) * len(EDGE_CASE_LINES)
    with pytest.raises(AnalysisException, match="already exists"):
        ingest.quarantine_invalid_lines(lines, *paths)


def test_ids_are_stable_across_reloads(spark, tmp_path):
    expected = ingest.load_points(
        make_df(spark, EDGE_CASE_LINE_ROWS, LINES_SCHEMA), str(tmp_path)
    ).collect()
    for load_id in (0, 1):
        assert_rows(
            ingest.load_points(
                make_df(spark, EDGE_CASE_LINE_ROWS[::-1], LINES_SCHEMA, 5),
                str(tmp_path),
                load_id,
            ),
            expected,
        )


def test_edge_case_file_names_round_trip(spark, tmp_path):
    names = [
        "",
        "~YQ",
        "__HIVE_DEFAULT_PARTITION__",
        "ends with ",
        "a\n",
        "a" * 255,
        "%" * 255,
        "λ" * 127,
    ]
    lines = [(name, n, "1,2") for name in names for n in (1, 2)]
    text.write_lines(make_df(spark, lines, LINES_SCHEMA), f"{tmp_path}/files")
    assert_rows(text.read_lines(spark, f"{tmp_path}/files", numbered=True), lines)


@pytest.mark.parametrize("name", ["_b.txt", ".b"])
def test_hidden_data_file_raises_error_with_file_name(spark, tmp_path, name):
    for allowed_name in ("a.txt", "_SUCCESS", ".other.crc"):
        (tmp_path / allowed_name).write_text("1,2\n")
    assert text.read_points(spark, str(tmp_path)).count() == 1
    (tmp_path / name).write_text("3,4\n")
    with pytest.raises(ValueError, match=f"skip {name} in"):
        text.read_points(spark, str(tmp_path), strict=False)


def test_byte_order_mark_is_ignored_only_at_start_of_plain_file(spark, tmp_path):
    (tmp_path / "a.txt").write_text(
        f"{text.BYTE_ORDER_MARK}5,6\n{text.BYTE_ORDER_MARK}7,8\n", encoding="utf-8"
    )
    assert_rows(
        text.read_points(spark, str(tmp_path), strict=False), [("a.txt", 5.0, 6.0)]
    )


def test_plain_and_partitioned_directories_produce_same_report(spark, tmp_path):
    rng = random.Random(0)
    plain_dir = tmp_path / "plain"
    plain_dir.mkdir()
    for name in ("a.txt", "b+c %41.txt"):
        (plain_dir / name).write_text(
            "".join(f"{rng.gauss(n % 3 * 20, 1)},{rng.random()}\n" for n in range(300))
        )
    text.write_lines(
        text.read_lines(spark, str(plain_dir), numbered=True), f"{tmp_path}/laid_out"
    )
    reports = [
        run_representative_clustering(
            spark, f"{tmp_path}/{name}", f"{tmp_path}/out_{name}", k=3, fraction=0.2
        )
        for name in ("plain", "laid_out")
    ]
    assert [row.n for row in reports[0].collect()] == [200] * 3
    assert_rows(*reports)


@pytest.mark.parametrize("dims", [1, 3, 16])
def test_parsing_matches_number_grammar_in_any_dimension(spark, dims):
    rng = random.Random(dims)
    valid = ["1", " -2.5 ", "5.", ".5e3\r"]
    invalid = ["", "NaN", "1e999", "0x1p3", "5f", '"1"']
    lines = [
        ",".join(rng.choices(valid * 4 * dims + invalid, k=dims + rng.randint(-1, 2)))
        for _ in range(500)
    ]
    parsed = text.parse_points(
        make_df(spark, [("f", *line) for line in enumerate(lines)], LINES_SCHEMA),
        dims,
        strict=False,
    )
    expected = [
        (n, *map(float, fields))
        for n, line in enumerate(lines)
        if (fields := brute_force.fields(line, dims))
    ]
    assert_rows(
        parsed.select("line_no", *text.get_coord_cols(dims)), expected, tolerance=0
    )


def test_parsing_with_id_column_reports_first_invalid_field(spark):
    reasons = {
        " 7 ,1,2,3,x": None,
        "7.5,1,2,3": "bad_key",
        "7,1,,x": "bad_v1",
        "7,1,2": "too_few_fields",
        " ": "blank",
    }
    lines = make_df(spark, [("f", *line) for line in enumerate(reasons)], LINES_SCHEMA)
    assert (
        dict(text.parse_lines(lines, 3, "key").select("line_text", "reason").collect())
        == reasons
    )
