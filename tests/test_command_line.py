import pytest

from pointshoal.cli import main
from pointshoal.sources.tables import SCHEMAS
from tests.odd_tables import make_edge_case_points
from tests.support import make_df, make_points_df


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    """Return a function that runs a CLI command and parses the printed rows. ``@name`` expands to ``tmp_path/name``."""
    monkeypatch.setattr("pointshoal.cli.get_session", lambda: spark)
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text(
        "x,y\n" + "".join(f"{x},{y}\n" for x, y in make_edge_case_points(50))
    )

    def run_command(command):
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        table = [
            row for row in capsys.readouterr().out.splitlines() if row.startswith("|")
        ]
        return [[cell.strip() for cell in row.split("|")[1:-1]] for row in table[1:]]

    return run_command


def test_clean_cluster_and_score(run, tmp_path):
    assert run("validate @in @checked")[0][:5] == ["a.txt", "51", "1", "1", "false"]
    assert run("quarantine @in @clean") == [["a.txt", "1", "x,y", "bad_x"]]
    report = run("representatives @clean/files @out --k 3 --n-reps 4 --fraction 1")
    run("score @clean/files @out/model @scored")
    for cluster_id, size, *_ in report:
        lines = "".join(
            part.read_text()
            for part in tmp_path.glob(f"scored/cluster_id={cluster_id}/*.txt")
        ).split()
        assert [line.split(",")[2] for line in lines] == [cluster_id] * int(size)
    assert len(report) == 3 and sum(int(row[1]) for row in report) == 50


def test_jobs_default_to_strict_mode(run):
    with pytest.raises(Exception, match="Bad point line"):
        run("overcluster @in @failed")
    assert len(run("overcluster @in @merged --k 2 --no-strict")) == 2
    assert [
        row[0]
        for row in run("cost-curve @in @curve --max-k 4 --fraction 1 --no-strict")
    ] == ["2", "3", "4"]


def test_ingestion_and_table_jobs(spark, run, tmp_path):
    make_points_df(spark, make_edge_case_points(50)).write.parquet(
        str(tmp_path / "points")
    )
    make_df(spark, [(1, 0.0, 0.0)], SCHEMAS["centers"]).write.parquet(
        str(tmp_path / "centers")
    )
    make_df(spark, [(1, 5, 2, 1.0)], SCHEMAS["run_requests"]).write.parquet(
        str(tmp_path / "requests")
    )
    assert len(run("load @in @table")) == 50
    assert run("watch @in @watched")[0][:3] == ["a.txt", "50", "1"]
    assert sorted(row[1] for row in run("single-linkage @points @linked --k 2")) == [
        "2",
        "48",
    ]
    assert run("refine @points @centers @refined --iterations 2")[0][:3] == [
        "2",
        "1",
        "50",
    ]
    assert run("run-queue @requests @in @runs")[0][:2] == ["1", "done"]


def test_clusters_high_dimensional_files_directly_or_after_projection(run, tmp_path):
    (tmp_path / "wide").mkdir()
    (tmp_path / "wide" / "a.txt").write_text(
        "".join(f"{n},{n % 2 * 900},{n % 3},{n % 5}\n" for n in range(40))
    )
    assert [
        row[1]
        for row in run("representatives @wide @shapes --dims 4 --k 2 --fraction 1")
    ] == ["20", "20"]
    assert [row[2] for row in run("score @wide @shapes/model @scored --dims 4")] == [
        "20",
        "20",
    ]
    assert sorted(
        row[3] for row in run("overcluster @wide @centers --dims 4 --k 2")
    ) == ["0.0", "900.0"]
    assert len(run("project @wide @flat --dims 3")) == 40
    assert [
        row[1] for row in run("representatives @flat/points @plane --k 2 --fraction 1")
    ] == ["20", "20"]


def test_fit_merge_and_draw_map(spark, run, tmp_path):
    labeled_df = make_points_df(spark, make_edge_case_points(50)).selectExpr(
        "*", "point_id % 9 AS cluster_id"
    )
    labeled_df.write.parquet(str(tmp_path / "points"))
    assert len(run("codebook @points @model --k 9 --iterations 2")) == 9
    assert (
        sum(int(row[-1]) for row in run("merge-model @model @points @merged --k 3"))
        == 50
    )
    assert run("draw-map @merged/labels @map --max-zoom 2")[0][:5] == [
        "0",
        "0",
        "0",
        "50",
        "3",
    ]


def test_watch_ingests_each_high_dimensional_file_once(run, tmp_path):
    (tmp_path / "wide").mkdir()
    (tmp_path / "wide" / "a.txt").write_text("1,2,3\n3,4,5,more\n1,2\n")
    first_summary = ["a.txt", "2", "1", "2.0", "3.0", "4.0"]
    assert run("watch @wide @watched --dims 3") == [first_summary]
    (tmp_path / "wide" / "b.txt").write_text("7,8,9\n7,8,nan\n")
    assert sorted(run("watch @wide @watched --dims 3")) == [
        first_summary,
        ["b.txt", "1", "1", "7.0", "8.0", "9.0"],
    ]


def test_table_jobs_use_all_coordinate_columns(spark, run, tmp_path):
    points = [(n % 3, n % 5, 900 * (n < 8)) for n in range(20)] + [(0, 0, float("nan"))]
    labeled_df = make_points_df(spark, points, ("v0", "v1", "v2")).selectExpr(
        "*", "point_id % 4 AS cluster_id"
    )
    labeled_df.write.parquet(str(tmp_path / "points"))
    assert run("single-linkage @points @linked --k 2") == [["0", "8"], ["1", "12"]]
    assert len(run("codebook @points @model --k 4 --iterations 2")) == 4
    assert (
        sum(int(row[2]) for row in run("refine @points @model @refined --iterations 1"))
        == 20
    )
    assert sorted(
        row[3] for row in run("merge-model @model @points @merged --k 2")
    ) == ["0.0", "900.0"]
    assert len(run("merge-levels @model @points @levels")) == 4
    with pytest.raises(ValueError, match="holds no points"):
        run("single-linkage @linked @again")


def test_cuts_saved_dendrogram_with_and_without_min_size(spark, run, tmp_path):
    make_points_df(spark, [(x, 0) for x in (0, 1, 2, 10, 11, 12, 500)]).write.parquet(
        str(tmp_path / "points")
    )
    assert run("dendrogram @points @history")[0] == [
        "6",
        "0",
        "6",
        "6",
        "1",
        "5",
        "6",
        "488.0",
    ]
    assert run("cut @points @history @plain --k 2") == [["0", "6"], ["1", "1"]]
    assert run("cut @points @history @sizable --k 2 --min-size 2") == [
        ["0", "3"],
        ["1", "4"],
    ]
