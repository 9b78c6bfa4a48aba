"""Small test tables covering edge cases: ties, duplicates, hot keys, nulls, outliers and unusual file names."""

import datetime
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pointshoal.sources.tables import SCHEMAS

NON_FINITE_POINTS = [
    (None, 1.0),
    (2.0, None),
    (math.nan, 3.0),
    (4.0, math.inf),
    (-math.inf, math.nan),
]
# Synthetic test lines that are deliberately malformed.
BAD_LINES = [
    "﻿1,2",
    "x,y",
    "",
    " \t\r",
    "9",
    "1,abc",
    "NaN,1",
    "1,Infinity",
    "1e999,1",
    "0x1p3,1",
    "5f,1",
    "1,5d",
    '"1","2"',
    "1, 2",
    "１,2",
    "−1,2",
    ",",
    "1,,2",
    ".,1",
    "1e,2",
    "1,2\r3,4",
    "1,2 ",
    "1;2",
]
EDGE_CASE_LINES = [
    "5.,.5e3",
    " +1E+1 ,\t-2\r",
    "7,8,a note, with commas",
    "\x001,2\x1f",
    "1e-999,-0",
    "007,8.50",
]
FILE_NAMES = [
    "big.txt",
    "Z (resent).csv",
    "_hidden",
    ".dot",
    "a+b %41=c:d*?.gz",
    "ünï😀.txt",
    "～",
    "007",
]
FILE_NAMES += ["μετρήσεις σημείων Θεσσαλονίκης.txt", "点" * 85]


def write(data_dir, rows_by_table):
    """Write every table to `data_dir` as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_edge_case_points(count, seed=0):
    """Generate points: a third are duplicates, a third lie on a grid, and the rest include clusters and outliers."""
    rng = random.Random(seed)
    points = [(3.1, 4.7)] * (count // 3) + [
        (0.0, 0.0),
        (-0.0, 0.0),
        (900.0, -700.0),
        (901.0, -700.0),
    ]
    points += [
        (float(rng.randrange(12)), float(rng.randrange(12))) for _ in range(count // 3)
    ]
    while len(points) < count:
        x, y = rng.choice([(40, 0), (0, 60), (-50, -20), (70, 70)])
        points.append((rng.gauss(x, 3), rng.gauss(y, 5)))
    rng.shuffle(points)
    return points


def make_edge_case_rows():
    rng = random.Random(1)

    def with_ids(rows):
        return [
            (row_id, *row)
            for row_id, row in zip(rng.sample(range(-2000, 2000), len(rows)), rows)
        ]

    points = with_ids(
        [
            (rng.choice([1, 1, 2, 3, None]), *point)
            for point in make_edge_case_points(1500) + NON_FINITE_POINTS
        ]
    )
    labeled = [
        (rng.choice([10, 20]) if x < 20 else 30 + (y > 30), x, y)
        for x, y in make_edge_case_points(400, 2)
    ]
    labeled += [(5, 9.0, 9.0), (6, 1.0, 2.0), (6, 1.0, 7.0), (None, 1.0, 1.0)] + [
        (-7, 0.1, 0.7)
    ] * 7
    centers = [
        (20, 0.0, 0.0),
        (10, 2.0, 0.0),
        (30, 40.0, 0.0),
        (3, 40.0, 0.0),
        (8, 0.0, 60.0),
        (9, 4.0, 0.0),
    ]
    reps = [
        (10, 0, 2.0, 2.0),
        (10, 1, 2.0, 2.0),
        (10, 2, 6.0, 2.0),
        (20, 0, 6.0, 2.0),
        (20, 1, 2.0, 8.0),
    ]
    merges = [
        (10, 20),
        (20, 30),
        (30, 30),
        (31, 10),
        (10, 20),
        (99, 5),
        (6, 10),
        (30, 77),
    ]
    requests = [
        (5, 5, 0.01),
        (5, 5, 0.01),
        (1, 1, 1.0),
        (3, 9, 0.02),
        (5, 5, 1e-12),
        (2, 9000, 0.5),
    ]
    requests += [
        (None, 5, 0.1),
        (5, 0, 0.1),
        (5, 5, math.nan),
        (5, 5, 1.5),
        (5, 5, 0.0),
        (5, 5, None),
    ]
    return {
        "point_lines": _make_line_rows(rng),
        "points": points,
        "point_feed": _make_feed_rows(rng, [row[0] for row in points]),
        "labeled_points": with_ids(
            labeled + [(10, *point) for point in NON_FINITE_POINTS]
        ),
        "set_points": with_ids(_make_point_set_rows(rng)),
        "set_centers": _make_set_center_rows(rng),
        "feature_vectors": with_ids(_make_vector_rows(rng, 16, 300)),
        "embeddings": with_ids(_make_vector_rows(rng, 64, 30)),
        "centers": centers + [(11, 5e4, 5e4), (12, math.nan, 0.0)],
        "representatives": reps
        + [(30, 0, 40.0, 0.0), (31, 0, math.nan, 0.0), (-7, 0, 900.0, -700.0)],
        "cluster_merges": [(step, *merge) for step, merge in enumerate(merges)][::-1],
        "run_requests": with_ids(requests),
    }


def _make_line_rows(rng):
    lines_by_file = {name: list(BAD_LINES + EDGE_CASE_LINES) for name in FILE_NAMES} | {
        "only_bad.txt": ["", "x,y"]
    }
    for x, y in make_edge_case_points(9000, 3):
        lines_by_file[rng.choice(FILE_NAMES + ["big.txt"] * 4)].append(f"{x},{y}")
    rows = [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return rng.sample(rows, len(rows))


def _make_feed_rows(rng, known_ids):
    start = datetime.datetime(2026, 4, 4)
    messages = []
    for message_id, point in enumerate(
        make_edge_case_points(1200, 4) + NON_FINITE_POINTS + [(2e7, 0.0)]
    ):
        arrival_time = start + datetime.timedelta(hours=rng.randrange(72))
        event_time = rng.choice(
            [
                None,
                *(
                    arrival_time - datetime.timedelta(hours=delay)
                    for delay in (-3, 0, 1, 24, 25)
                ),
            ]
        )
        point_id = rng.choice(
            [None, known_ids[0], rng.choice(known_ids), 5000 + rng.randrange(100)]
        )
        messages.append((message_id, point_id, *point, event_time, arrival_time))
    return messages + [messages[7]] * 500 + messages[:50]


def _make_point_set_rows(rng):
    points_by_set = {
        1: make_edge_case_points(200, 5),
        2: [(5.0, 5.0)],
        3: [(0.1, 0.3)] * 9,
        4: [(float(step), 2.0 * step) for step in range(30)],
        5: [(7e6 + rng.random(), -3e6 + rng.random()) for _ in range(40)],
        6: [(rng.uniform(-1e8, 1e8), rng.uniform(-1e8, 1e8)) for _ in range(4)],
        7: NON_FINITE_POINTS,
        None: [(1.0, 1.0)],
    }
    k_choices = {1: [3, 7, None], 3: [4], 4: [0, None], 6: [9]}
    return [
        (set_id, *point, rng.choice(k_choices.get(set_id, [2])))
        for set_id, points in points_by_set.items()
        for point in points
    ]


def _make_set_center_rows(rng):
    centers_by_set = {
        1: make_edge_case_points(40, 6),
        2: [(5.0, 6.0)],
        3: [(1.0, 1.0)] * 3,
        4: [(3.0 * step, 0.0) for step in range(12)] + [(math.nan, 0.0)],
        6: [(math.nan, math.nan)],
        9: [(0.0, 0.0), (3.0, 4.0)],
    }
    return [
        (set_id, center_id, *center)
        for set_id, centers in centers_by_set.items()
        for center_id, center in zip(rng.sample(range(99), 99), centers)
    ]


def _make_vector_rows(rng, dims, count):
    centers = [[rng.gauss(0, 4) for _ in range(dims)] for _ in range(6)]
    valid_vectors = [
        [rng.gauss(value, 0.5) for value in rng.choice(centers)] for _ in range(count)
    ]
    valid_vectors += [valid_vectors[0]] * (count // 3) + [
        [float(rng.randrange(2)) for _ in range(dims)] for _ in range(count // 5)
    ]
    invalid_vectors = [None, [], [1.0] * (dims - 1), [1.0] * (dims + 1)]
    invalid_vectors += [
        [1.0] * (dims - 1) + [value] for value in (None, math.nan, math.inf, -math.inf)
    ]
    return [
        (vector, rng.choice([None, None, 1, 2, 3]))
        for vector in valid_vectors + invalid_vectors
    ]
