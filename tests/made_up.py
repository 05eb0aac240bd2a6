"""Builders for small test tables. All rows, including the corrupted lines, are synthetic."""

import os
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from studytrace.sources import tables
from studytrace.sources.tables import Table

NAN, INFINITY = float("nan"), float("inf")
START = datetime(2024, 3, 9, 22, 0)
GUEST_USER_ID = 7
LOG_HEADER = "userID,assessmentItemID,testId,answerCode,Timestamp,KnowledgeTag"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(names, row, strict=True)) for row in rows],
        pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields),
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_numeric_df(spark: SparkSession, values: Iterable[float | None]) -> DataFrame:
    """Create a DataFrame with a single double column, ``x``."""
    return frame(spark, "x double", ([value] for value in values))


def make_log_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return frame(spark, tables.TRAIN_ATTEMPTS.schema, rows)


def make_attempt(
    attempt_id: int,
    user_id: int | None = 1,
    item_id: str | None = "A010001001",
    test_id: str | None = "A010000001",
    correct: int | None = 1,
    second: float | None = 0,
    tag: int | None = 10,
) -> tuple:
    """Build a log row timestamped ``second`` seconds after ``START``."""
    ts = None if second is None else START + timedelta(seconds=second)
    return attempt_id, user_id, item_id, test_id, correct, ts, tag


def add_file(
    data_dir: Path,
    table: Table,
    rows: Iterable[Sequence],
    modified: datetime | None = None,
) -> None:
    """Atomically add a Parquet part file to a table."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(make_arrow_table(table.schema, rows), table_dir / "_arriving")
    if modified:
        os.utime(table_dir / "_arriving", (modified.timestamp(),) * 2)
    (table_dir / "_arriving").rename(table_dir / f"part-{part_number}.parquet")


def write_tables(
    data_dir: Path, rows_by_table: Mapping[Table, Iterable[Sequence]]
) -> str:
    for table, rows in rows_by_table.items():
        add_file(data_dir, table, rows)
    return str(data_dir)


def make_line_rows(files: Mapping[str, Sequence[str | None]]) -> list[tuple]:
    numbered_lines = [
        (file_name, line_number, text)
        for file_name, lines in files.items()
        for line_number, text in enumerate(lines, 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(numbered_lines, 1)]


def make_edge_case_tables() -> dict[Table, list[tuple]]:
    """Generate all tables with hot keys, ties, nulls, duplicates and boundary values."""
    rng = random.Random(11)
    train = _make_log_rows(rng, 1800) + _make_chain_rows(first_id=5000)
    holdout = _make_log_rows(rng, 600)
    return {
        tables.TRAIN_ATTEMPTS: train,
        tables.HOLDOUT_ATTEMPTS: [
            *holdout,
            make_attempt(9000, None, None, None, -1, None, None),
        ],
        tables.ATTEMPT_FEED: _make_feed_rows(rng),
        tables.MODEL_SCORES: _make_score_rows(rng, holdout),
        tables.FEATURE_ROWS: _make_feature_rows(rng),
        tables.LOG_LINES: _make_log_lines(train),
        tables.FEATURE_LINES: _make_feature_lines(),
    }


def _maybe_edge_case(
    rng: random.Random, default: object, *edge_cases: object
) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.05 else default


def _make_log_rows(rng: random.Random, n_rows: int) -> list[tuple]:
    """Generate a skewed log.

    The guest user has about a third of the rows, and half of those have a fixed or null timestamp.
    """
    rows, seconds_by_user = [], {}
    for attempt_id in range(n_rows):
        if rows and rng.random() < 0.03:
            rows.append((attempt_id, *rows[-1][1:]))
            continue
        user = rng.choice(
            [
                GUEST_USER_ID,
                GUEST_USER_ID,
                500,
                *(int(rng.expovariate(0.08)) + 10 for _ in range(3)),
            ]
        )
        user = _maybe_edge_case(rng, user, None, -(2**63), 2**63 - 1)
        seconds_by_user[user] = seconds_by_user.get(user, 0) + rng.choice(
            [0, 3, 3, 20, 20, 45.25, 1800, 1801]
        )
        second = _maybe_edge_case(
            rng, seconds_by_user[user], None, seconds_by_user[user] - 5000, -2e9, 2e9
        )
        if user == GUEST_USER_ID:
            second = rng.choice([second, second, 16_200, None])
        test_number, question = rng.choice(
            [(1, 1), *((rng.randint(1, 9), rng.randint(1, 5)) for _ in range(2))]
        )
        group = f"A0{test_number % 3}0"
        item = _maybe_edge_case(
            rng,
            f"{group}00{test_number}00{question}",
            None,
            "",
            "a010001001",
            "A010001001\n",
            "😀" * 9,
        )
        test = _maybe_edge_case(
            rng,
            f"{group}00000{test_number}",
            None,
            "",
            "A0",
            "A010000001 ",
            "Ａ010000001",
            "all",
        )
        correct = int(rng.random() < 0.3 + question / 10)
        if user not in (GUEST_USER_ID, 500) or rng.random() < 0.1:
            correct = _maybe_edge_case(rng, correct, None, -1, -1, 2, -(2**31))
        tag = _maybe_edge_case(rng, test_number // 2, None, 2**31 - 1, -(2**31))
        rows.append(make_attempt(attempt_id, user, item, test, correct, second, tag))
    rng.shuffle(rows)
    return rows


def _make_chain_rows(first_id: int) -> list[tuple]:
    """Generate a chain of students, each sharing exactly one question with the next."""
    edges = [
        (900 + step, f"A9000010{step + offset:02d}")
        for step in range(6)
        for offset in (0, 1)
    ]
    return [
        make_attempt(first_id + n, user, item, "A900000001", n % 2)
        for n, (user, item) in enumerate(edges)
    ]


def _make_feed_rows(rng: random.Random) -> list[tuple]:
    """Generate a feed with one frequently updated attempt and one heavily duplicated delivery."""
    deliveries = [
        (
            delivery_id,
            rng.choice([5, rng.randrange(1800), rng.randrange(10**10, 10**10 + 60)]),
            *row[1:],
            START,
        )
        for delivery_id, row in enumerate(_make_log_rows(rng, 300), start=-20)
    ]
    feed = deliveries + rng.sample(deliveries, 20) + deliveries[7:8] * 150
    rng.shuffle(feed)
    return feed


def _make_score_rows(rng: random.Random, holdout: list[tuple]) -> list[tuple]:
    rows = [(10**12, "tied", 0.5), (10**12, "unmatched", 0.5), (0, "unusable", NAN)]
    for attempt_id, _, _, _, correct, _, _ in holdout:
        score = rng.random() * 0.7 + 0.3 * (correct == 1)
        rows.append(
            (
                attempt_id,
                "plain",
                _maybe_edge_case(rng, score, None, NAN, -1.0, 100 * score, 0.0, 1.0),
            )
        )
        rows.append((attempt_id, "tied", round(score, 1)))
        rows.append((attempt_id, "Tied", round(score, 1) / 2))
        rows.append((attempt_id, "crowded", 0.5 + score * 1e-9))
        if correct == 1 and attempt_id < 20:
            rows.append((attempt_id, "one class", 0.8))
    return rows + rng.sample(rows, 50)


def _make_feature_rows(rng: random.Random) -> list[tuple]:
    def make_row(row_id: int) -> tuple:
        user = rng.choice([GUEST_USER_ID, rng.randrange(10, 60)])
        return (
            row_id,
            _maybe_edge_case(rng, user, None),
            "A010000001",
            _maybe_edge_case(rng, rng.randint(0, 1), None, -1, 3),
            _maybe_edge_case(
                rng,
                round(rng.expovariate(0.03), 1),
                None,
                NAN,
                INFINITY,
                -INFINITY,
                -1.0,
                5.0,
            ),
            _maybe_edge_case(rng, rng.randint(0, 7), None, 2**31 - 1, -(2**31)),
            _maybe_edge_case(rng, user / 64, None, NAN, INFINITY),
            _maybe_edge_case(rng, rng.randint(0, 6), None),
            _maybe_edge_case(rng, rng.randint(0, 6), None),
            None,
            _maybe_edge_case(rng, 0, None),
        )

    return [make_row(row_id) for row_id in range(700)]


def _make_log_lines(train: list[tuple]) -> list[tuple]:
    def make_line(
        user="1", item="A010001001", answer="1", time="2024-03-10 02:30:00", tag="10"
    ) -> str:
        return f"{user},{item},A010000001,{answer},{time},{tag}"

    regular_lines = [
        make_line(str(row[1] or ""), time=str(row[5] or "")[:19]) for row in train[:600]
    ]
    # The malformed numbers, timestamps and IDs below are synthetic test data.
    numbers = [
        "",
        " ",
        " 12 ",
        "\t12",
        "+1",
        "-0",
        "1.0",
        "1e3",
        "１",
        "0" * 30 + "5",
        str(2**63),
        str(-(2**63)),
    ]
    timestamps = [
        "",
        " 2024-01-01 00:00:00 ",
        "2024-02-30 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-1-1 0:0:0",
        "2024-01-01",
        "2024-01-01T00:00:00",
        "0000-01-01 00:00:00",
        "9999-12-31 23:59:59",
    ]
    items = [
        '""',
        '"a,b"',
        '"say ""hi"""',
        '""""',
        '"open',
        '"open""',
        '5" disk',
        " padded ",
        '"' + 'é,""' * 5000 + '"',
    ]
    files = {
        "large.csv": [LOG_HEADER, *regular_lines],
        "dirty.csv": [
            LOG_HEADER,
            *(None, "", " ", ",,,,,", LOG_HEADER),
            *(make_line() + ",", make_line()[:20], make_line(tag=str(2**31), time="x")),
            *(make_line(user=number) for number in numbers),
            *(make_line(time=time) for time in timestamps),
            *(make_line(item=item) for item in items),
        ],
        "reordered.csv": [
            ',"KnowledgeTag",Timestamp,answerCode,testId,assessmentItemID,userID,userID',
            "0,11,2024-01-01 08:00:00,0,A010000001,A010001002,3,junk",
        ],
        "header_only.csv": [LOG_HEADER],
        "wrong_case.csv": [LOG_HEADER.lower(), make_line(), "", '"'],
        "open_header.csv": ['"' + LOG_HEADER, make_line()],
        "null_header.csv": [None, make_line()],
    }
    return [*make_line_rows(files), (10**6, "headless.csv", 2, make_line())]


def _make_feature_lines() -> list[tuple]:
    files = {
        "first.csv": [
            "userID,time,retry,spare,room,big",
            "1,2.5,0,,101,1",
            "2,-.5e3,1,,102,9223372036854775808",
            "3,,,,,",
            *("", None, "4,5", '5,"6,1,,,'),
        ],
        "second.csv": [
            'retry,"userID",room,,Room,a.b`c,line_id,room',
            '2.0,"4", 103,0,x,+1,7,9',
        ],
        "header_only.csv": ["unused,time"],
        "empty_header.csv": ["", "1"],
    }
    return [*make_line_rows(files), (10**6, "headless.csv", 2, "1,2")]
