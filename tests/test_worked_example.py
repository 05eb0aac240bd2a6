"""Tests on a synthetic log of twelve attempts, with results that can be checked by hand.

The log covers a one-day gap, a retry, a month boundary, tied timestamps and a student with a
single attempt.
"""

import pytest
from pyspark.sql import DataFrame

from studytrace.operators import curves
from studytrace.plans.loading import load_answer_log
from tests.comparing import rows

EXPORT_CSV = """\
userID,assessmentItemID,testId,answerCode,Timestamp,KnowledgeTag
1,A010001001,A010000001,1,2020-03-02 09:00:00,10
1,A010001002,A010000001,0,2020-03-02 09:00:20,10
1,A010001003,A010000001,1,2020-03-02 09:00:50,11
1,A020002001,A020000002,1,2020-03-03 09:00:50,20
1,A010001002,A010000001,1,2020-03-03 09:01:10,10
2,A010001001,A010000001,0,2020-03-31 23:59:50,10
2,A010001002,A010000001,0,2020-04-01 00:00:10,10
2,A010001003,A010000001,1,2020-04-01 00:00:10,11
3,A020002001,A020000002,1,2020-04-05 12:00:00,20
3,A020002002,A020000002,1,2020-04-05 12:00:05,20
3,A010001001,A010000001,0,2020-04-05 12:00:35,10
4,A020002001,A020000002,0,2020-04-06 08:00:00,20
"""


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory) -> DataFrame:
    export_dir = tmp_path_factory.mktemp("export")
    (export_dir / "answers.csv").write_text(EXPORT_CSV)
    return load_answer_log(spark, str(export_dir), files="answers.csv")


def collect_rounded_rows(df: DataFrame) -> list[tuple]:
    return [
        tuple(round(x, 3) if isinstance(x, float) else x for x in row)
        for row in rows(df)
    ]


def collect_column_by_attempt_id(df: DataFrame, column: str) -> list:
    return [value for _, value in collect_rounded_rows(df.select("attempt_id", column))]


def test_learning_curves(log):
    curves_df = curves.learning_curves(log, sizes=[3])
    assert collect_column_by_attempt_id(curves_df, "cum_rate")[:5] == [
        1,
        0.5,
        0.667,
        0.75,
        0.8,
    ]
    assert collect_column_by_attempt_id(curves_df, "rate_3")[:5] == [
        None,
        None,
        0.667,
        0.667,
        1,
    ]
    assert collect_column_by_attempt_id(curves_df, "elapsed") == [
        0,
        20,
        30,
        86400,
        20,
        0,
        20,
        0,
        0,
        5,
        30,
        0,
    ]
