"""Test sequential pattern mining against brute-force enumeration."""

import random

import pytest

from studytrace.operators.sequential_patterns import mine_frequent_sequences
from tests.made_up import make_attempt, make_log_df

MISTAKE_SEQUENCES_SQL = """
    SELECT list(tag ORDER BY ts NULLS LAST, attempt_id) AS tags FROM train_attempts
    WHERE correct = 0 AND user_id NOTNULL AND tag NOTNULL GROUP BY user_id
"""


def enumerate_patterns(
    histories: list[list[int]], min_support: float, prefix: tuple = ()
) -> dict[tuple, tuple]:
    patterns = {}
    for tag in set().union(*histories):
        suffixes = [
            history[history.index(tag) + 1 :] for history in histories if tag in history
        ]
        if len(suffixes) >= min_support:
            patterns[*prefix, tag] = len(suffixes), len(suffixes) / len(histories)
            patterns |= enumerate_patterns(suffixes, min_support, (*prefix, tag))
    return patterns


def mine_patterns(spark, histories: list[list[int]], **kwargs) -> dict[tuple, tuple]:
    events = ((user, tag) for user, history in enumerate(histories) for tag in history)
    log_df = make_log_df(
        spark, [make_attempt(n, user, tag=tag) for n, (user, tag) in enumerate(events)]
    )
    patterns = mine_frequent_sequences(log_df, **kwargs).collect()
    assert len({tuple(row.tags) for row in patterns}) == len(patterns)
    return {tuple(row.tags): row[1:] for row in patterns}


@pytest.mark.job("frequent_mistake_sequences", on="medium awkward empty")
def test_finds_all_frequent_mistake_sequences(outcome):
    histories = [
        list(map(int, tags)) for tags in outcome.sql(MISTAKE_SEQUENCES_SQL).tags
    ]
    expected = enumerate_patterns(histories, max(20, len(histories) / 50)).items()
    expected_rows = [
        (",".join(map(str, tags)), len(tags), *stats) for tags, stats in expected
    ]
    assert sorted(outcome.frame.itertuples(index=False)) == sorted(expected_rows)


def test_allows_repeated_tags_and_counts_each_user_once(spark):
    histories = [[1, 2, 1, 2, 1], [1, 3, 1], [2, 1], [4], [None]]
    actual = mine_patterns(spark, histories, min_share=0.5, min_users=1)
    assert actual == {
        (1,): (3, 3 / 4),
        (2,): (2, 2 / 4),
        (1, 1): (2, 2 / 3),
        (2, 1): (2, 1.0),
    }


def test_finds_patterns_across_chunks_of_long_histories(strained_spark):
    rng = random.Random(0)
    tags = [-(2**31), -1, 0, 5, 2**31 - 1]
    histories = [rng.choices(tags, k=rng.randint(1, 9)) for _ in range(40)]
    for base_tag in (100, 200):
        long_history = [
            *rng.choices(range(base_tag, base_tag + 3), k=150),
            *rng.choices(tags, k=7),
        ]
        histories.append(rng.sample(long_history, len(long_history)))
    actual = mine_patterns(
        strained_spark, histories, min_users=4, piece_rows=4, patterns_per_pass=40
    )
    assert actual == enumerate_patterns(histories, 4)
    assert max(map(len, actual)) >= 4
