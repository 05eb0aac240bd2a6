"""Tests for the general statistical operators: parity with pandas and NumPy, and edge cases."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from studytrace.operators import curves
from studytrace.operators.components import connected_components
from studytrace.operators.histograms import estimate_bin_count, histogram
from studytrace.operators.metrics import evaluate, filter_valid_scores
from studytrace.operators.quantiles import quantile_edges, with_quantile_bins
from studytrace.operators.summaries import describe, value_counts
from studytrace.sources.scratch import materialize
from tests.comparing import pairwise_auroc, rows
from tests.made_up import (
    INFINITY,
    NAN,
    make_attempt,
    frame,
    make_log_df,
    make_numeric_df,
)

FEW_EXAMPLES = settings(max_examples=4, deadline=None, derandomize=True, database=None)
VALUES_STRATEGY = st.lists(
    st.integers(-40, 40).map(lambda n: n / 7), min_size=2, max_size=60
)


@FEW_EXAMPLES
@given(values=VALUES_STRATEGY)
def test_describe_matches_pandas(spark, values):
    [(_, *actual)] = rows(describe(make_numeric_df(spark, [*values, None, NAN]), ["x"]))
    assert actual == pytest.approx(pd.Series(values).describe().tolist())


@FEW_EXAMPLES
@given(values=VALUES_STRATEGY, bins=st.integers(1, 30))
@example(values=[n / 100 for n in range(101)], bins=20)
@example(values=[3.0, 3.0], bins=2)
def test_histogram_matches_numpy(spark, values, bins):
    df = make_numeric_df(spark, [*values, None, INFINITY])
    actual = histogram(df, "x", bins).toPandas().sort_values("bin")
    counts, edges = np.histogram(values, bins)
    assert actual.n.tolist() == counts.tolist()
    assert [*actual.lo, actual.hi.iloc[-1]] == edges.tolist()
    assert actual.density.to_numpy() == pytest.approx(
        np.histogram(values, bins, density=True)[0]
    )


@pytest.mark.parametrize(
    "values", [np.random.default_rng(0).normal(size=500), [1.0] * 30 + [2.0], [4.0]]
)
def test_estimated_bin_count_is_max_of_sturges_and_freedman_diaconis(spark, values):
    expected = max(
        len(np.histogram_bin_edges(values, rule)) - 1 for rule in ("sturges", "fd")
    )
    assert estimate_bin_count(make_numeric_df(spark, values), "x") == expected


def test_quantile_bins_match_pandas(strained_spark):
    values = np.random.default_rng(1).exponential(size=1000).round(2)
    actual = with_quantile_bins(
        make_numeric_df(strained_spark, values), "x", 10
    ).toPandas()
    assert actual.bin.tolist() == (pd.qcut(actual.x, 10, labels=False) + 1).tolist()


def test_quantile_edges_on_data_points_are_exact(spark):
    assert quantile_edges(spark.range(91), "id", 10) == list(range(0, 91, 9))


def test_duplicate_quantile_edges(spark):
    tied_df = make_numeric_df(spark, [1, 1, 1, 1, 2])
    assert quantile_edges(tied_df, "x", 4) == [1, 1, 1, 1, 2]
    assert quantile_edges(tied_df, "x", 4, repeated="drop") == [1, 2]
    with pytest.raises(ValueError, match="repeat"):
        quantile_edges(tied_df, "x", 4, repeated="raise")


def test_value_counts_sorts_by_descending_frequency(spark):
    counts_df = value_counts(make_numeric_df(spark, [3, 1, 2, 2, None]), "x")
    assert counts_df.collect() == [(2, 2), (1, 1), (3, 1)]


@FEW_EXAMPLES
@given(
    pairs=st.lists(
        st.tuples(st.integers(0, 1), st.integers(0, 8).map(lambda n: n / 8)), min_size=1
    )
)
@example(pairs=[(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.5), (0, 0.7), (1, 0.9)])
def test_auroc_matches_pairwise_reference(spark, pairs):
    metrics = evaluate(frame(spark, "label int, score double", pairs)).first()
    assert metrics["auroc"] == pytest.approx(pairwise_auroc(*zip(*pairs, strict=True)))
    assert metrics["accuracy"] == pytest.approx(
        np.mean([(score >= 0.5) == label for label, score in pairs])
    )


def test_negative_zero_is_a_valid_score(spark):
    assert (
        filter_valid_scores(materialize(frame(spark, "score double", [[-0.0]]))).count()
        == 1
    )


def test_elapsed_times_can_be_bucketed(spark):
    log_df = make_log_df(
        spark,
        [
            make_attempt(n, correct=n % 2, second=second)
            for n, second in enumerate([0, 59, 119, 200, 900])
        ],
    )
    assert rows(curves.rate_by_elapsed(log_df, min_support=1, unit_seconds=60)) == [
        (0, 2, 0.5),
        (60, 2, 0.5),
    ]


def test_connected_components_handles_long_chains(spark):
    edges_df = (
        spark.range(600)
        .select("id", F.col("id") + 2)
        .union(spark.range(-1, 0).select("id", "id"))
    )
    components = (
        connected_components(edges_df).toPandas().groupby("label").node.agg(sorted)
    )
    assert sorted(components) == [[-1], list(range(0, 602, 2)), list(range(1, 602, 2))]
