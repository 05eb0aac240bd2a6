"""Test stupid-backoff scores against brute-force and SQL reference implementations."""

import math
import random
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from studytrace.llm import jobs
from studytrace.llm.backoff import compute_backoff_scores
from tests.comparing import assert_same_table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted, make_documents, prose


def ngram_counts(words: list[str], order: int) -> Counter:
    spans = (
        (end - n, end)
        for end in range(1, len(words) + 1)
        for n in range(min(order, end) + 1)
    )
    return Counter(tuple(words[start:end]) for start, end in spans)


def reference_backoff_scores(
    texts: list, order: int, is_training_doc=lambda doc_id: True
) -> list[float]:
    doc_words = [re.findall(r"[^ \t-\r]+", (text or "").lower()) for text in texts]
    counts_by_doc = [
        ngram_counts(words if is_training_doc(i) else [], order)
        for i, words in enumerate(doc_words)
    ]
    corpus_counts = Counter()
    for counts in counts_by_doc:
        corpus_counts.update(counts)

    def score(ngram: tuple, doc_counts: Counter) -> float:
        ngram_count, context_count = (
            corpus_counts[key] - doc_counts[key] for key in (ngram, ngram[:-1])
        )
        if len(ngram) == 1:
            return (ngram_count + 1) / (context_count + 1)
        return (
            ngram_count / context_count
            if ngram_count
            else 0.4 * score(ngram[1:], doc_counts)
        )

    def iter_ngrams(words: list[str]):
        return (
            tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
        )

    return [
        sum(math.log(score(n, doc_counts)) for n in iter_ngrams(words))
        for words, doc_counts in zip(doc_words, counts_by_doc)
    ]


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(1)
    typical_texts = [
        prose(rng, rng.randrange(80)) + " of the" * rng.randrange(5) for _ in range(80)
    ]
    return [*EDGE_CASE_TEXTS, *typical_texts, *typical_texts[:5], prose(rng, 30_000)]


@pytest.mark.parametrize(
    ("order", "layout"),
    [
        (1, {}),
        (3, {"block_bytes": 20_000}),
        (3, {"block_bytes": 20_000, "fan_out": 3}),
        (5, {"block_bytes": 50_000, "fan_out": 2}),
    ],
)
def test_scores_match_brute_force_regardless_of_partitioning(
    spark, texts, order, layout
):
    actual = collect_sorted(
        compute_backoff_scores(make_documents(spark, texts), order, **layout)
    )
    assert [row.log_score for row in actual] == pytest.approx(
        reference_backoff_scores(texts, order)
    )
    assert all(sum(row.matches) == row.n_words for row in actual)
    assert [(row.n_words, row.perplexity) for row in actual[:3]] == [(0, None)] * 3


def test_model_uses_only_documents_matching_counted_filter(spark, texts):
    scores = compute_backoff_scores(
        make_documents(spark, texts), counted=F.col("doc_id") % 2 == 0
    )
    expected = reference_backoff_scores(texts, 3, lambda doc_id: doc_id % 2 == 0)
    assert [row.log_score for row in collect_sorted(scores)] == pytest.approx(expected)


def test_score_matches_hand_computed_example(spark):
    first, _ = collect_sorted(
        compute_backoff_scores(make_documents(spark, ["a b c d", "A b c a b x"]))
    )
    assert first.matches == [2, 1, 1]
    assert first.log_score == pytest.approx(
        math.log(3 / 7 * 2 / 2 * 1 / 2 * 0.4**2 / 7)
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = spark.createDataFrame(
        [(1, "a b"), (1, "a b"), (None, "c")], "doc_id int, text string"
    )
    assert [row.matches for row in collect_sorted(compute_backoff_scores(docs))] == [
        [1, 1, 0],
        [1, 1, 0],
        [1, 0, 0],
    ]
    assert [
        row.log_score
        for row in collect_sorted(
            compute_backoff_scores(make_documents(spark, [None, ""]))
        )
    ] == [0, 0]
    assert compute_backoff_scores(make_documents(spark, [])).collect() == []


def test_null_ids_do_not_skew_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    docs = make_documents(session, [prose(rng, 50) for _ in range(200)])
    scores = compute_backoff_scores(
        docs.withColumn("doc_id", F.lit(None)), block_bytes=2000
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, in scores.select(F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 200 and max(partition_sizes.values()) < 100


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicate_rows_do_not_skew_partitions(spark, doc_id):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(3)
    texts = [prose(rng, 50)] * 300 + [prose(rng, 50) for _ in range(20)]
    docs = session.createDataFrame(
        [(doc_id, text) for text in texts], "doc_id long, text string"
    )
    scores = compute_backoff_scores(docs, block_bytes=2000).select(
        F.spark_partition_id(), "log_score"
    )
    partition_ids, actual = zip(*scores.collect())
    assert sorted(actual) == pytest.approx(sorted(reference_backoff_scores(texts, 3)))
    assert max(Counter(partition_ids).values()) < 160


def test_corpus_scores_match_reference_sql(spark, data_dirs):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dirs['medium']}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            jobs.load_reference_sql("language_model_scores")
        ).to_arrow_table()
    assert_same_table(jobs.language_model_scores(spark, data_dirs["medium"]), expected)
