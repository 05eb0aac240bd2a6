"""Test importance resampling against brute force and SQL, and quickselect against sorting."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import duckdb
import pytest

from studytrace.llm import jobs
from studytrace.llm.importance import sample_documents, fit_importance, resample
from studytrace.llm.quickselect import kth_smallest
from studytrace.llm.tables import DOCUMENTS
from tests.comparing import assert_same_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    prose,
    with_clashing_columns,
)


def reference_importance_scores(
    rows: list, targets: list, orders: list[int], percent: int, min_words: int
) -> Counter:
    def tokenise(text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenise(text)
        ngrams = (words[i : i + n] for n in orders for i in range(len(words) - n + 1))
        return [zlib.crc32(b" ".join(ngram)) % 97 for ngram in ngrams]

    source_counts, target_counts = (
        Counter(b for x in xs for b in hash_ngrams(x))
        for xs in ([x for _, x in rows], targets)
    )
    ratios = [
        (target_counts[b] + 1)
        * (source_counts.total() + 97)
        / ((source_counts[b] + 1) * (target_counts.total() + 97))
        for b in range(97)
    ]
    scored = []
    for doc_id, text in rows:
        weight = sum(math.floor(1000 * math.log(ratios[b])) for b in hash_ngrams(text))
        hash_key = f"5:{'' if doc_id is None else doc_id}".encode()
        uniform = (int(hashlib.sha256(hash_key).hexdigest()[:8], 16) + 0.5) / 2**32
        gumbel_noise = math.floor(-1000 * math.log(-math.log(uniform)))
        scored.append(
            [doc_id, len(hash_ngrams(text)), weight, weight + gumbel_noise, None]
        )
    eligible = [
        row for row, (_, text) in zip(scored, rows) if len(tokenise(text)) >= min_words
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0, row[1]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[-1] = rank
    return Counter(map(tuple, scored))


@pytest.mark.parametrize(
    ("orders", "percent", "least"), [([1], 57, 20), ([1, 2, 3], 100, 0)]
)
def test_resample_matches_brute_force_including_edge_cases(
    strained_spark, orders, percent, least
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, rng.randrange(60)) for _ in range(300)),
        prose(rng, 50_000),
    ]
    rows = [
        *enumerate(texts),
        *[(-(2**63), prose(rng, 30))] * 200,
        *[(None, prose(rng, 25))] * 2,
    ]
    targets = [None, *texts[3:40]]
    docs = with_clashing_columns(
        strained_spark.createDataFrame(rows, "doc_id long, text string")
    )
    model = fit_importance(
        docs, make_documents(strained_spark, targets), orders, buckets=97
    )
    actual = resample(docs, model, percent / 100, least, seed=5).collect()
    assert Counter(map(tuple, actual)) == reference_importance_scores(
        rows, targets, orders, percent, least
    )


def test_samples_documents_similar_to_target(spark):
    docs = make_documents(
        spark, ["stars and planets", "cakes and ale", "ale and cakes", "and so"] * 9
    )
    model = fit_importance(docs, make_documents(spark, ["Stars and planets. " * 5000]))
    assert {
        row.doc_id % 4 for row in resample(docs, model, 0.25).dropna().collect()
    } == {0}


def test_sampling_preserves_columns_and_sample_size_with_duplicate_rows(spark):
    rng = random.Random(1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(3, prose(rng, 30))] * 40,
        *[(None, prose(rng, 25))] * 3,
    ]
    targets = [rows[20][1], rows[-1][1]]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    docs = docs.withColumns({"document": docs.doc_id, "sums": docs.text})
    model = fit_importance(docs, make_documents(spark, targets), [1], buckets=97)
    sampled = sample_documents(docs, model, 0.5, seed=5)
    expected = [
        row[0]
        for row in reference_importance_scores(rows, targets, [1], 50, 0).elements()
        if row[-1]
    ]
    actual = sampled.collect()
    assert Counter(row.doc_id for row in actual) == Counter(expected)
    assert sampled.columns == docs.columns and Counter(actual) <= Counter(
        docs.collect()
    )


def test_saved_model_reproduces_sample_without_benchmark(spark, data_dirs, tmp_path):
    model_path = str(tmp_path / "gains")
    expected = jobs.importance_sample(
        spark, data_dirs["small"], save_to=model_path
    ).toArrow()
    DOCUMENTS.read(spark, data_dirs["small"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_table(
        jobs.importance_sample(spark, str(tmp_path), load_from=model_path), expected
    )


def test_handles_empty_input_and_sample_size_rounded_to_zero(spark):
    empty_docs = make_documents(spark, [])
    two_docs = make_documents(spark, ["a b", None])
    model = fit_importance(empty_docs, empty_docs)
    assert resample(empty_docs, model, 0.5).collect() == []
    actual = collect_sorted(resample(two_docs, model, 0.4))
    assert [(row.n_features, row.weight, row.rank) for row in actual] == [
        (3, 0, None),
        (0, 0, None),
    ]


@pytest.mark.parametrize("k", [1, 333, 900])
def test_quickselect_matches_full_sort(spark, k):
    rng = random.Random(k)
    keys = [
        (rng.randrange(-9, 9), rng.randrange(50)) if n % 3 else (0, 0)
        for n in range(900)
    ]
    df = spark.createDataFrame(keys, "a int, b long").coalesce(3)
    assert kth_smallest(df, ["a", "b"], k, n_pivots=6) == sorted(keys)[k - 1]
    with pytest.raises(ValueError):
        kth_smallest(df, ["a"], 901)


def test_corpus_sample_matches_reference_sql(spark, data_dirs):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(
                f"{data_dirs['medium']}/{name}.parquet"
            ).create_view(name)
        expected = connection.sql(
            jobs.load_reference_sql("importance_sample")
        ).to_arrow_table()
    assert_same_table(jobs.importance_sample(spark, data_dirs["medium"]), expected)
