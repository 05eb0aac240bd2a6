"""Test source targets against a reference water-filling allocation, and pivotal rounding."""

import random
import re
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest

from studytrace.llm import jobs
from studytrace.llm.mixing import WORD_PATTERN, apply_mix, mix_sources
from studytrace.llm.tables import DOCUMENTS
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted, with_clashing_columns


def table(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    schema = "doc_id bigint, source string, text string"
    return with_clashing_columns(spark.createDataFrame(rows_with_ids, schema))


def water_filling(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle(jobs.SOURCE_WEIGHTS)))
    targets = {}
    while True:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            source
            for source, weight in weights.items()
            if level * weight > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: level * weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_valid_mixture(actual: list, rows: list) -> None:
    assert [row.size for row in actual] == [
        len(re.findall(WORD_PATTERN, text or "")) for _, text in rows
    ]
    rows_by_source = defaultdict(list)
    for row in actual:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group)
        for source, group in rows_by_source.items()
    }
    for source, target in water_filling(sizes).items():
        group, rate = rows_by_source[source], target / max(sizes[source], 1)
        assert all(r.source_size == sizes[source] for r in group)
        assert all(r.target == pytest.approx(target) for r in group)
        abs_error = abs(sum(r.taken for r in group) - target)
        assert abs_error <= max(r.size for r in group) / 2 + 1e-6
        assert all(r.taken == r.copies * r.size and r.copies <= 3 for r in group)
        assert all(abs(r.copies - rate) < 1 for r in group if r.size)


@pytest.fixture(scope="module")
def rows() -> list:
    rng = random.Random(0)
    sources = ["hot"] * 12 + ["B", "b", "b", "é", "￿", "😀", None, None]
    regular_rows = [(rng.choice(sources), "w " * rng.randrange(60)) for _ in range(900)]
    edge_cases = [("odd", text) for text in EDGE_CASE_TEXTS]
    return [
        *regular_rows,
        *edge_cases,
        ("", "tiny source"),
        ("wordless", None),
        ("hot", "w " * 20_000),
    ]


def test_multilevel_rounding_meets_targets_and_is_deterministic(strained_spark, rows):
    docs = table(strained_spark, rows)
    actual = collect_sorted(mix_sources(docs, jobs.SOURCE_WEIGHTS, fan_in=5))
    assert_valid_mixture(actual, rows)
    assert (
        collect_sorted(mix_sources(docs.repartition(5), jobs.SOURCE_WEIGHTS, fan_in=5))
        == actual
    )
    assert (
        collect_sorted(mix_sources(docs, jobs.SOURCE_WEIGHTS, fan_in=5, seed=1))
        != actual
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    docs = table(spark, [("only", "w " * size) for size in (1, 7, 40) * 2000])
    copies = np.array(
        [row.copies for row in collect_sorted(mix_sources(docs, [1], share=1.3))]
    )
    assert copies.reshape(-1, 3).mean(0) == pytest.approx([1.3] * 3, abs=0.035)


def test_apply_mix_with_named_weights(spark):
    docs = table(spark, [(source, "two words") for source in ("a", "b", None) * 10])
    mixed = apply_mix(docs, mix_sources(docs, {"a": 4, None: 1}))
    assert mixed.columns == docs.columns
    assert Counter(row.source for row in mixed.collect()) == {"a": 24, None: 6}


def test_duplicate_rows_and_null_ids_get_one_sampling_decision_per_id(spark):
    rows = [(1, "a", "x y"), (1, "a", "x y"), (None, "a", "x y z w")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    actual = collect_sorted(mix_sources(docs, [1], share=1.5))
    assert [row.size for row in actual] == [4, 4]
    assert sorted(row.copies for row in actual) == [1, 2]
    null_id_mix = mix_sources(docs.filter("doc_id IS NULL"), [1], share=1.75)
    assert [row.copies for row in null_id_mix.collect()] == [2]


def test_handles_empty_table_and_empty_text(spark):
    assert mix_sources(table(spark, []), [1]).collect() == []
    assert mix_sources(table(spark, [("a", "")]), [1]).collect() == [
        (0, 0, 0, 0.0, 0, "a", 0)
    ]


def test_source_mix_job_produces_valid_mixture(spark, data_dirs):
    docs = collect_sorted(DOCUMENTS.read(spark, data_dirs["medium"]))
    actual = collect_sorted(jobs.source_mix(spark, data_dirs["medium"]))
    assert_valid_mixture(actual, [(doc.source, doc.text) for doc in docs])
