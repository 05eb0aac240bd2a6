"""Test the quality and toxicity classifiers, including accuracy on held-out documents."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F

from studytrace.llm import jobs, quality, toxicity
from studytrace.llm.quality import fit_quality, quality_score
from studytrace.llm.samples import collect_labelled_sample
from studytrace.llm.tables import DOCUMENTS, LABELS
from studytrace.llm.toxicity import fit_toxicity, toxicity_score
from tests.comparing import pairwise_auroc
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted, make_documents, prose

# Made-up words used as placeholders for insults.
INSULTS = ["grobnix", "snarkle", "twerpish", "dolthead"]
CLASSIFIERS = [(fit_quality, quality_score), (fit_toxicity, toxicity_score)]
JOBS = [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")]


def make_labels(spark, values):
    return spark.createDataFrame(
        [(i, v, v) for i, v in enumerate(values)], LABELS.schema
    )


def collect_scores(spark, texts, score_col) -> list[float]:
    return [
        value
        for _, value in collect_sorted(
            make_documents(spark, texts).select("doc_id", score_col)
        )
    ]


def make_toxic_text(rng: random.Random) -> str:
    return " ".join(f"{prose(rng, 25)} {rng.choice(INSULTS)}," for _ in range(3))


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(0)
    texts = [make_toxic_text(rng) if i % 5 == 0 else prose(rng, 80) for i in range(300)]
    labels = make_labels(spark, [int(i % 5 == 0) for i in range(300)])
    return fit_toxicity(make_documents(spark, texts), labels)


@pytest.mark.parametrize(("job", "label"), JOBS)
def test_held_out_accuracy(spark, data_dirs, job, label):
    scored = job(spark, data_dirs["medium"])
    held_out = scored.where("held_out").join(
        LABELS.read(spark, data_dirs["medium"]), "doc_id"
    )
    pdf = held_out.toPandas()
    assert pairwise_auroc(pdf[label], pdf.score) > 0.95
    assert (pdf.predicted == pdf[label]).groupby(pdf[label]).mean().min() >= 0.85
    assert scored.count() == DOCUMENTS.read(spark, data_dirs["medium"]).count()


@pytest.mark.parametrize(("job", "label"), JOBS)
def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, data_dirs, tmp_path, job, label
):
    baseline = collect_sorted(job(spark, data_dirs["small"]))
    is_held_out = F.col("doc_id").isin([row.doc_id for row in baseline if row.held_out])
    flipped = F.when(is_held_out, 1 - F.col(label)).otherwise(F.col(label))
    labels = LABELS.read(spark, data_dirs["small"]).withColumn(label, flipped)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = DOCUMENTS.read(spark, data_dirs["small"]).repartition(3)
    docs = docs.withColumns({"lang": F.lit("xx"), "source": F.lit("elsewhere")})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted(job(spark, str(tmp_path))) == baseline


@pytest.mark.parametrize("job", [jobs.quality_scores, jobs.toxicity_scores])
def test_saved_model_scores_unlabelled_corpus(spark, data_dirs, tmp_path, job):
    model_path = str(tmp_path / "model")
    DOCUMENTS.read(spark, data_dirs["small"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with pytest.raises(FileNotFoundError):
        job(spark, str(tmp_path), load_from=model_path)
    expected = collect_sorted(job(spark, data_dirs["small"], save_to=model_path))
    assert collect_sorted(job(spark, str(tmp_path), load_from=model_path)) == expected


def test_detects_toxic_passage_at_either_end_of_long_text(spark, toxicity_model):
    rng = random.Random(1)
    clean = prose(rng, 400_000)
    passage = make_toxic_text(rng)
    texts = [clean, f"{passage} {clean}", f"{clean} {passage.upper()}", None, ""]
    actual = collect_scores(spark, texts, toxicity_score(toxicity_model))
    assert [score >= 0.5 for score in actual] == [False, True, True, False, False]


def test_both_zstd_dictionaries_are_trained_and_only_toxic_contains_insults(
    toxicity_model,
):
    toxic_dict, clean_dict, _ = toxicity_model
    assert all(
        zstandard.ZstdCompressionDict(dict_data).dict_id()
        for dict_data in (toxic_dict, clean_dict)
    )
    assert all(
        word.encode() in toxic_dict and word.encode() not in clean_dict
        for word in INSULTS
    )


def test_toxicity_scores_match_sliding_window_reference(spark, toxicity_model):
    toxic_size_fn, clean_size_fn = map(
        toxicity._make_compressed_size_fn, toxicity_model[:2]
    )

    def measure_compression(word: bytes) -> tuple[int, int]:
        padded = b" " + word + b" "
        windows = [
            padded[start : start + 32]
            for start in range(0, max(len(padded) - 16, 1), 16)
        ]
        sizes = [
            (toxic_size_fn(window), clean_size_fn(window), len(window))
            for window in windows
        ]
        return max(
            ((clean_size - toxic_size) * (toxic_size < raw_size), toxic_size)
            for toxic_size, clean_size, raw_size in sizes
        )

    def reference_score(text: str) -> float:
        words = re.findall(rb"[0-9a-z\x80-\xff]+", text.lower().encode())
        word_stats = [
            (0, 0) if a == b else measure_compression(b)
            for a, b in pairwise([None, *words])
        ]
        max_hits = []
        for min_savings, max_size in toxicity._THRESHOLDS:
            hits = [
                savings >= min_savings and size <= max_size
                for savings, size in word_stats
            ]
            max_hits.append(
                max(sum(hits[start : start + 256]) for start in range(len(words)))
            )
        hit_rates = 32 * np.array(max_hits) / min(len(words), 256)
        return 1 / (
            1
            + np.exp(-toxicity_model.weights @ [*np.log1p([*max_hits, *hit_rates]), 1])
        )

    rng = random.Random(2)
    texts = [
        " ".join(make_toxic_text(rng) for _ in range(9)),
        prose(rng, 90),
        "Snarkle, snarkle!",
    ]
    texts.append(make_toxic_text(rng).replace(" ", ""))
    actual = collect_scores(spark, texts, toxicity_score(toxicity_model))
    assert actual == pytest.approx(list(map(reference_score, texts)))


@pytest.mark.parametrize("job", [jobs.quality_scores, jobs.toxicity_scores])
def test_document_with_null_id_is_scored_and_not_held_out(spark, tmp_path, job):
    docs = spark.createDataFrame([(None, "some text", None, None, 9)], DOCUMENTS.schema)
    docs.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    make_labels(spark, [1]).coalesce(1).write.parquet(str(tmp_path / "labels.parquet"))
    [row] = job(spark, str(tmp_path)).collect()
    assert row.held_out is False and 0 <= row.score <= 1


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
@pytest.mark.parametrize(
    "values", [[], [1, 1], [0] * 9, [0, 1, None, 7, 1, 0, 1, 0, 1, 0] * 2]
)
def test_handles_edge_case_texts_and_labels(spark, fit, score, values):
    texts = EDGE_CASE_TEXTS * 2
    model = fit(make_documents(spark, texts), make_labels(spark, values))
    actual = collect_scores(spark, [*texts, "word " * 600_000], score(model))
    assert all(0 <= value <= 1 for value in actual)
    assert actual[: len(EDGE_CASE_TEXTS)] == actual[len(EDGE_CASE_TEXTS) : -1]
    assert actual[0] == actual[1]


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_handles_empty_input(spark, fit, score):
    assert (
        collect_scores(
            spark, [], score(fit(make_documents(spark, []), make_labels(spark, [])))
        )
        == []
    )


def test_factorisation_machine_learns_word_metadata_interaction(spark):
    docs = make_documents(spark, ["alpha text", "omega text"] * 200)
    metadata = [F.col("doc_id") % 4 < 2]
    labels = [0, 1, 1, 0] * 100
    model = fit_quality(docs, make_labels(spark, labels), metadata=metadata)
    actual = collect_sorted(
        docs.select("doc_id", quality_score(model, metadata=metadata))
    )
    assert [round(score) for _, score in actual] == labels


def test_quality_features_match_reference():
    texts = ["Ab ab ab, 12 é\nsame\nsame", "x " * 9 + "$"]
    statistics, hashed = quality._extract_features(
        pa.array(texts), pa.array([[12], [5]]), 7
    )
    for row, text in enumerate(texts):
        data, words, lines = (
            text.encode(),
            text.lower().encode().split(),
            text.split("\n"),
        )
        buckets, n = Counter(xxhash.xxh3_64_intdigest(word) % 7 for word in words), len(
            words
        )
        entries = [
            (bucket, (count / n) ** 0.5) for bucket, count in sorted(buckets.items())
        ]
        actual = np.column_stack(hashed[1:])[hashed.rows == row]
        np.testing.assert_allclose(actual, [*entries, (5, 0.5)])

        class_ratios = [
            sum(byte in byte_class for byte in data) / len(data)
            for byte_class in quality._BYTE_CLASSES
        ]
        byte_probs = np.array([*Counter(data).values()]) / len(data)
        length_features = (
            np.log(n),
            n**-0.5,
            np.log(len(data) / n),
            np.log(n / len(lines)),
        )
        concentration = np.linalg.norm([*buckets.values()]) / n
        diversity_features = len({*lines}) / len(lines), len(buckets) / n, concentration
        repeat_ratio = sum(a == b for a, b in pairwise(words)) / n
        short_word_ratio = sum(2 <= len(word) <= 4 for word in words) / n
        expected = [
            *np.sqrt(class_ratios),
            -byte_probs @ np.log(byte_probs),
            *length_features,
            *diversity_features,
            repeat_ratio**0.5,
        ]
        assert statistics[row] == pytest.approx([*expected, short_word_ratio])


def test_prediction_matches_pairwise_sum_and_gradient_matches_finite_difference():
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.4, (4, 6))
    values = rng.normal(size=6)
    entries = quality._SparseMatrix(np.zeros(6, int), np.arange(6), values)
    terms = (parameters[1:] * values).T
    margin = parameters[0] @ values + sum(a @ b for a, b in combinations(terms, 2))
    (score,), _ = quality._predict(parameters, entries)
    assert score == pytest.approx(1 / (1 + np.exp(-margin)))

    perturbation = rng.normal(0, 1e-6, parameters.shape)
    (perturbed_score,), _ = quality._predict(parameters + perturbation, entries)
    gradient = quality._gradient(parameters, entries, np.ones(1), np.ones(1))
    assert (gradient * perturbation).sum() == pytest.approx(
        np.log(score / perturbed_score), rel=1e-3
    )


def test_labelled_sample_respects_size_limits_and_reweights_rows(spark):
    docs = make_documents(spark, ["x" * 68] * 100 + ["y" * 5000])
    labels = make_labels(spark, [0] * 90 + [1] * 11)
    row_limited = collect_labelled_sample(
        docs, labels.union(labels), "toxic", 30, 10_000
    )
    assert np.bincount(row_limited.labels).tolist() == [15, 10]
    assert np.bincount(row_limited.labels, row_limited.weights) == pytest.approx(
        [90, 11]
    )
    assert (
        len(collect_labelled_sample(docs.union(docs), labels, "toxic", 30, 1600).texts)
        == 16
    )
