"""Test the corpus pipeline on synthetic cases, per stage and end to end."""

import hashlib
import random
from collections import Counter

import pytest

import corpus_pipeline
from studytrace.llm.tables import DOCUMENTS, LABELS
from studytrace.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    prose,
    with_clashing_columns,
)

CLEAN, TOXIC = range(100), range(100, 130)
COPY, QUOTING, REWRAPPED = 130, 131, 132


def write_corpus(spark, data_dir, texts: list) -> str:
    docs = [
        (i, text, None, [None, "a", "b"][i % 3], len(text) if text else None)
        for i, text in enumerate(texts)
    ]
    labels = [(i, None, int(i in TOXIC)) for i in range(min(len(texts), 125))]
    spark.createDataFrame(docs, DOCUMENTS.schema).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, LABELS.schema).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(0)
    clean = ["\n".join(prose(rng, 30) for _ in range(4)) for _ in CLEAN]
    # "grobnix" and "snarkle" are invented placeholders for insults.
    toxic = [f"{prose(rng, 40)} grobnix {prose(rng, 40)} snarkle" for _ in TOXIC]
    quoting = f"a line of its own\n{clean[1]}"
    return [
        *clean,
        *toxic,
        clean[0],
        quoting,
        clean[2].replace("\n", " "),
        *EDGE_CASE_TEXTS,
    ]


@pytest.fixture(scope="module")
def after(spark, texts, tmp_path_factory) -> dict[str, list]:
    """Return each stage's output rows, keyed by stage name."""
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts)
    docs = source_df = with_clashing_columns(DOCUMENTS.read(spark, data_dir))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == source_df.dtypes
        docs = materialize(stage(spark, docs, data_dir))
        results[name] = collect_sorted(docs)
    return results


def ids(rows: list) -> set[int]:
    return {row.doc_id for row in rows}


def test_toxicity_stage_drops_only_toxic_documents(after, texts):
    assert set(range(len(texts))) - ids(after["toxicity"]) == set(TOXIC)


def test_line_dedup_removes_only_duplicate_lines(after):
    assert ids(after["toxicity"]) - ids(after["line_dedup"]) == {COPY}
    (edited,) = set(after["line_dedup"]) - set(after["toxicity"])
    assert (edited.doc_id, edited.text, edited.n_chars) == (
        QUOTING,
        "a line of its own",
        17,
    )


def test_near_dedup_drops_near_duplicates_and_keeps_one_blank_text(after):
    dropped_ids = ids(after["line_dedup"]) - ids(after["simhash_near_dedup"])
    assert dropped_ids == {REWRAPPED, REWRAPPED + 2, REWRAPPED + 3}


def test_source_proportions_match_weights(after):
    word_counts = Counter()
    for row in after["mix_sources"]:
        word_counts[row.source] += len(row.text.split())
    proportions = [
        word_counts[source] / word_counts.total() for source in ("a", "b", None)
    ]
    assert proportions == pytest.approx([5 / 8, 2 / 8, 1 / 8], abs=0.02)


def test_every_sampled_row_is_tokenised(after):
    assert [row.doc_id for row in after["byte_bpe"]] == [
        row.doc_id for row in after["mix_sources"]
    ]
    assert all(row.n_tokens == len(row.ids) > 0 for row in after["byte_bpe"])


def test_end_to_end_run_matches_stage_by_stage_output(spark, tmp_path, texts, after):
    tokens = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts))
    assert collect_sorted(tokens) == after["byte_bpe"]


def test_handles_long_text_and_duplicate_rows(spark, tmp_path):
    long_text = "\n".join(prose(random.Random(seed), 50) for seed in range(6000))
    data_dir = write_corpus(spark, tmp_path, [long_text])
    duplicates_df = spark.createDataFrame(
        [(0, long_text, None, None, len(long_text))] * 2, DOCUMENTS.schema
    )
    duplicates_df.write.parquet(f"{data_dir}/documents.parquet", mode="append")
    [row] = corpus_pipeline.run(spark, data_dir).drop("ids").collect()
    assert (row.doc_id, row.decoded_sha256) == (
        0,
        hashlib.sha256(long_text.encode()).hexdigest(),
    )


def test_interrupted_run_resumes_unless_input_changed(spark, tmp_path, monkeypatch):
    data_dir = write_corpus(spark, tmp_path, ["a", "b"])
    output_dir = str(tmp_path / "output")
    calls = []

    def first_stage(spark, docs, data_dir):
        calls.append("first")
        return docs

    def second_stage(spark, docs, data_dir):
        calls.append("second")
        if len(calls) == 2:
            raise InterruptedError
        return docs

    def resume_and_count() -> int:
        return corpus_pipeline.run(spark, data_dir, output_dir, resume=True).count()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(InterruptedError):
        resume_and_count()
    assert (resume_and_count(), calls) == (2, ["first", "second", "second"])
    new_docs = spark.createDataFrame([(9, "c", None, None, 1)], DOCUMENTS.schema)
    new_docs.write.parquet(f"{data_dir}/documents.parquet", mode="append")
    assert (resume_and_count(), calls[3:]) == (3, ["first", "second"])


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
