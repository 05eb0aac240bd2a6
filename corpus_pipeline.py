"""Pipeline that filters, deduplicates, mixes and tokenises raw documents for training.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result is
written to shared storage and read back, so losing an executor never recomputes a completed stage.

All stages process texts without truncation and return empty output for empty input. All but the
last preserve every input column, regardless of its name or null count. For identical texts the row
with the smallest id is kept, and the near-duplicate stage keeps one copy if that row is repeated.

Usage: ``python corpus_pipeline.py run <data_dir> --output-dir <folder>``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrace.cli import main
from studytrace.llm import jobs
from studytrace.llm.bpe import load_vocabulary
from studytrace.llm.line_alignment import remove_copied_blocks
from studytrace.llm.mixing import WORD_PATTERN, apply_mix, mix_sources
from studytrace.llm.simhash import drop_near_duplicates
from studytrace.llm.tables import DOCUMENTS, LABELS, unique_column_name
from studytrace.llm.toxicity import toxicity_score
from studytrace.sources.outputs import find_latest_run, publish
from studytrace.sources.scratch import new_scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels table. Null texts are kept."""
    return docs.filter(
        toxicity_score(jobs.build_toxicity_model(spark, sf_dir))
        < jobs.DECISION_THRESHOLD
    )


def drop_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicated blocks of lines, dropping any document that loses all its words."""
    removed_col, sources_col = (
        unique_column_name(docs, name) for name in ("removed_lines", "copied_from")
    )
    deduped_df = remove_copied_blocks(docs, report_as=(removed_col, sources_col))
    is_edited = F.size(removed_col) > 0
    filtered_df = deduped_df.filter(~is_edited | F.col("text").rlike(WORD_PATTERN))
    n_chars = F.when(is_edited, F.length("text")).otherwise(F.col("n_chars"))
    return filtered_df.withColumn("n_chars", n_chars).drop(removed_col, sources_col)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group. All texts without words form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, up to three copies per document. Drop texts without words."""
    return apply_mix(docs, mix_sources(docs, jobs.SOURCE_WEIGHTS))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and their digests for each row. A null text produces no tokens."""
    return jobs.tokenise_documents(docs, load_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_copied_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("mix_sources", mix),
    ("byte_bpe", tokenise),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the documents table. Empty input produces no rows.

    Each stage publishes a ``rows`` table under its own name in the output directory. With
    ``resume``, stages already completed for the same documents and labels are skipped. Changes to
    the code or the vocabulary are not detected.
    """
    output_dir = output_dir or new_scratch_dir(spark, "output")
    docs = DOCUMENTS.read(spark, sf_dir)
    input_version = "-".join(
        table.version(spark, sf_dir) for table in (DOCUMENTS, LABELS)
    )
    for name, stage in STAGES:
        stage_run = find_latest_run(spark, f"{output_dir}/{name}") if resume else None
        if not (stage_run and stage_run.was_made_from(input_version)):
            with publish(spark, f"{output_dir}/{name}") as stage_run:
                stage_run.record_source(input_version)
                stage_run.write_table("rows", stage(spark, docs, sf_dir))
        docs = stage_run.read_table("rows")
        input_version = stage_run.folder.rpartition("/")[2]
    return docs


if __name__ == "__main__":
    main(jobs={"run": run}, program="corpus_pipeline.py")
