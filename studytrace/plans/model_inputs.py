"""Jobs that build model training tables from the logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrace.functions import answers
from studytrace.functions.values import all_not_null
from studytrace.operators import cleaning, memory
from studytrace.operators.logs import get_last_labelled_answers, mask_answers
from studytrace.sources.outputs import publish
from studytrace.sources.tables import TRAIN_ATTEMPTS, read_logs


def preprocess_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, sort and encode the training and holdout logs for the models.

    Repairs ids, assigns one tag per question, and encodes questions, papers and tags as consecutive
    integers, using mappings fitted on the training log. Writes ``prepared`` partitioned by split,
    the question ``catalogue``, the encoding ``vocabulary``, and ``set_aside`` with rejected rows
    and reasons. Every input row is either prepared or rejected; withheld rows are always prepared.
    """
    checked = cleaning.check_logs(*read_logs(spark, data_dir))
    valid = checked.filter(F.isnull("reason")).drop("reason")
    rejected = checked.filter(all_not_null("reason")).select(
        "split", "attempt_id", "reason"
    )
    training = valid.filter(~F.col("is_holdout"))
    with publish(spark, output_dir) as run:
        run.write_table("set_aside", rejected)
        catalogue = run.write_table("catalogue", cleaning.item_catalogue(training))
        vocabulary = run.write_table("vocabulary", cleaning.vocabulary(catalogue))
        prepared = cleaning.encode(valid, catalogue, vocabulary).drop(
            "is_holdout", "label"
        )
        return run.write_table("prepared", prepared, partition_by=["split"])


def mask_last_attempt(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a validation log that mirrors the holdout by masking each student's last answer.

    Writes the masked ``log`` and a separate ``hidden_answers`` table.
    """
    log = TRAIN_ATTEMPTS.read(spark, data_dir)
    targets = get_last_labelled_answers(
        log.select("attempt_id", "user_id", "ts", "correct")
    )
    with publish(spark, output_dir) as run:
        masked = mask_answers(log, run.write_table("hidden_answers", targets))
        run.write_table("log", masked.drop("hidden_answer"))
    return masked


def build_memory_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a supervised learning table from both logs, with features of students' prior answers.

    A single pass writes labelled rows to ``features/use=training`` and withheld rows to
    ``features/use=to_score``. Other rows with a missing answer go to ``features/use=none``.
    """
    history = memory.with_student_memory(
        memory.combined_history(*read_logs(spark, data_dir))
    )
    use = F.when(answers.is_labelled(), "training").when(
        answers.is_withheld(), "to_score"
    )
    features = history.withColumn("use", use.otherwise("none")).drop(
        "item_id", "test_id", "correct", "ts", "is_holdout"
    )
    with publish(spark, output_dir) as run:
        return run.write_table("features", features, partition_by=["use"]).drop("use")


def item_memory_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all students' prior performance on each attempt's question, paper and tag."""
    return memory.content_memory(TRAIN_ATTEMPTS.read(spark, data_dir))


def build_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_length: int = 100,
) -> DataFrame:
    """Collect each student's latest attempts into ordered arrays. Writes ``sequences`` by split."""
    sequences = memory.sequences(*read_logs(spark, data_dir), max_length)
    with publish(spark, output_dir) as run:
        return run.write_table("sequences", sequences, partition_by=["split"])
