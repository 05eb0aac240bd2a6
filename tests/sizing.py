"""Synthetic logs of any size, and Spark sessions that split small inputs across many tasks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrace.operators.pieces import MIN_HOT_ROWS_SETTING
from studytrace.session import MAX_TASK_ROWS_SETTING


def small_task_session(spark: SparkSession, task_rows: int) -> SparkSession:
    session = spark.newSession()
    session.conf.set(MAX_TASK_ROWS_SETTING, str(task_rows))
    session.conf.set(MIN_HOT_ROWS_SETTING, str(task_rows))
    return session


def make_uniform_log(
    spark: SparkSession, n_rows: int, n_students: int = 100
) -> DataFrame:
    """Generate random answers to 60 questions. Accuracy rises with student and question ID."""
    student, question, threshold = (
        F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n))
        for seed, n in enumerate((n_students, 60, n_students + 60))
    )
    return spark.range(n_rows, numPartitions=2).select(
        F.col("id").alias("attempt_id"),
        student.alias("user_id"),
        question.cast("string").alias("item_id"),
        (question % 10).cast("string").alias("test_id"),
        (student + question > threshold).cast("int").alias("correct"),
        F.timestamp_seconds("id").cast("timestamp_ntz").alias("ts"),
        (question % 7).cast("int").alias("tag"),
    )


def max_partition_rows(df: DataFrame) -> int:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas().task
    return partition_ids.value_counts().max()
