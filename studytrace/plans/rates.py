"""Jobs for attempts, answer rates and their distributions by student, question, paper and tag."""

from pyspark.sql import DataFrame, SparkSession

from studytrace.operators import activity, cohorts, rates
from studytrace.sources.scratch import materialize
from studytrace.sources.tables import TRAIN_ATTEMPTS


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attempt count and answer rate per student."""
    return rates.entity_stats(TRAIN_ATTEMPTS.read(spark, data_dir), "user_id")


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attempt count and answer rate per question."""
    return rates.entity_stats(TRAIN_ATTEMPTS.read(spark, data_dir), "item_id")


def paper_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attempt count and answer rate per test paper."""
    return rates.entity_stats(TRAIN_ATTEMPTS.read(spark, data_dir), "test_id")


def tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attempt count and answer rate per skill tag."""
    return rates.entity_stats(TRAIN_ATTEMPTS.read(spark, data_dir), "tag")


def entity_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise attempt counts and answer rates across students, questions, papers and tags."""
    stats = rates.stacked_entity_stats(TRAIN_ATTEMPTS.read(spark, data_dir))
    return rates.describe_entities(materialize(stats))


def answer_rate_hists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute answer rate histograms and means for students, questions and papers."""
    log = TRAIN_ATTEMPTS.read(spark, data_dir)
    stats = rates.stacked_entity_stats(log, list(rates.RATE_HISTOGRAM_BINS))
    return rates.rate_histograms(materialize(stats))


def content_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up usage and answer rate per paper, per paper group and overall."""
    return rates.content_rollup(TRAIN_ATTEMPTS.read(spark, data_dir))


def item_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each question discriminates between high- and low-scoring students."""
    return rates.item_discrimination(TRAIN_ATTEMPTS.read(spark, data_dir))


def user_count_hist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram and mean of attempts per student."""
    return activity.attempt_histogram(materialize(user_stats(spark, data_dir)))


def rate_by_activity_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean student answer rate per attempt count decile."""
    return activity.rate_by_activity_quantile(materialize(user_stats(spark, data_dir)))


def decile_rate_hist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of student answer rates for each attempt count decile."""
    return activity.rate_histogram_by_decile(materialize(user_stats(spark, data_dir)))


def rate_by_attempt_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean student answer rate for each distinct attempt count."""
    return activity.rate_by_attempt_count(user_stats(spark, data_dir))


def rate_by_attempt_bin(
    spark: SparkSession, data_dir: str, bins: int = 300, cover: bool = False
) -> DataFrame:
    """Average the means from ``rate_by_attempt_count`` over narrow attempt count bins."""
    return activity.rate_by_attempt_bin(
        materialize(user_stats(spark, data_dir)), bins, cover
    )


def user_mean_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute answer rate densities for students above and below the mean attempt count."""
    users = materialize(user_stats(spark, data_dir))
    return cohorts.compute_user_densities(cohorts.split_by_mean(users))


def user_quartile_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rate densities for the bottom 25%, middle 50% and top 25% of students by activity."""
    users = materialize(user_stats(spark, data_dir))
    return cohorts.compute_user_densities(cohorts.split_by_quartiles(users))


def tag_mean_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute answer rate densities for tags above and below the mean exposure."""
    tags = materialize(tag_stats(spark, data_dir))
    return cohorts.compute_tag_densities(cohorts.split_by_mean(tags))
