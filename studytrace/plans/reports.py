"""Log and feature exploration reports, which write the source table for each chart."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrace.functions.regression import correlation
from studytrace.operators import activity, curves, features, profiling, rates, trends
from studytrace.operators.bootstrap import confidence_bands
from studytrace.operators.cohorts import (
    split_by_mean,
    split_by_quartiles,
    compute_tag_densities,
    compute_user_densities,
)
from studytrace.operators.logs import LOG_ORDER
from studytrace.operators.quantiles import quantiles
from studytrace.operators.ranking import preview
from studytrace.operators.summaries import column_list, value_counts
from studytrace.plans.curves import EXAMPLE_USER
from studytrace.session import run_concurrently
from studytrace.sources.outputs import Run, publish
from studytrace.sources.tables import FEATURE_ROWS, TRAIN_ATTEMPTS

# One entry per headline line: (metric column, caption, decimal places or None for counts).
_HEADLINE_METRICS = (
    ("n_rows", "Answers", None),
    ("n_users", "Students", None),
    ("n_items", "Questions", None),
    ("n_tests", "Papers", None),
    ("n_tags", "Tags", None),
    ("percent_correct", "Percent correct", 2),
    ("n_consistent", "Answers whose question id embeds the paper id", None),
    ("user_corr", "Correlation of students' attempts and answer rate", 3),
    ("tag_corr", "Correlation of tags' exposure and answer rate", 3),
)


def log_exploration_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    user_id: int = EXAMPLE_USER,
    sizes: Sequence[int] = curves.ROLLING_SIZES,
) -> DataFrame:
    """Run the full exploratory analysis of the training log and return the headline metrics.

    Writes the headline metrics as text, and one table per chart. Most tables are named after the
    equivalent standalone job.
    """
    log = TRAIN_ATTEMPTS.read(spark, data_dir)
    with publish(spark, output_dir) as run:
        base_tables = run.write_tables(
            {
                "entity_stats": partial(rates.stacked_entity_stats, log),
                "rate_by_elapsed": partial(curves.rate_by_elapsed, log),
                "log_preview": partial(preview, log, LOG_ORDER),
                "id_segments": partial(profiling.id_segments, log),
            }
        )
        stats = base_tables["entity_stats"]
        section_writers = (
            partial(_write_headline, run, log, stats),
            partial(
                _write_curves, run, log, rates.stats_of(stats, "user"), user_id, sizes
            ),
            partial(_write_trends, run, stats, base_tables["rate_by_elapsed"]),
            partial(_write_distributions, run, stats),
        )
        headline, *_ = run_concurrently(spark, section_writers)
    return headline


def feature_exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the row count and answer rate for each level of each feature dimension.

    Writes the result as ``rate_by_dimension``, along with ``time_quartile_edges``,
    ``time_class_hist`` and ``retry_counts``. Also writes the ``columns`` and a ``preview`` of the
    table as stored, which includes all source columns if it was loaded from a file.
    """
    feature_df = FEATURE_ROWS.read(spark, data_dir)
    stored_df = FEATURE_ROWS.as_stored(spark, data_dir)
    upstream_run = FEATURE_ROWS.supplier(spark, data_dir)
    row_id_col = FEATURE_ROWS.written_names["row_id"] if upstream_run else "row_id"
    timed_df = feature_df.filter(features.is_timed())
    with publish(spark, output_dir) as run:
        tables = run.write_tables(
            {
                "rate_by_dimension": partial(features.rate_by_dimension, feature_df),
                "time_quartile_edges": partial(quantiles, timed_df, "time_sec", 4),
                "time_class_hist": partial(features.time_class_histogram, feature_df),
                "retry_counts": partial(value_counts, feature_df, "retry"),
                "preview": partial(preview, stored_df, [row_id_col]),
                "columns": partial(column_list, stored_df),
            }
        )
    return tables["rate_by_dimension"]


def _write_headline(run: Run, log: DataFrame, stats: DataFrame) -> DataFrame:
    profile = run.write_table("log_profile", profiling.profile_log(log, ids_from=stats))
    headline = run.write_table("headline", _with_correlations(profile, stats))
    run.write_text("headline_text", _format_headline(headline))
    return headline


def _write_curves(
    run: Run, log: DataFrame, users: DataFrame, user_id: int, sizes: Sequence[int]
) -> None:
    """Write the student curves for all four charts, computed in a single pass over the log."""
    builders = {
        "single_user_curves": partial(curves.single_user_chart, user_id, sizes),
        "top_user_curves": partial(curves.top_user_chart, log, sizes=sizes),
        "median_count_curves": partial(curves.median_user_chart, users, "n_attempts"),
        "median_rate_curves": partial(curves.median_user_chart, users, "answer_rate"),
    }
    charts = dict(
        zip(builders, run_concurrently(run.spark, builders.values()), strict=True)
    )
    curves_df = run.write_table(
        "charted_curves", curves.compute_chart_curves(log, [*charts.values()], sizes)
    )
    run.write_tables(
        {name: partial(chart.pick_from, curves_df) for name, chart in charts.items()}
    )


def _write_trends(run: Run, stats: DataFrame, by_elapsed: DataFrame) -> None:
    users = rates.stats_of(stats, "user")
    tags = rates.stats_of(stats, "tag")
    points = run.write_table(
        "trend_points",
        trends.grouped_trend_points(users, by_elapsed)
        .unionByName(trends.as_points(users, "user", "n_attempts", "answer_rate"))
        .unionByName(trends.as_points(tags, "tag", "n_attempts", "answer_rate")),
    )
    run.write_tables(
        {
            "trend_bands": partial(confidence_bands, points, "x", "y", ["trend"]),
            "trend_lines": partial(trends.linear_fit, points, "x", "y", by=["trend"]),
        }
    )


def _write_distributions(run: Run, stats: DataFrame) -> None:
    """Write student, question, paper and tag statistics and their distributions."""
    users = rates.stats_of(stats, "user")
    tags = rates.stats_of(stats, "tag")
    run.write_tables(
        {
            "decile_rate_hist": partial(activity.rate_histogram_by_decile, users),
            "entity_describe": partial(rates.describe_entities, stats),
            "rate_by_activity_decile": partial(
                activity.rate_by_activity_quantile, users
            ),
            "user_quartile_cohorts": lambda: compute_user_densities(
                split_by_quartiles(users)
            ),
            "user_mean_cohorts": lambda: compute_user_densities(split_by_mean(users)),
            "tag_mean_cohorts": lambda: compute_tag_densities(split_by_mean(tags)),
            "answer_rate_hists": partial(rates.rate_histograms, stats),
            "user_count_hist": partial(activity.attempt_histogram, users),
            **{
                f"{entity}_stats": partial(rates.stats_of, stats, entity)
                for entity in rates.ENTITY_KEYS
            },
        }
    )


def _with_correlations(profile: DataFrame, stats: DataFrame) -> DataFrame:
    corr_expr = correlation("n_attempts", "answer_rate")
    correlations = (
        rates.stats_of(stats, entity).agg(corr_expr).scalar().alias(f"{entity}_corr")
        for entity in ("user", "tag")
    )
    return profile.select("*", *correlations)


def _format_headline(headline: DataFrame) -> DataFrame:
    lines = []
    for name, caption, decimals in _HEADLINE_METRICS:
        value = (
            F.col(name).cast("string")
            if decimals is None
            else F.format_number(name, decimals)
        )
        lines.append(
            F.concat(F.lit(f"{caption}: "), F.coalesce(value, F.lit("undefined")))
        )
    return headline.select(F.explode(F.array(*lines)))
