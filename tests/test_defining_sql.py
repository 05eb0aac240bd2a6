"""Check that each job with a reference SQL query returns the same result as that query."""

import pytest

from studytrace import catalog
from tests.comparing import assert_same_table, run_duckdb_sql

DEFINING_SQL = catalog.load_reference_queries()


@pytest.mark.job(*DEFINING_SQL, on="small awkward empty")
def test_job_matches_reference_sql(outcome):
    assert_same_table(
        outcome.table, run_duckdb_sql(DEFINING_SQL[outcome.job], outcome.data_dir)
    )


def feature_rates_sql(features_sql: str) -> str:
    """Return the feature report query with ``features_sql`` as its input table."""
    report_sql = DEFINING_SQL["feature_exploration_report"]
    return f"WITH feature_rows AS ({features_sql}) SELECT * FROM ({report_sql})"


@pytest.mark.job("derived_feature_rates", on="small empty")
def test_derived_feature_rates_match_reference_sql(outcome):
    derived_sql = (
        f"SELECT attempt_id AS row_id, * FROM ({DEFINING_SQL['build_feature_table']})"
    )
    assert_same_table(
        outcome.table, run_duckdb_sql(feature_rates_sql(derived_sql), outcome.data_dir)
    )


@pytest.mark.job("loaded_feature_rates", on="small awkward empty")
def test_loaded_feature_rates_match_reference_sql(outcome):
    def as_double(header_name: str) -> str:
        return f"try_cast(fields[list_position(header, '{header_name}')] AS DOUBLE)"

    parsing_ctes, _, _ = DEFINING_SQL["load_feature_table"].rpartition("\nSELECT")
    loaded_sql = f"""
        {parsing_ctes}
        SELECT 0 AS row_id, {as_double("answerCode")} AS correct, {as_double("user_lvl")} AS user_lvl,
            {as_double("test_lvl_cat")}::INT AS test_lvl_cat, {as_double("wday")}::INT AS wday,
            {as_double("month")}::INT AS month_no, {as_double("retry")}::INT AS retry
        FROM accepted
    """
    assert_same_table(
        outcome.table, run_duckdb_sql(feature_rates_sql(loaded_sql), outcome.data_dir)
    )
