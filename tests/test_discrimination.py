"""Test item discrimination on a log that needs more partitions than the session default."""

import re

from studytrace.operators import rates
from tests.comparing import assert_same_table, explain_plan
from tests.sizing import small_task_session, make_uniform_log


def test_user_totals_partition_count_scales_with_row_count(spark):
    result_df = rates.item_discrimination(
        make_uniform_log(small_task_session(spark, 1000), 12_000)
    )
    assert re.search(
        r"hashpartitioning\(user_id#.*, 12\), REPARTITION_BY_NUM",
        explain_plan(result_df),
    )
    assert_same_table(
        result_df, rates.item_discrimination(make_uniform_log(spark, 12_000)).toArrow()
    )
