"""Check that the rows sorted per task during an upsert stay bounded as the log grows."""

import pytest
from pyspark.sql import functions as F

from studytrace.operators import updates
from tests.comparing import explain_plan, rows
from tests.sizing import max_partition_rows, small_task_session, make_uniform_log


def merged(spark, n_logged: int, n_per_operation: int):
    """Return a log after merging ``n_per_operation`` updates and the same number of inserts."""
    session = small_task_session(spark, 1000)
    attempt_id = F.col("attempt_id")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    feed_df = make_uniform_log(session, n_logged + n_per_operation).filter(
        attempt_id >= n_logged - n_per_operation
    )
    log_df = make_uniform_log(session, n_logged)
    return updates.merge_deliveries(
        log_df, feed_df.withColumn("delivery_id", attempt_id)
    )


@pytest.mark.parametrize("n_logged", [5000, 20_000])
def test_large_feed_merges_with_bounded_partition_size(spark, n_logged):
    merged_df = merged(spark, n_logged, 800)
    assert max_partition_rows(merged_df) < 1200
    expected = [("inserted", 800), ("kept", n_logged - 800), ("updated", 800)]
    assert rows(merged_df.groupBy("origin").count()) == expected


def test_small_feed_uses_broadcast_anti_join(spark):
    assert "BroadcastHashJoin LeftAnti" in explain_plan(merged(spark, 20_000, 10))
