"""The number of tasks that large tables are shuffled to."""

from __future__ import annotations

from retailflow.session import ROWS_PER_TASK, SHUFFLE_PARTITIONS, shuffling_to, tasks_for


def test_tasks_grow_with_the_rows_and_the_session_keeps_its_setting(spark):
    usual = int(spark.conf.get(SHUFFLE_PARTITIONS))
    assert tasks_for(spark, 0) == usual
    assert tasks_for(spark, 100 * ROWS_PER_TASK + 1) == 101
    with shuffling_to(spark, 101):
        assert spark.conf.get(SHUFFLE_PARTITIONS) == "101"
    assert int(spark.conf.get(SHUFFLE_PARTITIONS)) == usual
