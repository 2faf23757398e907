"""Test that multi-step jobs do not depend on executor-local state between steps."""

import pytest

from crowdtone.catalog import JOBS
from tests.support import (
    assert_tables_equal,
    run_sql_definition,
    simulate_executor_loss,
)


@pytest.mark.parametrize(
    "job", ["author_sentiment", "thread_sentiment", "group_hashtags"]
)
def test_job_tolerates_executor_loss_after_each_checkpoint(
    spark, awkward_data, monkeypatch, job
):
    dataframe_class = type(spark.range(1))
    checkpoint = dataframe_class.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_with_executor_loss)
    assert_tables_equal(
        JOBS[job](spark, awkward_data), run_sql_definition(awkward_data, job)
    )
