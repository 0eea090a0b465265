"""Tests that results are unchanged when executors lose their cached blocks and shuffle outputs mid-job."""

import threading
from contextlib import contextmanager

import pytest

from fieldbench.plans import gas, health, offers, players, scores
from tests.support import assert_rows_equal, collect_tuples


@contextmanager
def losing_executor_state(spark, times=3, every_seconds=0.4):
    """Simulate executor loss by periodically dropping all cached blocks and shuffle outputs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_executor_state():
        for _ in range(times):
            if stop_event.wait(every_seconds):
                return
            for rdd_id in spark._jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=drop_executor_state)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "job",
    [
        players.player_global_rank,
        players.player_select_forest,
        scores.score_roc_curve,
        health.survey_stratified_split,
        gas.gas_logistic_scores,
        offers.offer_one_hot_features,
    ],
    ids=lambda job: job.__name__,
)
def test_job_result_is_unchanged_after_executor_loss(
    spark, damaged_data, like_a_cluster, job
):
    expected = collect_tuples(job(spark, damaged_data))
    with losing_executor_state(spark):
        assert_rows_equal(job(spark, damaged_data), expected)
