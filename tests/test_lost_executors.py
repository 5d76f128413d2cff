"""Test that jobs using sampled ranges or generated numbers are unaffected by executor loss."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tarnworks.runs import duckdb_sql as run_sql
from tarnworks.runs.status import flow_incidents
from tarnworks.runs.triggers import run_trigger_chains
from tarnworks.session import checkpoint, get_shared_folder
from tarnworks.themes.duckdb_sql import OVERVIEW_KEY_SENTENCES
from tarnworks.themes.words import overview_key_sentences
from tests.compare import assert_matches_sql

JOBS = {
    flow_incidents: run_sql.FLOW_INCIDENTS,
    run_trigger_chains: run_sql.RUN_TRIGGER_CHAINS,
    overview_key_sentences: OVERVIEW_KEY_SENTENCES,
}


def simulate_executor_loss(spark):
    """Discard the shuffle outputs and cached blocks of the single local executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


def test_checkpoint_is_stored_in_shared_folder_and_not_recomputed(spark):
    df = checkpoint(
        spark.range(10).select(F.expr("reflect('java.util.UUID', 'randomUUID')"))
    )
    before = df.collect()
    simulate_executor_loss(spark)
    assert df.collect() == before
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    assert checkpoint_dir.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
    assert any(checkpoint_dir.glob("rdd-*/part-*"))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_result_is_unchanged_after_executor_loss(spark, odd_dir, many_partitions, job):
    result_df = job(spark, odd_dir)
    result_df.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, JOBS[job], odd_dir)
