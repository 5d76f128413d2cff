"""Run data quality tests on the social feed stream and write cumulative results to a table."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarnworks.lake.feeds import SOCIAL_TESTS, is_tested_social_feed
from tarnworks.sources.incremental import append_and_compact
from tarnworks.sources.namespace import Namespace
from tarnworks.streaming.sinks import for_each_batch

RESULTS_TABLE = "feed_test_results"
REPORT_TABLE = "feed_test_report"

_LATEST_BATCH_SQL = """
SELECT DISTINCT * FROM {table} WHERE batch_number = (SELECT max(batch_number) FROM {table})"""


def start_feed_tests(
    posts: DataFrame, target: Namespace, interval: str | None = None
) -> StreamingQuery:
    """Write one result row per tested feed and column after each micro-batch.

    Test failures do not stop the stream. The report is a view of the latest batch's results.
    """
    test_metrics = [
        F.struct(
            F.lit(test.column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(test.violation()).alias("failed_rows"),
            (F.count_if(test.violation()) == 0).alias("passed"),
            F.min(F.when(test.violation(), F.col("landed_at"))).alias(
                "first_failed_at"
            ),
            F.max(F.when(test.violation(), F.col("landed_at"))).alias("last_failed_at"),
        )
        for test in SOCIAL_TESTS
    ]
    tested_df = posts.filter(is_tested_social_feed())
    totals_df = tested_df.groupBy("feed").agg(F.array(*test_metrics).alias("findings"))

    def explode_results(df: DataFrame, batch_id: int) -> DataFrame:
        batch_number = F.lit(batch_id).cast("bigint").alias("batch_number")
        return df.select("feed", F.inline("findings"), batch_number)

    def keep_latest(results_df: DataFrame) -> DataFrame:
        return target.spark.sql(_LATEST_BATCH_SQL, table=results_df)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_and_compact(
            target, RESULTS_TABLE, explode_results(batch_df, batch_id), keep_latest
        )

    target.ensure_table(RESULTS_TABLE, explode_results(totals_df, 0).schema)
    report_sql = f"SELECT * EXCEPT (batch_number) FROM ({_LATEST_BATCH_SQL})"
    target.define_view(REPORT_TABLE, RESULTS_TABLE, report_sql)
    stream_df = _with_single_state_store(totals_df)
    return for_each_batch(
        stream_df, write_batch, target, REPORT_TABLE, interval, mode="complete"
    )


def _with_single_state_store(stream_df: DataFrame) -> DataFrame:
    """Rebind the stream to a new session with one shuffle partition, without affecting other jobs.

    A stream keeps one state store per shuffle partition. One is enough here: the state is one
    row per tested feed, and tasks send only their partial aggregates to it.
    """
    spark = stream_df.sparkSession
    view = f"stream_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", "1")
    stream_df.createGlobalTempView(view)
    try:
        return isolated_session.table(f"global_temp.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)
