"""Clean and union the three sales streams, and maintain daily totals per channel."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarnworks.sales.channels import (
    CHANNELS,
    sale_columns,
    sale_totals,
    unite,
    with_sale_day,
)
from tarnworks.session import checkpoint
from tarnworks.sources.appends import AppendLog
from tarnworks.sources.incremental import (
    append_and_compact,
    compute_batch_scope,
    find_new_rows,
)
from tarnworks.sources.namespace import Namespace, rebalance_for_write
from tarnworks.streaming.sinks import cached, for_each_batch

SALES_TABLE = "streamed_sales"
BATCH_TOTALS_TABLE = "batch_sales_totals"
TOTALS_TABLE = "daily_sales_totals"

# Deduplicate first: a batch interrupted before writing its sales appends its totals again on retry.
_TOTALS_SQL = """
SELECT channel, sale_day, sum(sale_count) AS sale_count, sum(amount_cents) AS amount_cents
FROM (SELECT DISTINCT * FROM {table}) GROUP BY channel, sale_day"""


def start_sales_stream(
    raw_streams: Mapping[str, DataFrame], target: Namespace, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate, write and aggregate sales from the 'stores', 'website' and 'vendors' streams.

    There is no watermark: duplicates are dropped however late they arrive, and a late sale counts
    towards its sale day. Each batch scans the affected day partitions once to find its new sales.
    Their totals are stored by batch ID, and the daily totals are a view that sums them.
    """
    channels = (
        sale_columns(raw_streams[name]).withColumn("channel", F.lit(name))
        for name in CHANNELS
    )
    sales = with_sale_day(unite(*channels))
    target.ensure_table(SALES_TABLE, sales.schema, ["sale_day"])
    target.ensure_table(BATCH_TOTALS_TABLE, _aggregate_batch_totals(sales, 0).schema)
    target.define_view(TOTALS_TABLE, BATCH_TOTALS_TABLE, _TOTALS_SQL)
    append_log = AppendLog(target, SALES_TABLE, "stream")

    def process_batch(batch: DataFrame, number: int) -> None:
        if append_log.finish(number):
            return
        with cached(batch):
            new_rows = find_new_rows(
                batch, target.table(SALES_TABLE), compute_batch_scope(batch, "sale_day")
            )
            new_sales = checkpoint(rebalance_for_write(new_rows, ["sale_day"]))
        compact = partial(_compact_prior_totals, number)
        append_and_compact(
            target,
            BATCH_TOTALS_TABLE,
            _aggregate_batch_totals(new_sales, number),
            compact,
        )
        append_log.append(number, new_sales)

    return for_each_batch(sales, process_batch, target, SALES_TABLE, interval)


def _aggregate_batch_totals(sales: DataFrame, number: int) -> DataFrame:
    totals = sales.groupBy("channel", "sale_day").agg(*sale_totals())
    return totals.withColumn("batch_number", F.lit(number).cast("bigint"))


def _compact_prior_totals(number: int, totals: DataFrame) -> DataFrame:
    compacted = totals.sparkSession.sql(
        _TOTALS_SQL, table=totals.filter(F.col("batch_number") < number)
    )
    return compacted.withColumn("batch_number", F.lit(number - 1).cast("bigint"))
