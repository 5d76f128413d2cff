"""The hourly job: load new files from the lake, then update the sales tables incrementally.

The transform reads only unprocessed raw rows and appends the new sales to their partitions.
Files in other partitions are neither read nor modified. Data quality tests still cover whole
tables, because their metrics are stored per day and summed.
"""

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.lake.feeds import LOOKUPS_SOURCE, SINGLE_FEED
from tarnworks.lake.hourly import get_append_log, load_new_files, read_batch_partitions
from tarnworks.operators.constants import constant_table
from tarnworks.operators.expectations import build_test_metrics
from tarnworks.plans.chain import requested_run_id, run_chain
from tarnworks.plans.flow import (
    Component,
    IncrementalComponent,
    read_finished_row_counts,
    make_load_components,
    run_flow,
)
from tarnworks.runs.events import LOAD_FLOW, SALES_FLOW
from tarnworks.sales import flow
from tarnworks.sales.channels import CHANNELS, sale_columns, unite, with_sale_day
from tarnworks.sources.files import Source
from tarnworks.sources.incremental import append_new_rows, compute_batch_scope
from tarnworks.sources.journal import Journal
from tarnworks.sources.namespace import Namespace

REPORT_SCHEMA = (
    "run_number int, source string, feed string, row_count bigint, changed_days bigint"
)

_CHANNEL_COMPONENTS = (flow.SALES_STORES, flow.SALES_WEBSITE, flow.SALES_VENDORS)


@dataclass(frozen=True)
class Slicing:
    """The time column and granularity (day, week, month or longer) used to partition sales."""

    time_column: str = "timestamp"
    granularity: str = "day"


def run_hourly_chain(
    sources: Mapping[tuple[str, str], Source],
    loaded: Namespace,
    target: Namespace,
    run_number: int,
    slicing: Slicing = Slicing(),
    expected_sales: int = flow.DEFAULT_EXPECTED_SALES,
    strict: bool = False,
) -> DataFrame:
    """Run the job once over `feeds.build_lake_sources`, using only state persisted by earlier runs.

    Feeds are appended and lookup tables are overwritten. The transform runs only if the load
    succeeds, and reusing a run number resumes an interrupted run. Returns each table's row count
    after the run and, for the cleaned and unioned sales, the number of days that gained rows.
    """

    def load(run_id: str) -> None:
        steps: list[Component | IncrementalComponent] = []
        for (source_name, _), source in sources.items():
            if source_name == LOOKUPS_SOURCE:
                steps += make_load_components(loaded.spark, source)
            else:
                append_fn = partial(load_new_files, source, loaded, run_number)
                steps.append(
                    IncrementalComponent(source.table, append_fn, source.tests)
                )
        run_flow(steps, loaded, run_id=run_id, strict=strict)

    def transform(run_id: str) -> None:
        def make_step(
            table: Component, inputs: tuple[str, ...], prepare_fn: Callable
        ) -> IncrementalComponent:
            append_fn = partial(
                _append_new_sales,
                table,
                inputs,
                prepare_fn,
                loaded,
                target,
                slicing,
                run_id,
            )
            return IncrementalComponent(table.name, append_fn, table.tests)

        steps = [
            make_step(table, table.inputs, sale_columns)
            for table in _CHANNEL_COMPONENTS
        ]
        raw_tables = tuple(table.inputs[0] for table in _CHANNEL_COMPONENTS)
        steps.append(
            make_step(
                flow.make_all_channels_component(expected_sales),
                raw_tables,
                _union_raw_sales,
            )
        )
        run_flow(steps, target, run_id=run_id, strict=strict)

    run_id = f"hourly-{run_number:09}"
    run_chain({LOAD_FLOW: load, SALES_FLOW: transform}, LOAD_FLOW, loaded, run_id)

    raw_row_counts = read_finished_row_counts(loaded, run_id)
    report_rows = [
        (
            run_number,
            source_name,
            "raw" if feed == SINGLE_FEED else feed,
            raw_row_counts[source.table],
            None,
        )
        for (source_name, feed), source in sources.items()
    ]
    labels = {table.name: (table.name, "clean") for table in _CHANNEL_COMPONENTS}
    for table, label in (
        labels | {flow.ALL_CHANNELS_TABLE: ("sales", "united")}
    ).items():
        state = _get_state_after_run(
            _get_state_journal(target, table), requested_run_id(run_id, SALES_FLOW)
        )
        report_rows.append(
            (
                run_number,
                *label,
                _sum_state_metrics(state)["row_count"],
                state["changed_days"],
            )
        )
    return constant_table(target.spark, report_rows, REPORT_SCHEMA)


def _union_raw_sales(*raw: DataFrame) -> DataFrame:
    """Union the raw sales, adding a channel column so identical sales stay distinct across channels."""
    channel_pairs = zip(CHANNELS, raw, strict=True)
    return unite(
        *(
            sale_columns(df).withColumn("channel", F.lit(name))
            for name, df in channel_pairs
        )
    )


def _append_new_sales(
    table: Component,
    inputs: tuple[str, ...],
    prepare_fn: Callable[..., DataFrame],
    loaded: Namespace,
    target: Namespace,
    slicing: Slicing,
    run_id: str,
) -> Mapping[str, int]:
    """Append sales from unprocessed batches, recompute their partitions' metrics and save the state."""
    journal = _get_state_journal(target, table.name)
    if state := _get_state_after_run(journal, run_id):
        return _sum_state_metrics(state)
    keys = journal.keys("*")
    initial_state = {
        "slicing": asdict(slicing),
        "batches": dict.fromkeys(inputs, 0),
        "days": {},
    }
    prev_state = journal.first_record(keys[-1]) if keys else initial_state
    if prev_state["slicing"] != asdict(slicing):
        raise ValueError(
            f"{table.name} is sliced by {prev_state['slicing']}; use a new namespace"
        )

    batch_counts = {name: len(get_append_log(loaded, name)) for name in inputs}
    daily_metrics = {}
    if batch_counts != prev_state["batches"]:
        pending_batches = {
            name: range(prev_state["batches"][name], batch_counts[name])
            for name in inputs
        }
        incoming_df = prepare_fn(
            *(
                read_batch_partitions(loaded, name, pending_batches[name])
                for name in inputs
            )
        )
        sales_df = with_sale_day(incoming_df, slicing.time_column, slicing.granularity)
        batch_scope = compute_batch_scope(sales_df, "sale_day")
        append_new_rows(target, table.name, sales_df, "sale_day", batch_scope)
        day_col = F.coalesce(
            F.col(slicing.time_column).cast("date").cast("string"), F.lit("undated")
        )
        affected_by_day = (
            target.table(table.name).filter(batch_scope.slices).groupBy(day_col)
        )
        metric_rows = affected_by_day.agg(
            F.struct(*build_test_metrics(table.tests))
        ).collect()
        daily_metrics = {day: metrics.asDict() for day, metrics in metric_rows}
    state = prev_state | {
        "batches": batch_counts,
        "days": prev_state["days"] | daily_metrics,
        "changed_days": sum(
            metrics != prev_state["days"].get(day)
            for day, metrics in daily_metrics.items()
        ),
    }
    journal.add(f"{len(keys):09}-{run_id}", [state])
    return _sum_state_metrics(state)


def _get_state_journal(target: Namespace, table: str) -> Journal:
    return target.journal(f"{table}.states", "changed_days bigint")


def _get_state_after_run(journal: Journal, run_id: str) -> dict | None:
    return next(map(journal.first_record, journal.keys(f"*-{run_id}")), None)


def _sum_state_metrics(state: dict) -> Counter:
    totals = Counter()
    for metrics in state["days"].values():
        totals.update(metrics)
    return totals
