"""Build, test and persist a list of tables, with support for resuming interrupted runs.

Each table follows the write-audit-publish pattern. Its test metrics are observed during the write,
so the tests need no second pass over the data.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from tarnworks.functions.paths import get_partition_keys
from tarnworks.operators.expectations import (
    Expectation,
    build_test_metrics,
    evaluate_tests,
)
from tarnworks.sources.csv_files import rejects_table_name
from tarnworks.sources.dated_folders import FOLDER_KEYS
from tarnworks.sources.files import Source, read_rejected_lines, read_source
from tarnworks.sources.namespace import TableVersion, Namespace, rebalance_for_write
from tarnworks.sources.tables import SCHEMAS, table_path

log = logging.getLogger(__name__)

MAX_CONCURRENT_COMPONENTS = 20

_STEP = "run_id string, component string, attempt int"
ATTEMPT_SCHEMA = "run_id string, attempt int, started_at timestamp"
FINISHED_SCHEMA = f"{_STEP}, row_count bigint, finished_at timestamp"
TEST_RESULT_SCHEMA = (
    f"{_STEP}, test string, column_name string, row_count bigint, failed_rows bigint, "
    "passed boolean"
)


class DataTestFailure(Exception):
    """Raised when a table fails a data test in strict mode."""


@dataclass(frozen=True)
class Component:
    """One table in a flow. `build` computes it from the tables named in `inputs`.

    Rows are rebalanced by the partition columns in `slice_by` before the write, unless
    `come_sliced` marks them as already partitioned.
    """

    name: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ()
    tests: tuple[Expectation, ...] = ()
    slice_by: tuple[str, ...] = ()
    come_sliced: bool = False


@dataclass(frozen=True)
class IncrementalComponent:
    """An incrementally updated table. `extend` returns the test metrics for the whole table."""

    name: str
    extend: Callable[[], Mapping[str, int]]
    tests: tuple[Expectation, ...] = ()
    inputs = ()


class FlowRun:
    """One attempt at a run. Components finished by earlier attempts with its run id are reused.

    By default, a failed test is recorded and the run continues. In strict mode it raises
    `DataTestFailure`, and readers keep seeing the previous table version.
    """

    def __init__(
        self, target: Namespace, run_id: str | None = None, strict: bool = False
    ) -> None:
        self.target = target
        self.run_id = run_id or new_run_id()
        self.strict = strict
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", self.run_id):
            raise ValueError(
                f"{run_id!r} is no valid run id: use letters, digits, '_', '.', '-'"
            )
        self._finished = target.journal("finished_components", FINISHED_SCHEMA)
        self._test_results = target.journal("test_results", TEST_RESULT_SCHEMA)
        attempts = target.journal("attempts", ATTEMPT_SCHEMA)
        self.attempt = len(attempts.keys(f"{self.run_id}/*")) + 1
        record = {
            "run_id": self.run_id,
            "attempt": self.attempt,
            "started_at": _utc_now_iso(),
        }
        attempts.add(f"{self.run_id}/{self.attempt}", [record])

    def build_all(
        self,
        components: Sequence[Component | IncrementalComponent],
        upstream: Namespace | None = None,
    ) -> None:
        """Build each unfinished component as soon as its dependencies complete.

        Inputs that are not components are read from `upstream`, which defaults to the target. If a
        component fails, those that do not depend on it still finish before the error is raised.
        """
        upstream = upstream or self.target
        component_names = _topological_sort(components)
        finished = {key.split("/")[1].split(".")[0] for key in self._finished_keys()}
        futures: dict[str, Future] = {}

        def build_when_ready(
            component: Component | IncrementalComponent, deps: list[Future]
        ) -> None:
            if isinstance(component, IncrementalComponent):
                return self._conclude(component, component.extend())
            for future in deps:
                future.result()
            namespaces = {
                name: self.target if name in component_names else upstream
                for name in component.inputs
            }
            self.build(
                component, *(namespaces[name].table(name) for name in component.inputs)
            )

        with ThreadPoolExecutor(MAX_CONCURRENT_COMPONENTS) as pool:
            for component in components:
                if component.name not in finished:
                    deps = [
                        futures[name] for name in component.inputs if name in futures
                    ]
                    task = inheritable_thread_target(self.target.spark)(
                        build_when_ready
                    )
                    futures[component.name] = pool.submit(task, component, deps)
        for future in futures.values():
            future.result()

    def build(self, component: Component, *inputs: DataFrame) -> None:
        """Write, test and publish a component from the given inputs, then mark it as finished."""
        observation = Observation()
        # Observe metrics in the write stage, where Spark counts a retried task only once.
        rebalance_cols = () if component.come_sliced else component.slice_by
        df = rebalance_for_write(component.build(*inputs), rebalance_cols)
        df = df.observe(observation, *build_test_metrics(component.tests))
        version = self.target.stage(component.name, df, component.slice_by)
        self._conclude(component, observation.get, version)

    def _conclude(
        self,
        component: Component | IncrementalComponent,
        metrics: Mapping[str, int],
        version: TableVersion | None = None,
    ) -> None:
        key = f"{self.run_id}/{component.name}.{self.attempt}"
        step = {
            "run_id": self.run_id,
            "component": component.name,
            "attempt": self.attempt,
        }
        if results := evaluate_tests(component.tests, metrics):
            self._test_results.add(key, [step | result for result in results])
            self._report_failures(component.name, results)
        if version:
            self.target.publish(version)
        row_count = metrics["row_count"]
        self._finished.add(
            key, [step | {"row_count": row_count, "finished_at": _utc_now_iso()}]
        )
        log.info("%s: %d rows", self.target.qualified(component.name), row_count)

    def components(self) -> DataFrame:
        """Return the recorded component, attempt and row_count of each finished component."""
        records = self._finished.read(self._finished_keys())
        return records.select("component", "attempt", "row_count")

    def test_results(self) -> DataFrame:
        """Return the recorded test results of the run's finished components, one row per test."""
        tested_keys = set(self._test_results.keys(f"{self.run_id}/*"))
        results = self._test_results.read(
            sorted(tested_keys.intersection(self._finished_keys()))
        )
        return results.drop("run_id", "attempt")

    def _finished_keys(self) -> list[str]:
        return self._finished.keys(f"{self.run_id}/*")

    def _report_failures(self, component_name: str, results: list[dict]) -> None:
        failed = [
            "{test}({column_name})".format(**row)
            for row in results
            if not row["passed"]
        ]
        if failed and self.strict:
            raise DataTestFailure(f"{component_name} failed {', '.join(failed)}")
        if failed:
            log.warning("%s failed %s", component_name, ", ".join(failed))


def new_run_id() -> str:
    """Generate a run id that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def run_flow(
    components: Sequence[Component | IncrementalComponent],
    target: Namespace,
    upstream: Namespace | None = None,
    run_id: str | None = None,
    strict: bool = False,
) -> FlowRun:
    """Build the components into `target`. A known run id resumes; a new one replaces all tables."""
    run = FlowRun(target, run_id, strict)
    run.build_all(components, upstream)
    return run


def load_sources(
    sources: Iterable[Source],
    target: Namespace,
    run_id: str | None = None,
    strict: bool = False,
) -> FlowRun:
    """Run a flow that loads each source into its own table and tests it."""
    components = [
        c for source in sources for c in make_load_components(target.spark, source)
    ]
    return run_flow(components, target, run_id=run_id, strict=strict)


def make_load_components(spark: SparkSession, source: Source) -> list[Component]:
    """Create components for the source's table and, if it is read by line, its malformed lines.

    The source's table is partitioned by the same keys as its dated folders.
    """
    partition_cols = tuple(
        key for key in FOLDER_KEYS if key in get_partition_keys(source.pattern)
    )
    read = partial(read_source, spark, source)
    is_read_by_line = source.is_read_by_line
    table = Component(
        source.table,
        read,
        (),
        source.tests,
        partition_cols,
        come_sliced=not is_read_by_line,
    )
    rejects = Component(
        rejects_table_name(source.table), partial(read_rejected_lines, spark, source)
    )
    return [table, rejects] if is_read_by_line else [table]


def build_standalone(
    component: Component, *inputs: DataFrame, target: Namespace | None = None
) -> DataFrame:
    """Build, test and store one component outside its flow, and return the stored table."""
    target = target or Namespace.scratch(inputs[0].sparkSession, component.name)
    FlowRun(target).build(component, *inputs)
    return target.table(component.name)


def read_finished_row_counts(namespace: Namespace, run_id: str) -> dict[str, int]:
    """Return each table's row count at the time the given run finished building it."""
    journal = namespace.journal("finished_components", FINISHED_SCHEMA)
    records = map(journal.first_record, journal.keys(f"{run_id}/*"))
    return {record["component"]: record["row_count"] for record in records}


def read_test_results(namespace: Namespace) -> DataFrame:
    """Return the test results of all runs and attempts in a namespace, including aborted ones."""
    journal = namespace.journal("test_results", TEST_RESULT_SCHEMA)
    return journal.read(journal.keys("*/*"))


def as_load_namespace(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> Namespace:
    """Register Parquet tables in place as the read_* tables that a load flow would produce."""
    namespace = Namespace.scratch(spark, "extract_load")
    for name in tables:
        namespace.attach(
            TableVersion(f"read_{name}", table_path(data_dir, name), SCHEMAS[name])
        )
    return namespace


def _topological_sort(
    components: Sequence[Component | IncrementalComponent],
) -> list[str]:
    names = [component.name for component in components]
    for index, component in enumerate(components):
        if component.name in names[:index]:
            raise ValueError(f"component {component.name} is listed twice")
        if forward_refs := set(component.inputs).intersection(names[index:]):
            raise ValueError(
                f"{component.name} must be listed after {', '.join(sorted(forward_refs))}"
            )
    return names


def _utc_now_iso() -> str:
    return datetime.now(timezone.utc).isoformat()
