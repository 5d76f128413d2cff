"""Helpers for writing small test input files and simulating job crashes."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tarnworks.lake.feeds import build_lake_sources
from tarnworks.sources.namespace import Namespace
from tarnworks.sources.tables import table_schema


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def write_text(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file with the table's schema. Missing columns are set to null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(table_schema(table))), path
    )


def make_empty_lake(root: Path) -> None:
    for source in build_lake_sources(str(root)).values():
        Path(source.root).mkdir(parents=True, exist_ok=True)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_crashing_namespace(table: str) -> type[Namespace]:
    """Return a Namespace subclass that crashes between writing and publishing the table."""

    class CrashingNamespace(Namespace):
        def publish(self, version):
            if version.table == table:
                raise SimulatedCrash
            super().publish(version)

    return CrashingNamespace
