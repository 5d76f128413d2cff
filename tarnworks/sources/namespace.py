"""A catalog database of versioned Parquet tables stored under one root directory."""

import json
import re
import threading
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarnworks.functions.columns import quoted
from tarnworks.session import new_scratch_path
from tarnworks.sources import storage
from tarnworks.sources.journal import Journal

PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class TableVersion:
    """One complete set of a table's files, with its DDL schema and partition columns."""

    table: str
    folder: str
    columns: str
    slice_by: tuple[str, ...] = ()

    @property
    def number(self) -> int:
        return int(self.folder.rsplit("-", 1)[1])


class Namespace:
    """The database of one flow, created if missing. Query its tables in Spark SQL as `name.table`.

    A table is replaced by writing a new directory and then pointing the catalog at it, so readers
    see the old or the new version, never a partial one. A partitioned version is registered under
    its own name, and `name.table` is a view that is switched to it in one statement. A marker file
    lets other sessions discover the table without a persistent metastore. Old versions are left
    to the retention policy. Each table supports one writer at a time.
    """

    def __init__(self, spark: SparkSession, name: str, root: str) -> None:
        self.spark = spark
        self.name = _validate_identifier(name)
        self.root = storage.qualify_path(spark, root)
        self._attaching = threading.RLock()
        self._attached: dict[str, TableVersion] = {}
        self._ensured: set[str] = set()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_literal(self.root)}"
        )
        location = spark.catalog.getDatabase(name).locationUri
        if self.root not in (location, unquote(location)):
            raise ValueError(
                f"the database {name} already exists at {location}, not at {root}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Namespace":
        """Create an empty namespace in the cluster's shared scratch directory."""
        root = new_scratch_path(spark, label)
        return cls(spark, root.rsplit("/", 1)[1], root)

    def qualified(self, table: str) -> str:
        """Return the table's qualified name for Spark SQL."""
        return f"{self.name}.{_validate_identifier(table)}"

    def journal(self, name: str, schema: str) -> Journal:
        """Return a journal stored alongside the tables."""
        return Journal(
            self.spark, storage.join_path(self.root, f"{name}.journal"), schema
        )

    def progress_folder(self, table: str) -> str:
        """Return the checkpoint location of the stream that writes to the table."""
        return storage.join_path(self.root, f"{_validate_identifier(table)}.progress")

    def has_table(self, table: str) -> bool:
        """Return whether the table or view has been published by any session."""
        return self._resolve(table) is not None

    def table(self, table: str) -> DataFrame:
        """Read the current state of the table or view, whichever session wrote it last."""
        if not (name := self._resolve(table)):
            raise LookupError(f"namespace {self.name} has no table {table}")
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def define_view(self, view: str, table: str, query: str) -> None:
        """Define a view unless it already exists. The query refers to its table as {table}."""
        if not storage.exists(self.spark, self._view_file(view)):
            storage.create_text_file(
                self.spark, self._view_file(view), json.dumps([table, query])
            )
        self._resolve(view)

    def stage(
        self, table: str, df: DataFrame, slice_by: Sequence[str] = ()
    ) -> TableVersion:
        """Write a new version of the table without making it visible to readers."""
        current = self.current_edition(table)
        version_numbers = count(current.number + 1 if current else 1)
        candidates = (self._edition_folder(table, number) for number in version_numbers)
        version_dir = next(
            path for path in candidates if not storage.exists(self.spark, path)
        )
        df.write.partitionBy(*slice_by).parquet(version_dir)
        return TableVersion(
            table, version_dir, df.schema.toNullable().toDDL(), tuple(slice_by)
        )

    def publish(self, version: TableVersion) -> None:
        """Commit a staged version as the table's current version."""
        metadata = {"columns": version.columns, "slice_by": version.slice_by}
        marker = storage.join_path(version.folder, PUBLISHED_MARKER)
        with self._attaching:
            storage.create_text_file(self.spark, marker, json.dumps(metadata))
            self.attach(version)
        self._ensured.add(version.table)

    def attach(self, version: TableVersion) -> None:
        """Register existing Parquet files in the catalog without copying them."""
        name = self.qualified(version.table)
        catalog = self.spark.catalog
        table_type = (
            catalog.getTable(name).tableType if catalog.tableExists(name) else None
        )
        if table_type == "MANAGED":
            raise ValueError(
                f"{name} exists and was not stored by a flow; it is left alone"
            )
        if version.slice_by:
            self._enter(version)
            catalog.recoverPartitions(self._catalog_name(version))
            if table_type == "EXTERNAL":
                self.spark.sql(f"DROP TABLE {name}")
            command = "ALTER" if table_type == "VIEW" else "CREATE"
            self.spark.sql(
                f"{command} VIEW {name} AS SELECT * FROM {self._catalog_name(version)}"
            )
        elif (
            table_type == "EXTERNAL"
            and self.spark.table(name).schema.toDDL() == version.columns
        ):
            location = _quote_literal(storage.qualify_path(self.spark, version.folder))
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        else:
            if table_type:
                self.spark.sql(
                    f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}"
                )
            self._enter(version)
        self._attached[version.table] = version

    def replace(self, table: str, df: DataFrame, slice_by: Sequence[str] = ()) -> None:
        """Create or replace the table with `df`, partitioned by the `slice_by` columns."""
        self.publish(self.stage(table, rebalance_for_write(df, slice_by), slice_by))

    def ensure_table(
        self, table: str, schema: StructType, slice_by: Sequence[str] = ()
    ) -> None:
        """Prepare the table for in-place writes, creating an empty one if it does not exist.

        An interrupted writer may have left partitions that are not in the catalog. They are
        recovered here, or their rows would be treated as missing and written again.
        """
        if table not in self._ensured and not self.has_table(table):
            path = self._edition_folder(table, 0)
            storage.make_folder(self.spark, path)
            self.publish(
                TableVersion(table, path, schema.toNullable().toDDL(), tuple(slice_by))
            )
        self._ensured.add(table)

    def append(self, table: str, df: DataFrame) -> None:
        """Append to an existing table. If it is partitioned, apply `rebalance_for_write` first."""
        self._insert(table, df, overwrite=False)

    def adopt_files(self, table: str, source_dir: str) -> None:
        """Move a directory's remaining Parquet files into the table. Partitioning must match."""
        version = self.current_edition(table)
        pattern = "".join(f"{column}=*/" for column in version.slice_by) + "*.parquet"
        paths = storage.find(self.spark, source_dir, pattern)
        for path in paths:
            storage.move(self.spark, f"{source_dir}/{path}", f"{version.folder}/{path}")
        if paths and version.slice_by:
            self.spark.catalog.recoverPartitions(self._resolve(table))

    def replace_slices(
        self, table: str, df: DataFrame, slice_by: Sequence[str], gather: bool = True
    ) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        If `gather` is false, the rebalance is skipped and each DataFrame partition writes one
        file per table partition it contains.
        """
        self.ensure_table(table, df.schema, slice_by)
        current = self.current_edition(table)
        if not (slice_by and current and current.slice_by == tuple(slice_by)):
            raise ValueError(
                f"{table} was not stored in slices by {', '.join(slice_by)}"
            )
        self._insert(
            table, rebalance_for_write(df, slice_by) if gather else df, overwrite=True
        )

    def superseded_folders(self, table: str) -> list[str]:
        """List the directories of the table's old versions, which a retention job may delete."""
        return self._published_folders(table)[:-1]

    def current_edition(self, table: str) -> TableVersion | None:
        """Return the latest published version. List directories only if the cache may be stale."""
        cached = self._attached.get(table)
        if cached and cached.folder.startswith(f"{self._folder(table)}/"):
            next_version_dir = self._edition_folder(table, cached.number + 1)
            is_latest = not storage.exists(self.spark, next_version_dir)
            if is_latest and storage.exists(self.spark, cached.folder):
                return cached
        dirs = self._published_folders(table)
        if not dirs:
            return None
        marker = storage.join_path(dirs[-1], PUBLISHED_MARKER)
        metadata = json.loads(storage.read_text(self.spark, marker))
        return TableVersion(
            table, dirs[-1], metadata["columns"], tuple(metadata["slice_by"])
        )

    def _resolve(self, table: str) -> str | None:
        """Sync the catalog with storage and return the name to query, or None if not found."""
        name = self.qualified(table)
        catalog = self.spark.catalog
        with self._attaching:
            if version := self.current_edition(table):
                if version != self._attached.get(table):
                    self.attach(version)
                elif version.slice_by and table not in self._ensured:
                    catalog.recoverPartitions(self._catalog_name(version))
                return self._catalog_name(version)
            if storage.exists(self.spark, self._view_file(table)):
                source, query = json.loads(
                    storage.read_text(self.spark, self._view_file(table))
                )
                catalog.refreshTable(self._resolve(source))
                if not catalog.tableExists(name):
                    view_sql = query.format(table=self.qualified(source))
                    self.spark.sql(f"CREATE VIEW {name} AS {view_sql}")
            return name if catalog.tableExists(name) else None

    def _enter(self, version: TableVersion) -> None:
        partitioning = (
            f"PARTITIONED BY ({', '.join(version.slice_by)})"
            if version.slice_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._catalog_name(version)} ({version.columns}) "
            f"USING parquet OPTIONS (partitionOverwriteMode 'dynamic') {partitioning} "
            f"LOCATION {_quote_literal(storage.qualify_path(self.spark, version.folder))}"
        )

    def _catalog_name(self, version: TableVersion) -> str:
        name = self.qualified(version.table)
        return f"{name}__{version.number}" if version.slice_by else name

    def _insert(self, table: str, df: DataFrame, overwrite: bool) -> None:
        aligned_df = df.select(*map(quoted, self.table(table).columns))
        name = self._resolve(table)
        # A micro-batch belongs to the stream's own session, which has a separate table cache.
        df.sparkSession.catalog.refreshTable(name)
        aligned_df.write.insertInto(name, overwrite)

    def _view_file(self, view: str) -> str:
        return f"{self._folder(view)}.view"

    def _folder(self, table: str) -> str:
        return storage.join_path(self.root, _validate_identifier(table))

    def _edition_folder(self, table: str, version_number: int) -> str:
        return storage.join_path(self._folder(table), f"edition-{version_number:09}")

    def _published_folders(self, table: str) -> list[str]:
        markers = storage.find(
            self.spark, self._folder(table), f"edition-*/{PUBLISHED_MARKER}"
        )
        return [
            storage.join_path(self._folder(table), path.split("/")[0])
            for path in markers
        ]


def rebalance_for_write(df: DataFrame, slice_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns before a write to avoid small files.

    Unlike a repartition, a rebalance splits a skewed partition across as many tasks as it needs.
    """
    return df.hint("rebalance", *slice_by) if slice_by else df


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is no valid name: use lower-case letters, digits and '_'"
        )
    return name


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
