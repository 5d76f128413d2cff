"""A durable, append-only log of job metadata: test results, completed steps and run events."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tarnworks.sources import storage


@dataclass(frozen=True)
class Journal:
    """A directory of JSON Lines files that is read as one table.

    Each entry is a file with a few records, stored under a key such as 'run7/sales_stores'.
    Entries are immutable and are written atomically, without a Spark job.
    """

    spark: SparkSession
    folder: str
    schema: str

    def add(self, key: str, records: Iterable[Mapping[str, object]]) -> None:
        """Write a new entry."""
        lines = "".join(json.dumps(record, default=str) + "\n" for record in records)
        storage.create_text_file(self.spark, self._path(key), lines)

    def first_record(self, key: str) -> dict | None:
        """Return an entry's first record, or None if the entry is missing, without a Spark job."""
        if not storage.exists(self.spark, self._path(key)):
            return None
        return json.loads(
            storage.read_text(self.spark, self._path(key)).partition("\n")[0]
        )

    def keys(self, pattern: str) -> list[str]:
        """List the entry keys that match a glob pattern."""
        paths = storage.find(self.spark, self.folder, f"{pattern}.json")
        return [path.removesuffix(".json") for path in paths]

    def read(self, keys: Iterable[str]) -> DataFrame:
        """Read the records of the given entries."""
        paths = [storage.build_glob(self.folder, f"{key}.json") for key in keys]
        return self.spark.read.schema(self.schema).json(paths, mode="FAILFAST")

    def read_all(self) -> DataFrame:
        """Read the records of all entries."""
        storage.make_folder(self.spark, self.folder)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.json(storage.build_glob(self.folder, ""), mode="FAILFAST")

    def _path(self, key: str) -> str:
        return storage.join_path(self.folder, f"{key}.json")
