"""Append numbered batches to a partitioned table exactly once.

A batch is written to a staging folder, recorded in a journal, and then moved into the table.
The journal entry is the commit point: a writer interrupted before it rewrites the batch, and
one interrupted after it moves the remaining staged files.
"""

import uuid
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation

from tarnworks.operators.expectations import Expectation, build_test_metrics
from tarnworks.sources import storage
from tarnworks.sources.namespace import Namespace


class AppendLog:
    """Commit log of the batches one writer has appended to an existing table, numbered from 0."""

    def __init__(self, target: Namespace, table: str, writer: str) -> None:
        self.target, self.table = target, table
        self._journal = target.journal(f"{table}.{writer}", "path string")

    def __len__(self) -> int:
        return len(self._journal.keys("*"))

    def note(self, batch_id: int) -> dict | None:
        """Return a batch's commit record: details, partitions (`slices`) and running metric `totals`."""
        return self._journal.first_record(f"{batch_id:012}")

    def source_paths(self) -> DataFrame:
        """Return the source file paths of all committed batches."""
        return self._journal.read_all().dropna()

    def paths_of(self, batch_id: int) -> list[str]:
        """Return the `source_paths` recorded for one batch."""
        return [
            row.path
            for row in self._journal.read([f"{batch_id:012}"]).dropna().collect()
        ]

    def append(
        self,
        batch_id: int,
        df: DataFrame,
        tests: Sequence[Expectation] = (),
        details: Mapping[str, object] | None = None,
        source_paths: Sequence[str] = (),
    ) -> None:
        """Append the DataFrame to the table as batch `batch_id`."""
        staging_folder = f"{self.table}.incoming/{uuid.uuid4().hex}"
        path = storage.join_path(self.target.root, staging_folder)
        observation = Observation()
        partition_cols = self.target.current_edition(self.table).slice_by
        df.observe(observation, *build_test_metrics(tests)).write.partitionBy(
            *partition_cols
        ).parquet(path)
        totals = Counter(observation.get)
        totals.update((self.note(batch_id - 1) or {}).get("totals"))
        partitions = [
            name.partition("=")[2]
            for name in storage.find(df.sparkSession, path, "*=*")
        ]
        commit = {
            **(details or {}),
            "folder": staging_folder,
            "slices": partitions,
            "totals": totals,
        }
        self._journal.add(
            f"{batch_id:012}",
            [commit, *({"path": source_path} for source_path in source_paths)],
        )
        self.finish(batch_id)

    def finish(self, batch_id: int) -> bool:
        """Move a committed batch's staged files into the table. Return whether it was committed."""
        if commit := self.note(batch_id):
            self.target.adopt_files(
                self.table, storage.join_path(self.target.root, commit["folder"])
            )
        return commit is not None
