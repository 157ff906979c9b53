"""Exactly-once upserts into plain Parquet."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lakeshift import filesystem


class _Version(NamedTuple):
    batch_id: int
    is_whole: bool
    name: str


class UpsertTable:
    """A keyed, merge-on-read table that writes one delta directory per batch.

    ``merge`` must reduce rows to one per key, however the batches are grouped. A batch then writes
    only its own rows instead of rewriting the table. Every ``fold_every`` batches the table is
    compacted into a full snapshot, which bounds the number of directories a reader merges.

    A directory becomes visible once its commit marker exists, and only one is read per batch, so an
    interrupted or replayed batch neither loses nor duplicates rows. Directories written by this
    instance are deleted once a completed batch supersedes them; those from earlier runs are kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        fold_every: int = 32,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._merge, self._fold_every = merge, fold_every
        self._written: dict[str, filesystem.ScratchDirectory] = {}

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch's changes, replacing any earlier write with the same ``batch_id``."""
        previous_versions = self._current_versions(before=batch_id)
        should_compact = len(previous_versions) >= self._fold_every
        df = (
            self._stored(previous_versions).unionByName(changes_df)
            if should_compact
            else changes_df
        )
        label = f"{batch_id:012d}-{'whole' if should_compact else 'changes'}"
        for superseded in self._written.keys() - {
            version.name for version in previous_versions
        }:
            if int(superseded.partition("-")[0]) < batch_id:
                self._written.pop(superseded).remove()
        version_dir = filesystem.ScratchDirectory(self._spark, self._folder, label)
        name = version_dir.path.rpartition("/")[2]
        self._written[name] = version_dir
        self._merge(df).write.parquet(version_dir.path)
        filesystem.write_text_atomic(self._spark, f"{self._folder}/_commits/{name}", "")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state prior to batch ``before``."""
        versions = self._current_versions(before)
        return (
            self._merge(self._stored(versions))
            if len(versions) > 1
            else self._stored(versions)
        )

    def changes(self, before: int) -> DataFrame:
        """Read the table's rows prior to batch ``before``, unmerged to allow predicate pushdown."""
        return self._stored(self._current_versions(before))

    def _stored(self, versions: list[_Version]) -> DataFrame:
        paths = (f"{self._folder}/{version.name}" for version in versions)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _current_versions(self, before: int | None = None) -> list[_Version]:
        """Return the latest full snapshot, if any, and the deltas committed after it."""
        versions_by_batch = {}
        for name in filesystem.list_dir(self._spark, f"{self._folder}/_commits"):
            if not name.startswith("_"):
                batch_id, kind, _ = name.split("-")
                versions_by_batch[batch_id] = _Version(
                    int(batch_id), kind == "whole", name
                )
        current = []
        for version in sorted(versions_by_batch.values()):
            if before is None or version.batch_id < before:
                current = [version] if version.is_whole else [*current, version]
        return current
