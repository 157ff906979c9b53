"""Storage for intermediate tables and job output.

Both are written to storage shared by all executors, so they survive executor loss.
"""

import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, partial
from threading import Event

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lakeshift.errors import InvalidSettingsError
from lakeshift.filesystem import ScratchDirectory, make_unique_path


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="lakeshift-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, where it defaults to a temporary directory that
    lasts for the lifetime of the Python process.
    """
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise InvalidSettingsError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{_get_local_temp_dir().name}"


@cache
def _get_scratch_folder(spark: SparkSession, parent: str) -> ScratchDirectory:
    return ScratchDirectory(spark, parent, "lakeshift-scratch")


def _write_and_read(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing it to an intermediate table and reading it back.

    This truncates the lineage and gives downstream joins an actual size instead of an estimate.
    """
    spark = rows.sparkSession
    return _write_and_read(
        rows,
        make_unique_path(
            _get_scratch_folder(spark, get_checkpoint_dir(spark)).path, "table"
        ),
    )


def discard_intermediates(spark: SparkSession) -> None:
    """Delete this session's intermediate tables, invalidating any DataFrames built on them."""
    _get_scratch_folder(spark, get_checkpoint_dir(spark)).remove()


@contextmanager
def own_session(
    spark: SparkSession, overrides: Mapping[str, str] | None = None
) -> Iterator[SparkSession]:
    """Yield a cloned session whose config changes are isolated from other sessions.

    Its intermediate tables are deleted when the context exits.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in (overrides or {}).items():
        session.conf.set(key, value)
    try:
        yield session
    finally:
        discard_intermediates(session)


def run_concurrently[T](
    spark: SparkSession, actions: Sequence[Callable[[], T]], threads: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently so that small ones share the cluster.

    If an action raises, those that have not started yet are skipped.
    """
    stop_event = Event()

    def run_action(action: Callable[[], T]) -> T | None:
        try:
            return None if stop_event.is_set() else action()
        except BaseException:
            stop_event.set()
            raise

    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_action), action)
            for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            stop_event.set()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


class Output:
    """The output location of one job. Existing output is never overwritten.

    ``folder`` defaults to a new directory named after ``job`` under the checkpoint directory.
    """

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.spark = spark
        self.folder = (
            folder.rstrip("/")
            if folder
            else make_unique_path(get_checkpoint_dir(spark), job)
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back."""
        return _write_and_read(rows, self.path(name), partition_by)

    def tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several Parquet tables concurrently and read them back, keyed by name."""
        writes = [partial(self.table, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))
