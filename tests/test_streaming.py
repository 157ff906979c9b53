"""Tests that streaming results are unaffected by micro-batch boundaries, restarts and replays."""

from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from lakeshift.sources.catalog import Catalog
from lakeshift.specification import get_reference_sql
from lakeshift.streaming import jobs, streams
from lakeshift.streaming.upserts import UpsertTable
from tests.awkward import build_edge_case_warehouse
from tests.building import WarehouseBuilder, make_df, collect_tuples
from tests.comparing import assert_matches_sql


def delete_last_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_run_progress, "run_records"),
        (jobs.stream_partition_sync, "meta_partitions"),
        (jobs.stream_table_copy, "payload_source"),
        (jobs.stream_writes_after_freeze, "storage_files"),
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(spark, tmp_path, job, table):
    warehouse = build_edge_case_warehouse(6)
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    rows = Random(1).sample(warehouse.rows[table], len(warehouse.rows[table]))
    for batch in range(2):
        warehouse.rows[table] = rows[batch::2]
        result_df = job(
            spark, warehouse.write(data_dir, batch), output_dir=str(output_dir)
        )
        delete_last_commit(output_dir)
    assert_matches_sql(result_df, get_reference_sql(job), str(data_dir))


def test_partitions_without_a_table_or_location_are_quarantined(spark, tmp_path):
    warehouse = WarehouseBuilder()
    warehouse.table("t", env="RIGHT")
    warehouse.partition(warehouse.table("t"), "dt=1", None)
    warehouse.partition(-1, "dt=2", "/x")
    data_dir = warehouse.write(tmp_path)
    output_dir = f"{tmp_path}/o"
    assert jobs.stream_partition_sync(spark, data_dir, output_dir=output_dir).isEmpty()
    quarantine_df = streams.quarantined_partitions(
        Catalog.from_parquet(spark, data_dir), output_dir
    ).read()
    assert collect_tuples(quarantine_df, "part_name", "reason") == [
        ("dt=1", "UNKNOWN_LOCATION"),
        ("dt=2", "NO_TABLE"),
    ]


def test_upserts_apply_exactly_once_despite_replays_compaction_and_partial_writes(
    spark, tmp_path
):
    schema = "k string, n bigint"
    table = UpsertTable(
        spark,
        str(tmp_path),
        schema,
        lambda df: df.groupBy("k").agg(F.sum("n").alias("n")),
        fold_every=2,
    )
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.upsert(make_df(spark, [("all", 1), (str(batch_id), 1)], schema), batch_id)
    make_df(spark, [("all", 100)], schema).write.parquet(
        f"{tmp_path}/000000000004-changes-torn"
    )

    assert collect_tuples(table.read()) == [
        ("0", 1),
        ("1", 1),
        ("2", 1),
        ("3", 1),
        ("all", 4),
    ]
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2


def test_upsert_deletes_obsolete_versions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "n bigint", lambda df: df, fold_every=3)
    for batch_id in range(14):
        table.upsert(make_df(spark, [(batch_id,)], "n bigint"), batch_id)
        assert len(list(tmp_path.glob("0*"))) <= 4
    assert sorted(collect_tuples(table.read())) == [(i,) for i in range(14)]
    assert table.read(before=13).count() == 13
