"""Tests for metastore reads, dumps, snapshots, file listings and partitioned text output."""

import json
from collections import Counter
from random import Random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, size, spark_partition_id

from lakeshift.sources import jobs, snapshots
from lakeshift.sources.scripts import write_scripts
from lakeshift.sources.text_groups import write_short_texts, write_text_groups
from tests.building import (
    NOON,
    WarehouseBuilder,
    with_large_size_estimate,
    make_df,
    read_script,
    read_text_output,
    collect_tuples,
)


def test_partition_locations_are_filtered_by_database(spark, tmp_path):
    warehouse = WarehouseBuilder()
    for database in ("a", "b"):
        warehouse.table("t", db=database, partitions=["dt=1"])
    result_df = jobs.metastore_partition_locations(
        spark, warehouse.write(tmp_path), databases=["b"]
    )
    assert collect_tuples(result_df, "db_name", "part_name") == [("b", "dt=1")]


def test_large_catalog_ddl_is_parsed_in_small_partitions(compiling_spark, tmp_path):
    warehouse = WarehouseBuilder()
    for i in range(100):
        warehouse.table(f"t{i}", kind="MANAGED" if i % 2 else "EXTERNAL")
    small_catalog = warehouse.catalog(compiling_spark, tmp_path)
    large_catalog = small_catalog.replacing(
        meta_tbls=with_large_size_estimate(small_catalog.raw("meta_tbls"))
    )

    parsed_df = large_catalog.tables().withColumn("task", spark_partition_id())
    rows_per_task = Counter(
        task for task, _ in collect_tuples(parsed_df, "task", "kind")
    )
    assert rows_per_task.total() == 100 and max(rows_per_task.values()) < 20
    assert collect_tuples(large_catalog.tables()) == collect_tuples(
        small_catalog.tables()
    )


def test_names_only_does_not_read_storage_descriptors(spark, tmp_path):
    warehouse = WarehouseBuilder()
    warehouse.table("t", env="RIGHT", partitions=["dt=1"])
    table_args = {"env": "RIGHT", "database": "db", "table": "t"}
    result_df = jobs.single_table_partitions(
        spark, warehouse.write(tmp_path), **table_args, names_only=True
    )
    assert collect_tuples(result_df) == [("dt=1", "NOT_SET")]
    assert not any("meta_sds" in path for path in result_df.inputFiles())


def test_snapshot_limits_partitions_per_document(spark, tmp_path):
    warehouse = WarehouseBuilder()
    partition_names = [f'dt="{n}\\ä' for n in range(100)] + ["dt=twice"] * 2
    warehouse.table("t", location="/t", partitions=partition_names)
    snapshot_dir = tmp_path / "snapshot"
    snapshots.write_snapshot(
        warehouse.catalog(spark, tmp_path),
        str(snapshot_dir),
        partitions_per_document=16,
    )

    snapshot_df = snapshots.read_snapshot(spark, str(snapshot_dir))
    assert snapshot_df.select(F.max(size("partitions"))).first()[0] <= 16
    actual = collect_tuples(
        snapshots.explode_partitions(snapshot_df), "part_name", "location"
    )
    assert actual == sorted(
        ((name, f"/t/{name}") for name in partition_names), key=repr
    )


def test_malformed_snapshots_are_quarantined_with_raw_text(spark, tmp_path):
    env_entry = {"exists": "perhaps", "partitions": {"dt=1": "/t/dt=1"}}
    valid_json = json.dumps(
        {"databases": {"db": {"tables": {"t": {"environments": {"LEFT": env_entry}}}}}}
    )
    warehouse = WarehouseBuilder()
    # The second document is deliberately truncated.
    for snapshot_id, text in enumerate([valid_json, valid_json[:-3]]):
        warehouse.add(
            "saved_snapshots", snapshot_id=snapshot_id, saved_at=NOON, doc_text=text
        )
    jobs.snapshot_load(spark, warehouse.write(tmp_path), output_dir=f"{tmp_path}/out")
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), "doc_text"
    ) == [(valid_json[:-3],)]
    partitions_df = spark.read.parquet(f"{tmp_path}/out/partitions")
    assert collect_tuples(partitions_df) == [(0, "LEFT", "db", "t", "dt=1", "/t/dt=1")]


def test_snapshot_load_rejects_json_envelope_injection(spark, tmp_path):
    valid_json = (
        '{"databases": {"db": {"tables": {"t": {"environments": {"LEFT": {}}}}}}}'
    )
    # All but the first are deliberately corrupted.
    documents = [
        valid_json,
        valid_json + '],"x":[1',
        '1], "documents": [{}, ' + valid_json,
        valid_json + ", {}]}",
    ]
    warehouse = WarehouseBuilder()
    for snapshot_id, text in enumerate(documents):
        warehouse.add(
            "saved_snapshots", snapshot_id=snapshot_id, saved_at=NOON, doc_text=text
        )
    result_df = jobs.snapshot_load(spark, warehouse.write(tmp_path))
    assert collect_tuples(result_df, "snapshot_id", "rejected") == [
        (0, False),
        (1, True),
        (2, True),
        (3, True),
    ]


@pytest.mark.parametrize("store", ["mounted", "other"])
def test_large_text_group_is_written_in_order_by_multiple_tasks(spark, tmp_path, store):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("fs.viewfs.mounttable.texts.link./mount", f"file://{tmp_path}")
    output_dir = f"{tmp_path}/out" if store == "mounted" else "viewfs://texts/mount/out"
    rows = [("hot", n) for n in range(9000)] + [("a/b=c%", 1), ("007", 2)]
    Random(1).shuffle(rows)

    lines_df = make_df(session, rows, "name string, n int")
    write_text_groups(
        lines_df, output_dir, group=["name"], order=["n"], line=col("n").cast("string")
    )

    hot_key_dir = tmp_path / "out" / "name=hot"
    assert len(list(hot_key_dir.glob("part-*"))) > 1
    assert read_text_output(hot_key_dir) == "".join(f"{n}\n" for n in range(9000))
    output_df = spark.read.schema("value string, name string").text(f"{tmp_path}/out")
    assert collect_tuples(output_df.filter("name != 'hot'")) == [
        ("1", "a/b=c%"),
        ("2", "007"),
    ]


def test_small_text_groups_with_adjacent_keys_are_distributed_across_tasks(
    spark, tmp_path
):
    rows = [(f"a{group_id}", 0) for group_id in range(60)]
    rows += [(f"b{group_id}", n) for group_id in range(30) for n in range(100)]
    lines_df = make_df(spark, rows, "name string, n int")
    line = col("n").cast("string")
    write_text_groups(
        lines_df, f"{tmp_path}/out", group=["name"], order=["n"], line=line
    )
    files_per_task = Counter(
        path.name.split("-")[1] for path in tmp_path.glob("out/name=a*/part-*")
    )
    assert files_per_task.total() == 60 and max(files_per_task.values()) < 50


def test_many_small_text_groups_in_large_input_are_distributed_across_tasks(
    compiling_spark, tmp_path
):
    lines_df = compiling_spark.range(3_000_000).filter("id % 150 = 0")
    line = col("id").cast("string")
    write_text_groups(
        lines_df, f"{tmp_path}/out", group=["id"], order=[], line=line.alias("line")
    )
    files_per_task = Counter(
        path.name.split("-")[1] for path in tmp_path.glob("out/id=*/part-*")
    )
    assert files_per_task.total() == 20_000 and max(files_per_task.values()) < 3_000


def test_many_short_lines_are_distributed_across_tasks(compiling_spark, tmp_path):
    lines_df = compiling_spark.range(1_900_000).withColumn("name", lit("a"))
    write_text_groups(
        lines_df, f"{tmp_path}/out", group=["name"], order=["id"], line=col("name")
    )
    part_files = list(tmp_path.glob("out/name=a/part-*"))
    assert (
        len(part_files) == 10
        and sum(len(path.read_text().split()) for path in part_files) == 1_900_000
    )


def test_text_output_matches_spark_partition_layout(spark, tmp_path):
    names = [None, "", "..", *(f"a{chr(code)}b" for code in range(1, 128))]
    rows = [
        (name, n % 2, n, f"{n}\r\né" if n % 5 else None)
        for n, name in enumerate(names * 3)
    ]
    lines_df = make_df(spark, rows, "name string, job int, n int, line string")
    partition_cols = ["name", "job"]
    write_text_groups(
        lines_df,
        f"{tmp_path}/ours",
        group=partition_cols,
        order=["n"],
        line=col("line"),
    )
    lines_df.drop("n").write.partitionBy(*partition_cols).text(f"{tmp_path}/sparks")

    def read_partitions(root) -> dict:
        return {
            p.relative_to(root): sorted(read_text_output(p).split("\n"))
            for p in root.glob("*/job=*")
        }

    assert (
        read_partitions(tmp_path / "ours") == read_partitions(tmp_path / "sparks") != {}
    )
    assert {path.name for path in tmp_path.iterdir()} == {"ours", "sparks"}
    assert [path.name for path in (tmp_path / "ours").rglob("[._]*")] == ["_SUCCESS"]


def test_text_writes_are_atomic_and_never_overwrite(spark, tmp_path):
    def write(line_expr: str) -> None:
        lines_df = spark.range(0, 3, 1, 1).selectExpr("'a' AS name", "id")
        write_short_texts(
            lines_df,
            f"{tmp_path}/out",
            group=["name"],
            order=["id"],
            line=expr(line_expr),
        )

    with pytest.raises(Exception, match="stopped"):
        write("if(id = 2, raise_error('stopped'), 'early')")
    assert not (tmp_path / "out").exists()
    write("string(id)")
    with pytest.raises(AnalysisException, match="already exists"):
        write("'again'")
    assert read_text_output(tmp_path / "out" / "name=a") == "0\n1\n2\n"


def test_script_statement_order_is_independent_of_input_size(either_spark, tmp_path):
    sort_keys = [(None, None, None, seq) for seq in (1, 2)]
    for wave, table in ((1, "z"), (2, "a"), (2, "b")):
        sort_keys += [
            (wave, table, None, 1),
            *((wave, table, f"dt={n}", 1001) for n in range(9)),
        ]
    rows = [("db", *key, f"S{i}") for i, key in enumerate(sort_keys)]
    rows += [
        ("empty", *sort_keys[0], "CREATE"),
        *[("bare", *sort_keys[2], "TWICE")] * 2,
    ]
    Random(1).shuffle(rows)
    schema = "db_name string, wave int, tbl_name string, part_name string, seq int, sql_text string"
    constant_cols = {
        "env": lit("RIGHT"),
        "is_cleanup": lit(False),
        "use_db": lit("new"),
    }
    write_scripts(
        make_df(either_spark, rows, schema).withColumns(constant_cols),
        f"{tmp_path}/scripts",
    )

    statements = [f"S{i}" for i in range(len(sort_keys))]
    assert read_script(tmp_path, "RIGHT") == [
        *statements[:2],
        "USE new",
        *statements[2:],
    ]
    assert read_script(tmp_path, "RIGHT", "empty") == ["CREATE"]
    assert read_script(tmp_path, "RIGHT", "bare") == ["USE new", "TWICE", "TWICE"]
