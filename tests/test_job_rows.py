"""Tests of selected planning jobs against hand-written expected rows for a small warehouse."""

from lakeshift.plans import jobs
from lakeshift.vocabulary import MIB
from tests.building import WarehouseBuilder, delimited_storage_clause, collect_tuples

TABLE_LOCATION = "hdfs://oldlake/data/db.db/t"


def build_odd_partition_warehouse() -> WarehouseBuilder:
    warehouse = WarehouseBuilder()
    table_id = warehouse.table(
        "t", partitions=["k=1"], stored=delimited_storage_clause({})
    )
    warehouse.partition(table_id, "k=2", f" {TABLE_LOCATION}/second/ ")
    warehouse.partition(table_id, "k=a=b", "s3a://far/away")
    return warehouse


def test_shared_partition_registration(spark, tmp_path):
    warehouse = build_odd_partition_warehouse()
    warehouse.partition(
        warehouse.table("u", location="/u", partitions=["k=1"]), "k=2", "NOT_SET"
    )
    result_df = jobs.shared_partition_registration(spark, warehouse.write(tmp_path))
    assert collect_tuples(
        result_df, "tbl_name", "placement", "phase", "odd_partitions", "clause"
    ) == [
        (
            "t",
            "INSIDE",
            "CALCULATED_SQL",
            2,
            f"PARTITION (`k`='2') LOCATION '{TABLE_LOCATION}/second'",
        ),
        (
            "t",
            "OUTSIDE",
            "CALCULATED_SQL",
            2,
            "PARTITION (`k`='a=b') LOCATION 's3a://far/away'",
        ),
        (
            "t",
            "STANDARD",
            "CALCULATED_SQL",
            2,
            f"PARTITION (`k`='1') LOCATION '{TABLE_LOCATION}/k=1'",
        ),
        ("u", "STANDARD", "ERROR", 0, None),
        ("u", "UNKNOWN", "ERROR", 0, None),
    ]


def test_staged_schema_migration_directories(spark, tmp_path):
    warehouse = build_odd_partition_warehouse()
    warehouse.mapping("/data/db.db/t", "/moved/renamed")
    result_df = jobs.staged_schema_migration(spark, warehouse.write(tmp_path))
    assert collect_tuples(
        result_df, "part_name", "source_dir", "final_dir", "partitions_served"
    ) == [
        ("k=a=b", "s3a://far/away", "hdfs://newlake/away", 1),
        (None, TABLE_LOCATION, "hdfs://newlake/moved/renamed", 2),
    ]
    table_staging_dir, partition_staging_dir = (
        path for (path,) in collect_tuples(result_df, "staging_dir")
    )
    assert table_staging_dir == "s3a://stage.example/working/run1/db.db/t"
    assert partition_staging_dir.startswith(
        "s3a://stage.example/working/run1/partitions/"
    )


def test_load_session_settings(spark, tmp_path):
    warehouse = build_odd_partition_warehouse()
    warehouse.file(f"{TABLE_LOCATION}/k=1/small", size=MIB)
    rows = jobs.load_session_settings(spark, warehouse.write(tmp_path)).collect()
    rows_by_config = {(row.load_style, row.source_version): row for row in rows}
    base_settings = [
        f"SET tez.grouping.max-size={128 * MIB}",
        "SET hive.exec.compress.output=false",
        "SET hive.stats.autogather=false",
        "SET hive.stats.column.autogather=false",
    ]
    load_sql = "FROM mig_shadow_t INSERT OVERWRITE TABLE t PARTITION (`k`) SELECT *"
    sort_setting = "SET hive.optimize.sort.dynamic.partition"
    expected = {
        ("SORTED", "LEGACY"): (base_settings, load_sql),
        ("PLAIN", "CURRENT"): ([*base_settings, f"{sort_setting}=false"], load_sql),
        ("SORTED", "CURRENT"): (
            [*base_settings, f"{sort_setting}=true", f"{sort_setting}.threshold=0"],
            load_sql,
        ),
        ("DISTRIBUTED", "EARLY_3"): (
            [*base_settings, f"{sort_setting}=false"],
            f"{load_sql} DISTRIBUTE BY `k`",
        ),
    }
    assert len(rows) == len(rows_by_config) == 9
    for config, (settings, statement) in expected.items():
        assert rows_by_config[config][-2:] == ("\n".join(settings), statement)
