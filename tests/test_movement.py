"""Tests that copies preserve data, produce the expected file layout and reject unsafe operations."""

import math
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, sha1, when

from lakeshift.errors import RowCountMismatchError, UnsafeOperationError
from lakeshift.movement import catalog_tables, copies, jobs, staging
from lakeshift.movement.delimited import TextTable, copy_text_table
from lakeshift.movement.file_tables import FileTable
from lakeshift.movement.layout import WriteLayout, normalize_partition_values
from lakeshift.movement.partitions import filter_to_partitions
from lakeshift.movement.validation import (
    compare_partitions,
    find_differing_rows,
    refresh_table,
)
from lakeshift.specification import get_reference_sql
from tests.awkward import make_stale_copy, make_payload_rows
from tests.building import PAYLOAD_SCHEMA, get_file_mtimes, make_df, collect_tuples
from tests.comparing import assert_matches_sql, assert_same_rows

PARTITION_KEYS = ("depot",)


@pytest.fixture
def session(shuffling_spark):
    return shuffling_spark


@pytest.fixture
def source(session):
    return make_df(session, make_payload_rows(1), PAYLOAD_SCHEMA)


@pytest.fixture
def older(session):
    return make_df(session, make_stale_copy(make_payload_rows(1)), PAYLOAD_SCHEMA)


@pytest.fixture
def target(session, older, tmp_path) -> str:
    """Create a managed, partitioned table from the stale copy and return its name."""
    table_name = f"{catalog_tables.create_unique_database(session, str(tmp_path))}.t"
    normalize_partition_values(older, PARTITION_KEYS).write.partitionBy(
        *PARTITION_KEYS
    ).saveAsTable(table_name)
    return table_name


def test_overwrite_replaces_all_rows(session, source, target):
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for _ in range(2):
        catalog_tables.overwrite(source.select(source.columns[::-1]), target)
    session.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert_same_rows(
        session.table(target), normalize_partition_values(source, PARTITION_KEYS)
    )


def test_partition_overwrite_preserves_other_partitions(
    session, source, older, target, tmp_path
):
    mtimes_before = get_file_mtimes(tmp_path, "depot=gone*/*")
    for _ in range(2):
        catalog_tables.overwrite_partitions(source, target)
    expected_df = source.union(older.filter("depot = 'gone/1'"))
    assert_same_rows(
        session.table(target), normalize_partition_values(expected_df, PARTITION_KEYS)
    )
    assert mtimes_before and get_file_mtimes(tmp_path, "depot=gone*/*") == mtimes_before


def test_append_preserves_existing_files(session, source, older, target, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path)
    catalog_tables.append(source, target)
    assert_same_rows(
        session.table(target),
        normalize_partition_values(source.union(older), PARTITION_KEYS),
    )
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()


def test_schema_mismatch_is_rejected_without_modifying_target(source, target, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path)
    loaders = [
        catalog_tables.append,
        catalog_tables.overwrite,
        catalog_tables.overwrite_partitions,
    ]
    for load in [*loaders, refresh_table]:
        for mismatched_df in (
            source.drop("note"),
            source.withColumn("pieces", col("pieces").cast("bigint")),
        ):
            with pytest.raises(UnsafeOperationError):
                load(mismatched_df, target)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_refresh_modifies_only_changed_partitions(
    session, source, target, tmp_path, monkeypatch
):
    mtimes_before = get_file_mtimes(tmp_path, "depot=it*/*")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(catalog_tables, "drop_partitions", lambda *_: 1 / 0)
        refresh_table(source, target)
    assert Counter(row.action for row in refresh_table(source, target).collect()) == {
        "KEEP": 6,
        "DROP": 1,
    }
    assert_same_rows(
        session.table(target), normalize_partition_values(source, PARTITION_KEYS)
    )
    assert mtimes_before and get_file_mtimes(tmp_path, "depot=it*/*") == mtimes_before
    assert not get_file_mtimes(tmp_path, "depot=gone*/*")
    assert set(collect_tuples(refresh_table(source, target), "action")) == {("KEEP",)}


def test_refresh_drops_null_and_quoted_partitions(session, source, target):
    remaining_df = source.filter("depot = '7'")
    refresh_table(remaining_df, target)
    assert_same_rows(session.table(target), remaining_df)


def test_refresh_fully_rewrites_unpartitioned_table(session, source, older, tmp_path):
    table_name = f"{catalog_tables.create_unique_database(session, str(tmp_path))}.t"
    older.write.saveAsTable(table_name)
    assert [collect_tuples(refresh_table(source, table_name)) for _ in range(2)] == [
        [("REWRITE",)],
        [("KEEP",)],
    ]
    assert_same_rows(session.table(table_name), source)


def test_validation_detects_null_and_duplicate_count_differences(spark):
    schema = "p int, s struct<a: int>, l array<string>, x string, y string"
    all_nulls = (None, None, None, None)
    pairs = [
        (all_nulls, all_nulls),
        (all_nulls, ({"a": None}, None, None, None)),
        (all_nulls, (None, [], None, None)),
        ((None, [None, "a"], None, None), (None, ["a", None], None, None)),
        ((None, None, "a", None), (None, None, None, "a")),
    ]
    rows_by_side = [
        [(p, *pair[side]) for p, pair in enumerate(pairs)] for side in (0, 1)
    ]
    row_a = (5, None, None, "a", None)
    row_b = (5, None, None, "b", None)
    source_df = make_df(spark, rows_by_side[0] + [row_a] * 3 + [row_b], schema)
    target_df = make_df(spark, rows_by_side[1] + [row_a] + [row_b] * 3, schema)

    comparison_df = compare_partitions(source_df, target_df, ["p"])
    assert collect_tuples(comparison_df, "p", "verdict") == [
        (p, "DIFFERENT" if p else "EQUAL") for p in range(6)
    ]
    diff_df = find_differing_rows(source_df, target_df, ["p"], comparison_df).filter(
        "row.p = 5"
    )
    assert collect_tuples(diff_df, "row.x", "side", "surplus") == [
        ("a", "SOURCE", 2),
        ("b", "TARGET", 2),
    ]


@pytest.mark.parametrize("file_format", ["orc", "json"])
def test_format_conversion_preserves_all_values(session, source, tmp_path, file_format):
    legacy_table = FileTable(f"{tmp_path}/old", source.schema, file_format=file_format)
    legacy_table.create(source)
    converted_table = copies.convert_format(session, legacy_table, f"{tmp_path}/new")
    assert_same_rows(session.read.parquet(converted_table.location), source)


def test_format_conversion_fails_on_malformed_record(session, source, tmp_path):
    legacy_table = FileTable(f"{tmp_path}/old", source.schema, file_format="json")
    legacy_table.create(source)
    # Inject a synthetic record with a string in a numeric column.
    (tmp_path / "old" / "extra.json").write_text('{"pieces": "many"}\n')
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        copies.convert_format(session, legacy_table, f"{tmp_path}/new")


@pytest.mark.parametrize(
    ("separator", "compression", "ending"),
    [("\f", "gzip", ".gz"), (".", "none", ".txt")],
)
def test_text_copy_preserves_edge_case_values(
    session, source, tmp_path, separator, compression, ending
):
    df = source.drop("route", "marks").withColumn("raw", col("note").cast("binary"))
    legacy_table = TextTable(f"{tmp_path}/old", df.schema, separator)
    legacy_table.create(df)
    assert_same_rows(
        copy_text_table(session, legacy_table, f"{tmp_path}/new", compression).read(
            session
        ),
        df,
    )
    assert {Path(name).suffix for name in get_file_mtimes(tmp_path / "new")} == {ending}


def test_text_copy_quarantines_or_fails_on_malformed_records(spark, tmp_path):
    # The records after the first are deliberately malformed.
    malformed_lines = ["1", "1|a|b", "x|a"]
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "0.txt").write_text("\n".join([r"1|a\|b", *malformed_lines]))
    legacy_table = TextTable(
        f"{tmp_path}/old", make_df(spark, [], "n int, s string").schema, "|"
    )
    with pytest.raises(Exception, match="malformed record"):
        copy_text_table(spark, legacy_table, f"{tmp_path}/stopped")
    copied_table = copy_text_table(
        spark, legacy_table, f"{tmp_path}/new", quarantine=f"{tmp_path}/bad"
    )
    assert collect_tuples(copied_table.read(spark)) == [(1, "a|b")]
    assert {line for (line,) in spark.read.text(f"{tmp_path}/bad").collect()} == set(
        malformed_lines
    )


def test_staging_cleans_up_only_its_own_copy_and_only_after_success(
    session, source, tmp_path, monkeypatch
):
    staging_dir = tmp_path / "stage" / "r" / "db" / "t"
    (staging_dir / "transfer-of-a-stopped-run").mkdir(parents=True)

    def run_staged_copy(name: str, **options) -> FileTable:
        target = FileTable(f"{tmp_path}/{name}", source.schema, PARTITION_KEYS)
        identifiers = {"run_marker": "r", "database": "db", "table": "t"}
        staging.copy_through_staging(
            source, target, f"{tmp_path}/stage", **identifiers, **options
        )
        return target

    assert_same_rows(
        run_staged_copy("cleaned").read(session),
        normalize_partition_values(source, PARTITION_KEYS),
    )
    assert [path.name for path in staging_dir.iterdir()] == [
        "transfer-of-a-stopped-run"
    ]
    run_staged_copy("kept", keep_working_copy=True)
    assert len(list(staging_dir.iterdir())) == 2 and get_file_mtimes(
        staging_dir, "*.orc"
    )

    def raise_count_mismatch(*_):
        raise RowCountMismatchError

    monkeypatch.setattr(staging, "require_same_count", raise_count_mismatch)
    with pytest.raises(RowCountMismatchError):
        run_staged_copy("failed")
    assert len(list(staging_dir.iterdir())) == 3


def test_attach_reads_only_listed_partitions_and_detach_preserves_files(
    spark, tmp_path
):
    for row_id, directory in enumerate(
        ["t/k=a", "far away/x", "t/nulls", "t/k=unlisted"]
    ):
        make_df(spark, [(row_id,)], "n int").write.parquet(f"{tmp_path}/{directory}")
    partition_locations = [
        ("a", f"{tmp_path}/t/k=a"),
        ("it's\\", f"{tmp_path}/far away/x"),
        (None, f"{tmp_path}/t/nulls"),
    ]
    table = FileTable(
        f"{tmp_path}/t", make_df(spark, [], "n int, k string").schema, ("k",)
    )
    database = catalog_tables.create_unique_database(spark, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)

    attached_df = catalog_tables.attach_table(
        spark,
        "attached",
        table,
        make_df(spark, partition_locations, "k string, location string"),
    )
    assert collect_tuples(attached_df) == [(0, "a"), (1, "it's\\"), (2, None)]
    catalog_tables.detach_table(spark, "attached")
    assert (
        not spark.catalog.tableExists("attached")
        and get_file_mtimes(tmp_path) == mtimes_before
    )

    spark.range(1).write.saveAsTable(f"{database}.managed")
    with pytest.raises(UnsafeOperationError, match="owns its files"):
        catalog_tables.detach_table(spark, f"{database}.managed")


@pytest.fixture
def lopsided(spark):
    """Return a skewed, poorly compressible DataFrame with 90% of its rows in partition ``hot``."""
    partition_key = when(col("id") >= 2000, "hot").when(col("id") >= 1000, "cold")
    return spark.range(0, 20_000, 1, 7).select(
        "id", sha1(col("id").cast("string")).alias("v"), partition_key.alias("k")
    )


@pytest.mark.parametrize("misjudged_by", [1, 8])
def test_partition_file_count_is_bounded_even_if_size_is_overestimated(
    spark, lopsided, tmp_path, misjudged_by
):
    target = FileTable(f"{tmp_path}/t", lopsided.schema, ("k",))
    file_bytes = 150_000
    copies.copy_with_target_file_size(
        lopsided, target, 900_000 * misjudged_by, file_bytes
    )
    assert_same_rows(target.read(spark), lopsided)
    stats = {row.k: row for row in target.files(spark).collect()}
    assert stats["cold"].file_count == stats[None].file_count == 1
    assert (
        1
        < stats["hot"].file_count
        <= math.ceil(2 * stats["hot"].byte_count / file_bytes)
    )


@pytest.mark.parametrize(
    ("source_bytes", "ratio", "files"), [(10, -1, 1), (899, 1, 1), (1500, 4, 4)]
)
def test_partitions_are_split_uniformly_by_size_ratio(
    spark, lopsided, tmp_path, source_bytes, ratio, files
):
    target = FileTable(f"{tmp_path}/t", lopsided.schema, ("k",))
    assert (
        copies.copy_with_uniform_splits(lopsided, target, source_bytes, file_bytes=100)
        == ratio
    )
    assert_same_rows(target.read(spark), lopsided)
    assert collect_tuples(target.files(spark), "file_count") == [(files,)] * 3


@pytest.mark.parametrize("copy", ["spread", "spread_whole", "few_files", "clustered"])
def test_each_task_writes_at_most_one_large_file(either_spark, tmp_path, copy):
    df = either_spark.range(0, 6000, 1, 2).selectExpr(
        "id", "string(nullif(id % 15, 0)) AS k"
    )
    target = FileTable(
        f"{tmp_path}/t", df.schema, () if copy == "clustered" else ("k",)
    )
    if copy == "clustered":
        copies.copy_clustered(df, target, col("k"), rows_per_file=200)
    elif copy == "few_files":
        copies.copy_with_target_file_size(df, target, source_bytes=3100, file_bytes=100)
    else:
        copies.copy_with_uniform_splits(
            df, target, 4500 if copy == "spread" else 1500, file_bytes=100
        )
    task_ids = [path.name.split("-")[1] for path in (tmp_path / "t").rglob("part-*")]
    assert len(set(task_ids)) == len(task_ids) == (15 if copy == "spread_whole" else 30)
    assert_same_rows(target.read(either_spark), df)


def test_clustered_copy_splits_only_large_clusters(spark, lopsided, tmp_path):
    target = FileTable(f"{tmp_path}/t", lopsided.schema)
    copies.copy_clustered(lopsided, target, col("k"), rows_per_file=5000)
    assert_same_rows(spark.read.parquet(target.location), lopsided)
    file_counts_df = (
        target.read(spark)
        .select("k", "_metadata.file_name")
        .distinct()
        .groupBy("k")
        .count()
    )
    assert dict(file_counts_df.collect()) == {"hot": 4, "cold": 1, None: 1}


@pytest.mark.parametrize(("file_bytes", "compacted"), [(10**7, True), (10, False)])
def test_only_small_files_are_compacted(
    spark, lopsided, tmp_path, file_bytes, compacted
):
    source = FileTable(f"{tmp_path}/old", lopsided.schema, ("k",))
    source.create(lopsided.repartition(8), WriteLayout.AS_READ)
    target = copies.copy_with_compaction(spark, source, f"{tmp_path}/new", file_bytes)
    assert target == replace(source, location=f"{tmp_path}/new")
    assert_same_rows(target.read(spark), lopsided)
    assert source.size(spark)[0] == 24 and (target.size(spark)[0] == 3) == compacted


def test_duplicate_rows_are_distributed_across_files(spark, tmp_path):
    df = spark.range(0, 4000, 1, 40).select(lit("hot").alias("k"), lit(1).alias("v"))
    target = FileTable(f"{tmp_path}/t", df.schema, ("k",))
    copies.copy_with_uniform_splits(df, target, source_bytes=500, file_bytes=100)
    assert target.size(spark)[0] == 4 and target.read(spark).count() == 4000


def test_partition_filter_prunes_unselected_partitions(spark, tmp_path):
    df = make_df(spark, [(1, "007"), (2, "7"), (3, None)], "n int, k string")
    stored_df = FileTable(str(tmp_path / "t"), df.schema, ("k",)).create(df)
    # Deliberately corrupt the unselected partition so that reading it would fail.
    next((tmp_path / "t" / "k=7").glob("part-*")).write_text("damaged")
    partitions_df = make_df(spark, [("007",), (None,)], "k string")
    assert collect_tuples(filter_to_partitions(stored_df, partitions_df, ["k"])) == [
        (1, "007"),
        (3, None),
    ]


def test_compacting_empty_table_writes_no_data_files(spark, lopsided, tmp_path):
    source = FileTable(f"{tmp_path}/old", lopsided.schema, ("k",))
    source.create(lopsided.filter("false"))
    assert copies.copy_with_compaction(spark, source, f"{tmp_path}/new").size(
        spark
    ) == (0, 0)


def test_bucketed_copy_registers_bucket_spec(spark, lopsided, tmp_path):
    table_name = f"{catalog_tables.create_unique_database(spark, str(tmp_path))}.t"
    assert_same_rows(
        catalog_tables.create_bucketed_table(lopsided, table_name, 4, ["k"]), lopsided
    )
    metadata = catalog_tables.describe(spark, table_name)
    assert (metadata.buckets, metadata.bucket_by) == (4, ("k",))
    assert spark.table(table_name).filter("k = 'cold'").count() == 1000


@pytest.mark.parametrize(
    ("job", "statement", "open_columns"),
    [
        (jobs.copy_partitions_sorted, "orders_per_year", ["byte_count"]),
        (jobs.copy_partitions_spread, "line_items_per_status", ["source_bytes"]),
        (jobs.copy_clustered_unpartitioned, "events_per_day", []),
        (jobs.copy_bucketed_table, "orders_per_customer", ["bucket_no"]),
    ],
)
def test_copy_jobs_match_reference_sql(spark, data_root, job, statement, open_columns):
    data_dir = f"{data_root}/sf0.001"
    result_df = job(spark, data_dir).drop(*open_columns)
    assert_matches_sql(result_df, get_reference_sql(job, statement), data_dir)
