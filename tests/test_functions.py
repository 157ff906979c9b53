"""Tests for the location, partition name and SQL statement column functions."""

import pytest
from pyspark.sql.functions import col, lit

from lakeshift.functions import partitions, paths, statements
from tests.building import evaluate

LOCATIONS = [
    "hdfs://nn_1:10020/a/b/c",
    "abfs://box@store/a",
    "hdfs:///a/b",
    "ofs://vault",
    "/a/b",
    None,
]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            paths.namespace,
            ["hdfs://nn_1:10020", "abfs://box@store", "hdfs://", "ofs://vault", None],
        ),
        (paths.protocol, ["hdfs://", "abfs://", "hdfs://", "ofs://", None]),
        (paths.path, ["/a/b/c", "/a", "/a/b", "", "/a/b"]),
        (paths.first_segment, ["a", "a", "a", None, "a"]),
        (paths.last_segment, ["c", "a", "b", None, "b"]),
        (
            paths.parent,
            [
                "hdfs://nn_1:10020/a/b",
                "abfs://box@store",
                "hdfs:///a",
                "ofs://vault",
                "/a",
            ],
        ),
        (
            lambda x: paths.drop_last_segments(x, 9),
            ["hdfs://nn_1:10020", "abfs://box@store", "hdfs://", "ofs://vault", ""],
        ),
        (
            lambda x: paths.replace_namespace(x, "s3a://n"),
            ["s3a://n/a/b/c", "s3a://n/a", "s3a://n/a/b", "s3a://n/", "s3a://n/a/b"],
        ),
        (
            lambda x: paths.prefix_last_segment(x, "p_"),
            [
                "hdfs://nn_1:10020/a/b/p_c",
                "abfs://box@store/p_a",
                "hdfs:///a/p_b",
                None,
                "/a/p_b",
            ],
        ),
    ],
)
def test_path_functions_parse_and_rewrite_locations(spark, function, expected):
    assert evaluate(spark, function(col("x")), LOCATIONS) == [*expected, None]


def test_unknown_locations_normalize_to_null(spark):
    raw_locations = [" /a/b// \n", "", " ", "/", "NOT_SET", None]
    assert evaluate(spark, paths.normalize_location(col("x")), raw_locations) == [
        "/a/b",
        *[None] * 5,
    ]


def test_is_under_matches_whole_path_segments(spark):
    is_under = paths.is_under(col("x"), lit("/data"))
    assert evaluate(spark, is_under, ["/data", "/data/t", "/database", "/Data/t"]) == [
        1,
        1,
        0,
        0,
    ]


def test_rename_database_replaces_only_whole_path_segments(spark):
    renamed = paths.rename_database(col("x"), lit("db"), lit("new"))
    assert evaluate(spark, renamed, ["/db/db.db/db2/adb/db"]) == [
        "/new/new.db/db2/adb/new"
    ]


def test_partition_names_round_trip_through_spec(spark):
    names = [
        "a=1",
        "a=x=y/b=",
        "a=10%3A30 h/b=süd",
        "a=it's,`x`/b=$1\\",
        "a=line\nbreak",
    ]
    spec = partitions.to_spec(col("x"))
    assert evaluate(spark, spec, names[:2] + ["bare"]) == [
        "`a`='1'",
        "`a`='x=y',`b`=''",
        "`bare`=''",
    ]
    assert evaluate(spark, partitions.from_spec(spec), names) == names


def test_extracts_partition_values_from_paths(spark):
    directories = [
        "/t/k=a%2Fb+c%25/m=1",
        "k=__HIVE_DEFAULT_PARTITION__",
        "/k=old/ok=no/k=new",
    ]
    values = evaluate(
        spark, partitions.extract_partition_value(col("x"), "k"), directories
    )
    assert values == ["a/b+c%", None, "new"]


def test_database_parameters_are_escaped(spark):
    statement = statements.set_database_property(lit("db"), lit("k"), col("x"))
    expected = r"ALTER DATABASE db SET DBPROPERTIES ('k'='it\'s \\')"
    assert evaluate(spark, statement, ["it's \\", None]) == [expected, None]
