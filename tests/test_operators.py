"""Tests for the generic operators against brute-force results and on skewed data."""

from collections import Counter
from functools import cache
from random import Random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from lakeshift.operators import graph
from lakeshift.operators.joins import lookup_join
from lakeshift.operators.numbering import number_rows
from lakeshift.operators.prefixes import join_enclosing_folders, join_longest_prefix
from lakeshift.operators.sizing import is_broadcastable
from lakeshift.workspace import materialize
from tests.building import with_large_size_estimate, make_df, collect_tuples
from tests.comparing import assert_same_rows


def make_skewed_df(spark, num_rows: int = 6000):
    """Return a DataFrame where a third of the rows have key 0 and another third a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(num_rows).withColumn("key", key)


@pytest.fixture
def unmerged_spark(spark):
    """Return a session with 16 shuffle partitions and no AQE coalescing or auto-broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    return session


def test_is_broadcastable_requires_known_small_size(spark, shuffling_spark):
    assert is_broadcastable(spark.range(10))
    assert not is_broadcastable(spark.range(10**9).filter("id = 1"))
    assert not is_broadcastable(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "id int")
    )
    assert not is_broadcastable(shuffling_spark.range(10))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(shuffling_spark, how):
    skewed_df = make_skewed_df(shuffling_spark)
    lookup_df = make_df(
        shuffling_spark,
        [(0, "a"), (0, "b"), (1, "c"), (None, "d")],
        "key bigint, v string",
    )
    assert_same_rows(
        lookup_join(skewed_df, lookup_df, ["key"], spread_by="id", how=how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_lookup_join_distributes_hot_key_across_tasks(unmerged_spark):
    lookup_df = unmerged_spark.range(6000).toDF("key").withColumn("v", lit(1))
    joined_df = lookup_join(
        make_skewed_df(unmerged_spark), lookup_df, ["key"], spread_by="id", how="left"
    )
    rows_per_task = Counter(
        task for task, _ in joined_df.select(spark_partition_id(), "v").collect()
    )
    assert max(rows_per_task.values()) < 6000 / 6


def random_paths(rng: Random, count: int) -> list[str]:
    segments = ["a", "ab", "b", "ä", ""]
    roots = ["/", "/", "", "s3://x/"]
    return [
        rng.choice(roots) + "/".join(rng.choices(segments, k=rng.randint(0, 5)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("prefix_count", [0, 12, 60])
def test_prefix_joins_match_brute_force(either_spark, prefix_count):
    rng = Random(prefix_count)
    paths = list(enumerate([None, *random_paths(rng, 300), *["/a/b/hot"] * 150]))
    prefixes = set(random_paths(rng, prefix_count))
    paths_df = make_df(either_spark, paths, "id bigint, path string")
    prefixes_df = make_df(
        either_spark, [(p, len(p)) for p in prefixes], "prefix string, size int"
    )
    matches_by_id = {
        i: [p for p in prefixes if path is not None and f"{path}/".startswith(f"{p}/")]
        for i, path in paths
    }

    matches_df = join_enclosing_folders(
        paths_df, "path", prefixes_df, "prefix", spread_by="id"
    )
    assert collect_tuples(matches_df, "id", "prefix") == sorted(
        ((i, p) for i in matches_by_id for p in matches_by_id[i]), key=repr
    )
    assert_same_rows(
        join_enclosing_folders(paths_df, "path", prefixes_df, "prefix"), matches_df
    )

    longest_df = join_longest_prefix(
        paths_df, "path", prefixes_df, "prefix", key=["id"]
    )
    longest_by_id = {
        i: max(matches, key=len, default=None) for i, matches in matches_by_id.items()
    }
    expected = ((i, p, None if p is None else len(p)) for i, p in longest_by_id.items())
    assert collect_tuples(longest_df, "id", "prefix", "size") == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize(
    ("prefix_count", "nested"), [(0, 0), (12, 0), (60, 9), (12, 30)]
)
def test_longest_prefix_join_matches_brute_force_on_large_input(
    spark, prefix_count, nested
):
    rng = Random(prefix_count)
    paths = list(
        enumerate([None, "", "/", "/n" * 5, "/n" * 40, *random_paths(rng, 300)])
    )
    prefixes = {
        *random_paths(rng, prefix_count),
        *("/n" * depth for depth in range(nested)),
    }
    paths_df = with_large_size_estimate(make_df(spark, paths, "id bigint, path string"))
    prefixes_df = make_df(spark, [(p,) for p in (None, *prefixes)], "prefix string")

    def find_longest_prefix(path: str | None) -> str | None:
        matches = [
            p for p in prefixes if path is not None and f"{path}/".startswith(f"{p}/")
        ]
        return max(matches, key=len, default=None)

    longest_df = join_longest_prefix(
        paths_df, "path", prefixes_df, "prefix", key=["id"]
    )
    assert collect_tuples(longest_df, "id", "prefix") == sorted(
        ((i, find_longest_prefix(p)) for i, p in paths), key=repr
    )


def test_longest_prefix_join_with_few_prefixes_avoids_shuffling_large_input(spark):
    columns = ["string(id)", "concat('/a/', id % 2, '/c')", "spark_partition_id()"]
    paths_df = with_large_size_estimate(
        spark.range(0, 70, 1, 7).selectExpr(*columns).toDF("id", "path", "task")
    )
    prefixes_df = make_df(spark, [("/a",), ("/a/1",)], "prefix string")
    longest_df = join_longest_prefix(
        paths_df, "path", prefixes_df, "prefix", key=["id"]
    )
    same_partition_df = longest_df.select("prefix", col("task") == spark_partition_id())
    assert Counter(collect_tuples(same_partition_df)) == {
        ("/a", True): 35,
        ("/a/1", True): 35,
    }


def test_row_numbers_are_consecutive_across_partitions(unmerged_spark):
    rng = Random(1)
    rows = [
        (rng.choice(["hot", "hot", "a", str(i)]), rng.choice([None, "x", "ä"]), i)
        for i in range(900)
    ]
    numbered_df = number_rows(
        make_df(unmerged_spark, rows, "g string, o string, i int"),
        ["g"],
        ["o", "i"],
        "n",
    )

    group_counts, expected = Counter(), []
    for row in sorted(rows, key=lambda row: (row[1] or "", row[2])):
        group_counts[row[0]] += 1
        expected.append((*row, group_counts[row[0]]))
    assert collect_tuples(numbered_df) == sorted(expected, key=repr)


def test_number_rows_splits_large_input_into_small_partitions(compiling_spark):
    df = with_large_size_estimate(
        compiling_spark.range(1000).selectExpr("id % 2 AS g", "id")
    )
    numbered_df = number_rows(df, ["g"], ["id"], "n")
    rows_per_file = [
        compiling_spark.read.parquet(file).count() for file in numbered_df.inputFiles()
    ]
    assert sum(rows_per_file) == 1000 and max(rows_per_file) < 100
    assert set(collect_tuples(numbered_df)) == {
        (i % 2, i, i // 2 + 1) for i in range(1000)
    }


def test_number_rows_small_and_large_input_code_paths_match(spark, unmerged_spark):
    rows = [("a", "x"), ("a", None), ("b", "y"), ("a", "x")]
    small_df, large_df = (
        number_rows(make_df(session, rows, "g string, o string"), ["g"], ["o"], "n")
        for session in (spark, unmerged_spark)
    )
    assert small_df.dtypes == large_df.dtypes and collect_tuples(
        small_df
    ) == collect_tuples(large_df)


@pytest.fixture
def passes(monkeypatch):
    """Record one entry each time a graph algorithm materializes its state."""
    calls = []
    monkeypatch.setattr(
        graph, "materialize", lambda df: calls.append(1) or materialize(df)
    )
    return calls


def test_connected_components_match_brute_force(either_spark, passes):
    rng = Random(2)
    chain = rng.sample(range(1000, 1400), 400)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(500, 800)), (7, 7)]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)

    actual_df = graph.connected_components(make_df(either_spark, edges, "a int, b int"))
    assert dict(actual_df.collect()) == {
        n: min(component) for n, component in components.items() if min(component) != n
    }
    assert len(passes) <= 12


def test_topological_levels_match_brute_force(either_spark, passes):
    rng = Random(3)
    edges = {(n, n + 1) for n in range(1000, 1300)} | {
        (n, 1300) for n in range(2000, 2200)
    }
    edges |= {
        (n, rng.randrange(n)) for n in range(1, 60) for _ in range(rng.randint(0, 3))
    }
    edges |= {
        (70, 70),
        (71, 72),
        (72, 73),
        (73, 71),
        (73, 5),
        (74, 71),
        (75, 74),
        (75, 1000),
    }
    nodes = {node for edge in edges for node in edge} | {99}
    invalid_nodes = {3, 1100}
    blocked_by_cycle = set(range(70, 76))

    @cache
    def evaluate_node(node: int) -> tuple[int, bool]:
        upstream = [evaluate_node(dst) for src, dst in edges if src == node]
        return 1 + max(
            (level for level, _ in upstream), default=0
        ), node in invalid_nodes or any(invalid for _, invalid in upstream)

    actual = graph.compute_topological_levels(
        make_df(
            either_spark,
            [(n, n in invalid_nodes) for n in nodes],
            "node int, flawed boolean",
        ),
        make_df(either_spark, edges, "node int, needs int"),
    ).collect()
    assert {row.node for row in actual if row.wave is None} == blocked_by_cycle
    expected = {
        node: evaluate_node(node)
        for node in sorted(nodes - blocked_by_cycle, reverse=True)
    }
    assert {row.node: (row.wave, row.flawed) for row in actual if row.wave} == expected
    assert len(passes) <= 14


def test_deep_graph_with_multiple_dependencies_per_node_needs_few_iterations(spark):
    depth = 400
    nodes = [(node, node == 100) for node in range(depth)] + [(-1, False), (-2, False)]
    edges = [
        (node, node - offset)
        for node in range(depth)
        for offset in (1, 2, 3)
        if offset <= node
    ]
    levels_df = graph.compute_topological_levels(
        make_df(spark, nodes, "node bigint, flawed boolean"),
        make_df(
            spark, [*edges, (-1, -2), (-2, -1), (-1, 5)], "node bigint, needs bigint"
        ),
    )
    expected_chain = [(node, node + 1, node >= 100) for node in range(depth)]
    assert sorted(collect_tuples(levels_df)) == [
        (-2, None, False),
        (-1, None, False),
        *expected_chain,
    ]
    assert len({path.rpartition("/")[0] for path in levels_df.inputFiles()}) <= 5
