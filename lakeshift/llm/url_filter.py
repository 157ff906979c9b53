"""URL allowlists and blocklists, implemented with DataFrame operations only.

A rule (host, path, verdict) matches URLs on its host or a subdomain whose path starts with the
rule's path. To avoid testing every rule against every URL, each URL is expanded into candidate host
suffixes and path prefixes. These are equi-joined to the rules on a four-byte SHA-256 prefix, and
matches are verified against the full digest.

The longest rule takes precedence, then the longer host, then block over allow. A port or user name
is part of the host. Rules with no host or an unknown verdict are ignored, and a null path matches
any path. Long URLs are not truncated, duplicates get the same verdict, and empty input produces
empty output.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    lit,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from lakeshift.llm.documents import unique_column_name
from lakeshift.llm.urls import extract_host, extract_path
from lakeshift.operators.joins import lookup_join
from lakeshift.workspace import materialize

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small in-memory collection of (host, path, verdict) rules."""
    rules_array = lit([list(rule) for rule in rules]).cast("array<array<string>>")
    rules_df = spark.range(1, numPartitions=1).select(
        explode(rules_array).alias("rule")
    )
    return rules_df.select(*(rules_df.rule[i] for i in range(3))).toDF(
        "host", "path", "verdict"
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add host, path, rule and verdict columns to ``pages`` based on its ``url`` column.

    If no rule matches, as with a null or malformed URL, the rule is null and the verdict is
    ``default``. Duplicate rows are preserved, and existing columns with those names are replaced.
    """
    rule_index = _build_rule_index(rules, prefix_bytes)
    parsed_df = pages.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    expressions = _with_hash_prefix(
        _expand_url_expressions(
            parsed_df.select("host", "path").distinct(), rule_index
        ),
        prefix_bytes,
    )
    candidates = lookup_join(
        expressions,
        rule_index.select("prefix", col("digest").alias("listed"), "rule"),
        ["prefix"],
        spread_by=concat("host", "path"),
    )
    temp_col = unique_column_name(parsed_df, "_winner")
    best_matches = materialize(
        candidates.filter(col("digest") == col("listed"))
        .groupBy("host", "path")
        .agg(F.max("rule").alias("rule"))
        .select(
            struct("host", "path", "rule.expression", "rule.verdict").alias(temp_col)
        )
    )
    best_match = col(temp_col)
    join_condition = (col("host") == best_match["host"]) & (
        col("path") == best_match["path"]
    )
    result_cols = {
        "rule": best_match["expression"],
        "verdict": coalesce(best_match["verdict"], lit(default)),
    }
    return (
        parsed_df.join(best_matches.hint("merge"), join_condition, "left")
        .withColumns(result_cols)
        .drop(temp_col)
    )


def _with_hash_prefix(df: DataFrame, prefix_bytes: int) -> DataFrame:
    hashed_df = df.withColumn("digest", unhex(sha2("expression", 256))).drop(
        "expression"
    )
    return hashed_df.withColumn("prefix", substring("digest", 1, prefix_bytes))


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Return (host, path, rule, digest, prefix). The ``rule`` struct sorts by precedence."""
    valid_rules = rules.select(
        translate("host", string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    ).filter(
        col("host").rlike(r"\A[^/]+\z")
        & col("path").rlike(r"\A(/|\z)")
        & col("verdict").isin(ALLOW, BLOCK)
    )
    rule = struct(
        F.length("expression").alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
        "expression",
    )
    expressions = valid_rules.distinct().withColumn(
        "expression", concat("host", "path")
    )
    return materialize(
        _with_hash_prefix(expressions.withColumn("rule", rule), prefix_bytes)
    )


def _expand_url_expressions(urls: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Return (host, path, expression) for each candidate host suffix and path prefix.

    Only host label counts and path lengths used by some rule are generated, so the longest rule
    bounds the fan-out.
    """
    labels = split("host", r"\.")
    path_length = F.length("path")
    rule_sizes = rule_index.agg(
        collect_set(size(labels)),
        collect_set(path_length),
        collect_set(when(~col("path").endswith("/"), path_length)),
    ).first()
    host_depths, prefix_lengths, non_slash_lengths = (
        lit(sorted(sizes)).cast("array<int>") for sizes in rule_sizes
    )

    def is_valid_prefix_length(length: Column) -> Column:
        ends_with_slash = substring("path", length, 1) == "/"
        return (length <= path_length) & (
            ends_with_slash | array_contains(non_slash_lengths, length)
        )

    suffixes = transform(
        F.filter(host_depths, lambda depth: depth <= size(labels)),
        lambda depth: array_join(F.slice(labels, -depth, depth), "."),
    )
    prefixes = transform(
        F.filter(prefix_lengths, is_valid_prefix_length),
        lambda length: left("path", length),
    )
    exploded_df = urls.withColumn("start", explode(prefixes)).withColumn(
        "end", explode(suffixes)
    )
    return exploded_df.select(
        "host", "path", concat("end", "start").alias("expression")
    )
