"""Join paths to their ancestor directories.

A "starts with" condition is a non-equi join, so Spark would compare every path with every
directory. Each path has only a few ancestors, so exploding them allows a hash join instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
)

from lakeshift.functions.paths import leading_segments, segment_count
from lakeshift.operators.joins import lookup_join
from lakeshift.operators.sizing import is_broadcastable
from lakeshift.workspace import materialize

# Each depth needs its own join, and too many joins make query planning slow.
_MAX_DISTINCT_DEPTHS = 16


def explode_ancestors(df: DataFrame, path_col: str, ancestor_col: str) -> DataFrame:
    """Explode each row into one row for the path itself and one per ancestor directory."""
    path = col(path_col)
    exploded_df = df.select(
        "*", explode(sequence(lit(1), segment_count(path))).alias("_depth")
    )
    return exploded_df.select(
        *df.columns, leading_segments(path, col("_depth")).alias(ancestor_col)
    )


def _match_ancestors(
    df: DataFrame, path_col: str, folders_df: DataFrame, folder_col: str, spread_by: str
) -> DataFrame:
    # Most ancestor rows are the few top-level directories shared by all paths, which rarely match.
    ancestors_df = explode_ancestors(df, path_col, folder_col)
    return lookup_join(
        ancestors_df, folders_df, [folder_col], spread_by=spread_by, mostly_misses=True
    )


def join_enclosing_folders(
    df: DataFrame,
    path_col: str,
    folders_df: DataFrame,
    folder_col: str,
    *,
    spread_by: str | None = None,
) -> DataFrame:
    """Join each row to every row of ``folders_df`` whose directory contains its path.

    If many rows may share a path, set ``spread_by`` to a column that varies among them for salting.
    """
    if spread_by is None or is_broadcastable(folders_df):
        return _match_ancestors(
            df, path_col, folders_df, folder_col, spread_by or path_col
        )
    # Explode only the distinct paths, so full rows are shuffled just once.
    paths_df = materialize(df.select(path_col).distinct())
    matches_df = materialize(
        _match_ancestors(paths_df, path_col, folders_df, folder_col, path_col)
    )
    return lookup_join(df, matches_df, [path_col], spread_by=spread_by)


def join_longest_prefix(
    df: DataFrame,
    path_col: str,
    prefixes_df: DataFrame,
    prefix_col: str,
    *,
    key: Sequence[str],
) -> DataFrame:
    """Left join each row to its longest matching path prefix.

    ``key`` must uniquely identify a row of ``df``, and ``prefixes_df`` must have one row per prefix.
    """
    lookup_df = prefixes_df.select(prefix_col, struct("*").alias("_match"))
    can_broadcast = is_broadcastable(lookup_df)
    if (
        can_broadcast
        and not is_broadcastable(df)
        and (depths := _collect_prefix_depths(lookup_df, prefix_col))
    ):
        matched_df = _match_deepest_first(df, path_col, lookup_df, depths)
    elif can_broadcast:
        # Depth 0 never matches; it preserves rows that have no matching prefix.
        path, depth = col(path_col), col("_depth")
        depths = sequence(lit(0), coalesce(segment_count(path), lit(0)))
        ancestor = when(depth > 0, leading_segments(path, depth))
        rank_window = Window.partitionBy(*key).orderBy(depth.desc())
        matched_df = (
            df.select("*", explode(depths).alias("_depth"))
            .join(broadcast(lookup_df), ancestor == col(prefix_col), "left")
            .filter((depth == 0) | isnotnull("_match"))
            .withColumn("_rank", row_number().over(rank_window))
            .filter("_rank = 1")
        )
    else:
        # Explode only keys and paths, so full rows are shuffled just once.
        keyed_df = materialize(df.withColumn("_key", struct(*key)))
        candidates_df = _match_ancestors(
            keyed_df.select("_key", path_col), path_col, lookup_df, prefix_col, "_key"
        )
        longest_match_df = candidates_df.groupBy("_key").agg(
            max_by("_match", length(prefix_col)).alias("_match")
        )
        matched_df = keyed_df.join(longest_match_df, "_key", "left")
    return matched_df.select(*df.columns, "_match.*")


def _collect_prefix_depths(lookup_df: DataFrame, prefix_col: str) -> list[int]:
    """Return the prefixes' distinct segment counts, or an empty list if there are too many."""
    depths_df = (
        lookup_df.select(segment_count(col(prefix_col)))
        .toDF("depth")
        .dropna()
        .distinct()
    )
    depths = [depth for (depth,) in depths_df.take(_MAX_DISTINCT_DEPTHS + 1)]
    return depths if len(depths) <= _MAX_DISTINCT_DEPTHS else []


def _match_deepest_first(
    df: DataFrame, path_col: str, lookup_df: DataFrame, depths: Sequence[int]
) -> DataFrame:
    """Add ``_match`` using one broadcast join per depth, without exploding or shuffling rows."""
    candidates_df = broadcast(lookup_df.toDF("_prefix", "_candidate"))
    matched_df = df.withColumn("_match", lit(None))
    for depth in sorted(depths, reverse=True):
        ancestor = when(isnull("_match"), leading_segments(col(path_col), lit(depth)))
        joined_df = matched_df.join(candidates_df, ancestor == col("_prefix"), "left")
        matched_df = joined_df.select(
            *df.columns, coalesce("_match", "_candidate").alias("_match")
        )
    return matched_df
