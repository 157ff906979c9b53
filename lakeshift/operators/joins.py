"""A skew-resistant many-to-one join.

Catalog data is heavily skewed: one table may hold a third of all partitions, or one directory a
third of all files. Adaptive query execution splits hot keys only for some plan shapes, so
:func:`lookup_join` handles skew regardless of the plan.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from lakeshift.operators.sizing import is_broadcastable

# Minimum k for the top-k sketch, and Spark's limit on the number of items it can track.
_FEWEST_KEYS, _MOST_COUNTERS = 256, 1_000_000
_COUNTERS_PER_KEY = 40

# Several salt buckets of a key can hash to the same task. Smaller buckets limit the resulting skew.
_SPLITS_PER_TASK = 4


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Column | str,
    how: str = "inner",
    keys_like: DataFrame | None = None,
    mostly_misses: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has few rows per join key.

    ``lookup_df`` is broadcast if it fits the broadcast threshold. Otherwise one pass finds the hot
    keys in ``rows``. Their rows are salted using ``spread_by``, which should vary within a key, and
    the matching lookup rows are replicated once per salt. ``how`` is inner, left, left_semi or
    left_anti.

    Two performance hints are available; neither changes the result. ``keys_like`` is a DataFrame
    with the same keys as ``rows`` that is cheaper to scan. ``mostly_misses`` indicates that most
    hot keys have no match in an inner join, so their rows are filtered out before the shuffle.
    """
    on = list(on)
    if is_broadcastable(lookup_df):
        return rows.join(broadcast(lookup_df), on, how)

    key_hash = xxhash64(*on)
    frequencies = frequent_keys(rows if keys_like is None else keys_like, key_hash)
    if mostly_misses and how == "inner":
        rows, frequencies = _drop_unmatched_hot_keys(
            rows, lookup_df, key_hash, frequencies
        )

    num_partitions = rows.sparkSession._jconf.numShufflePartitions()
    salt_counts = {
        item: _SPLITS_PER_TASK * math.ceil(frequency * num_partitions)
        for item, frequency in frequencies.items()
        if frequency * num_partitions > 1
    }
    if not salt_counts:
        return rows.join(lookup_df, on, how)
    salt_count_map = map_from_arrays(
        lit(list(salt_counts)).cast("array<bigint>"), lit(list(salt_counts.values()))
    )
    num_salts = coalesce(try_element_at(salt_count_map, key_hash), lit(1))
    salted_df = rows.withColumn(
        "_salt", pmod(xxhash64(spread_by), num_salts).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def frequent_keys(rows: DataFrame, key: Column) -> dict[int, float]:
    """Estimate the most frequent keys and their relative frequencies with a bounded top-k sketch.

    The sketch has room for one key per shuffle partition, so any key that would fill a partition
    is included.
    """
    top_k = min(
        max(rows.sparkSession._jconf.numShufflePartitions(), _FEWEST_KEYS),
        _MOST_COUNTERS,
    )
    num_counters = min(top_k * _COUNTERS_PER_KEY, _MOST_COUNTERS)
    sketch = call_function("approx_top_k", key, lit(top_k), lit(num_counters))
    total_rows, key_counts = rows.agg(F.count("*"), sketch).first()
    return {item: count / total_rows for item, count in key_counts or []}


def _drop_unmatched_hot_keys(
    rows: DataFrame, lookup_df: DataFrame, key: Column, frequencies: dict[int, float]
) -> tuple[DataFrame, dict[int, float]]:
    """Drop hot keys with no lookup match; return the remaining rows and rescaled frequencies."""
    matched_keys_df = (
        lookup_df.filter(key.isin(set(frequencies))).select(key).distinct()
    )
    matched_keys = {item for (item,) in matched_keys_df.collect()}
    unmatched_keys = set(frequencies) - matched_keys
    # The sketch slightly overestimates frequencies, so clamp the remainder to keep it positive.
    remaining_fraction = max(1 - sum(frequencies[item] for item in unmatched_keys), 0.1)
    return rows.filter(~key.isin(unmatched_keys)), {
        item: frequencies[item] / remaining_fraction for item in matched_keys
    }
