"""Count hashed n-grams by label across a corpus, shuffling only per-task partial counts."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, spark_partition_id

from lakeshift.llm.documents import text_or_empty
from lakeshift.llm.tasks import map_partition_rows
from lakeshift.operators.sizing import repartition_if_small

# Partial counts are shuffled in stripes of _STRIPE_SIZE buckets, then tree-aggregated in groups of
# _TASKS_PER_GROUP tasks.
_STRIPE_SIZE = 2048
_TASKS_PER_GROUP = 1000

_STRIPE_SCHEMA = "label string, stripe int, counts binary"


def count_buckets(
    docs_df: DataFrame,
    label: Column,
    bucket_fn: Callable[[str], Iterable[np.ndarray]],
    bits: int,
) -> dict[str, np.ndarray]:
    """Return a histogram of ``2 ** bits`` buckets for each label, keyed by the label as a string.

    A label is omitted if ``bucket_fn`` yields no arrays for any of its documents.
    """

    def count_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for label_value, label_rows in groupby(rows, key=lambda row: row[0]):
            counts = np.zeros(1 << bits, np.int64)
            has_buckets = False
            for _, text in label_rows:
                for buckets in bucket_fn(text.decode(errors="replace")):
                    np.add.at(counts, buckets.ravel(), 1)
                    has_buckets = True
            for stripe, stripe_counts in enumerate(counts.reshape(-1, _STRIPE_SIZE)):
                if stripe_counts.any() or (has_buckets and stripe == 0):
                    yield label_value, stripe, stripe_counts.tobytes()

    texts_df = docs_df.select(
        label.cast("string").alias("label"), text_or_empty().cast("binary")
    )
    # Sort by label so that each task holds only one label's counts in memory at a time.
    stripes_df = map_partition_rows(
        repartition_if_small(texts_df).sortWithinPartitions("label"),
        count_partition,
        _STRIPE_SCHEMA,
    )
    for group in (floor(spark_partition_id() / _TASKS_PER_GROUP), lit(0)):
        keys = ["group", "label", "stripe"]
        shuffled_df = stripes_df.select(group.alias("group"), "*").repartition(*keys)
        stripes_df = map_partition_rows(
            shuffled_df.sortWithinPartitions(*keys), _sum_stripes, _STRIPE_SCHEMA
        )

    totals = defaultdict(lambda: np.zeros(1 << bits, np.int64))
    for label_value, stripe, counts in stripes_df.collect():
        totals[label_value].reshape(-1, _STRIPE_SIZE)[stripe] = np.frombuffer(
            counts, np.int64
        )
    return dict(totals)


def _sum_stripes(rows: Iterator[tuple]) -> Iterator[tuple]:
    for (_, label, stripe), stripe_rows in groupby(rows, key=lambda row: row[:3]):
        yield label, stripe, sum(
            np.frombuffer(row[3], np.int64) for row in stripe_rows
        ).tobytes()
