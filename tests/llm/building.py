"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
PAGES_SCHEMA = "page_id bigint, url string, html string"

# Names that collide with the operators' internal temporary columns.
CLASHING_COLUMNS = (
    "doc",
    "row",
    "node",
    "root",
    "first",
    "size",
    "place",
    "words",
    "hash",
    "item",
    "label",
    "digest",
    "prefix",
    "page",
    "lines",
    "_fact",
    "_key",
    "_result",
    "_changed",
    "_winner",
    "_id",
)


def table(
    spark: SparkSession, rows: Iterable[tuple], ddl: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def assert_clashing_columns_intact(rows: list) -> None:
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def collect_multiset(rows: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, rows.select(*(columns or "*")).collect()))


def random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions to the text."""
    rng = random.Random(str(seed))
    words = text.split()
    for edit in range(num_edits):
        pos = rng.randrange(len(words))
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[pos : pos + num_removed] = random_text((seed, edit), num_added).split()
    return " ".join(words)


def lcs_length(a: list, b: list) -> int:
    """Return the longest common subsequence length using full (unbanded) dynamic programming."""
    row = [0] * (len(b) + 1)
    for item in a:
        prev_row, row = row, [0]
        for j, other in enumerate(b):
            row.append(
                prev_row[j] + 1 if item == other else max(row[-1], prev_row[j + 1])
            )
    return row[-1]
