"""Finding benchmark items (item_id, text) inside documents, in DataFrame operations only.

The *containment* of an item in a document is the share of the item's distinct word shingles that
the document has too. Case and punctuation don't count. A short item in a long document has almost
no Jaccard similarity to it, so sketches of one fixed length would miss it. The MinHash search is
therefore partitioned by size:

1. Items are partitioned by their number of shingles, in powers of two. Each partition has its own
   length of bottom-k sketch: a little more than the shingles that its largest item may lack.
   Shingles that several items share, such as a common prompt, rank last.
2. A document's sketch is its minimum hashes, up to the greatest that any partition small enough to
   fit into it has sketched. So it grows with the document.
3. Sketches meet in an equi-join. A pair is a candidate unless more of the item's sketch is missing
   than the threshold allows of the whole item. No pair that reaches the threshold is lost.
4. Only the candidates' texts are read again, and their shingles compared as text.

An item with fewer words than a shingle is one shingle of its own length, and is found wherever its
words stand in a row. So a stray common word in a benchmark matches most of a corpus; those who
want a minimum length can set such items aside with :func:`split_short_items`.

Null texts and texts without words match nothing, and neither does anything in an empty benchmark.
Repeated items count once, and repeated documents all get the same result. Very long texts are
searched whole. An empty table of documents gives an empty result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from lakeshift.errors import InvalidSettingsError
from lakeshift.llm.characters import UNSPACED_CHARACTERS, WORD_CHARACTERS
from lakeshift.llm.documents import (
    annotate,
    document_key,
    doc_id_from_key,
    filter_by_keys,
    text_or_empty,
)
from lakeshift.llm.grouping import with_group_totals
from lakeshift.operators.joins import lookup_join
from lakeshift.operators.sizing import repartition_if_small
from lakeshift.workspace import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# A sketch has this many values more than its item may lack, so one common phrase isn't enough.
_MIN_HITS = 2

_WORD_PATTERN = (
    f"[{WORD_CHARACTERS}&&[^{UNSPACED_CHARACTERS}]]+|[{UNSPACED_CHARACTERS}]"
)


def split_short_items(
    items: DataFrame, least_words: int
) -> tuple[DataFrame, DataFrame]:
    """The items that have at least so many words, and the others."""
    is_long = F.size(_tokenize_words()) >= least_words
    return items.filter(is_long), items.filter(~is_long)


def find_items(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """(doc_id, item_id, containment) for each document and each item that it contains."""
    found = _find_matches(docs, items, threshold, width)
    return found.select(
        doc_id_from_key(col("doc")).alias("doc_id"), "item_id", "containment"
    )


def mark_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add contaminated, n_items, and the best item's item_id and containment to every row.

    Of equally contained items the smallest id is named. A clean row has no item and containment 0.
    """
    best = F.min(struct((-col("containment")).alias("rank"), "item_id", "containment"))
    facts = (
        _find_matches(docs, items, threshold, width)
        .groupBy("doc")
        .agg(count("*").alias("n_items"), best.alias("best"))
    )
    return annotate(
        docs,
        facts,
        lambda fact: {
            "contaminated": fact.isNotNull(),
            "n_items": coalesce(fact["n_items"], lit(0)),
            "item_id": fact["best"]["item_id"],
            "containment": coalesce(fact["best"]["containment"], lit(0.0)),
        },
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """The rows that contain no item, unchanged."""
    found = _find_matches(docs, items, threshold, width)
    return filter_by_keys(docs, found.select("doc").distinct(), "left_anti")


def drop_contaminated_after_edits(
    docs: DataFrame,
    originals: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """The rows that contain no item, and no shingle of an item that their original contained.

    An edit can leave too little of an item to reach the threshold. A row that ``originals`` lacks
    counts as edited, and stems from the rows there that have its id.
    """
    texts, uncut = (rows.select("doc_id", "text") for rows in (docs, originals))
    key = document_key().alias("doc")
    edited = materialize(texts.select(key).subtract(uncut.select(key).hint("merge")))
    found = _find_matches(
        uncut.union(filter_by_keys(texts, edited)), items, threshold, width
    )
    contained = found.select(col("doc.id").alias("id"), "item").distinct()
    inherited = edited.join(contained.hint("merge"), col("doc.id") == col("id"))
    sets, widths = _build_item_shingle_sets(_fingerprint_items(items, width))
    remains = _compute_containment(
        texts, materialize(inherited.select("doc", "item")), sets, widths
    )
    leaks = (
        found.select("doc")
        .union(remains.filter("containment > 0").select("doc"))
        .distinct()
    )
    return filter_by_keys(docs, leaks, "left_anti")


def _tokenize_words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(_WORD_PATTERN), 0)


def _with_words(rows: DataFrame, key: Column | str) -> DataFrame:
    """(key, words). Coming from a generator, the words can't be inlined into every shingle."""
    return rows.select(key, explode(array(_tokenize_words())).alias("words")).filter(
        F.size("words") > 0
    )


def _build_shingles(widths: Sequence[int]) -> Column:
    """The runs of words of each width. Fewer words than that are one run."""

    def runs(width: int) -> Column:
        starts = sequence(lit(1), greatest(F.size("words") - width + 1, lit(1)))
        return transform(starts, lambda start: F.slice("words", start, width))

    return runs(widths[0]) if len(widths) == 1 else concat(*map(runs, widths))


def _shingles_to_strings(shingles: Column) -> Column:
    return transform(shingles, lambda shingle: concat_ws(" ", shingle))


def _max_missing_shingles(size: Column, threshold: float) -> Column:
    return floor(size * (1 - threshold) + 1e-6).cast("int")


def _find_matches(
    docs: DataFrame, items: DataFrame, threshold: float, width: int
) -> DataFrame:
    if not 0 < threshold <= 1 or width < 1:
        raise InvalidSettingsError(
            "the threshold must lie in (0, 1], and a shingle needs a word"
        )
    texts = docs.select("doc_id", "text")
    named = _fingerprint_items(items, width)
    sets, widths = _build_item_shingle_sets(named)
    candidates = materialize(
        _find_candidate_pairs(texts, _build_item_sketches(sets, threshold), widths)
    )
    verified = _compute_containment(texts, candidates, sets, widths)
    found = materialize(verified.filter(col("containment") >= threshold))
    return found.join(named.select("item", "item_id"), "item")


def _fingerprint_items(items: DataFrame, width: int) -> DataFrame:
    """(item_id, item, shingles, width), where ``item`` is a digest of the words."""
    return materialize(
        _with_words(items, "item_id")
        .select(
            "item_id",
            unhex(sha2(concat_ws(" ", "words"), 256)).alias("item"),
            array_distinct(_shingles_to_strings(_build_shingles([width]))).alias(
                "shingles"
            ),
            least(F.size("words"), lit(width)).alias("width"),
        )
        .dropDuplicates(["item_id", "item"])
    )


def _build_item_shingle_sets(named: DataFrame) -> tuple[DataFrame, list[int]]:
    """The distinct (item, shingles), and the few widths at which documents must be shingled."""
    widths = sorted(width for (width,) in named.select("width").distinct().collect())
    return named.select("item", "shingles").dropDuplicates(["item"]), widths or [1]


def _build_item_sketches(sets: DataFrame, threshold: float) -> DataFrame:
    """(item, partition, least_shared, least_hits, hash), a row for each value of each sketch."""
    shingles = sets.select(
        "item", F.size("shingles").alias("size"), explode("shingles")
    )
    hashed = shingles.select("item", "size", xxhash64(split("col", " ")).alias("hash"))
    counted = with_group_totals(materialize(hashed), ["hash"], holders=count("*"))
    rank = row_number().over(Window.partitionBy("item").orderBy("holders", "hash"))
    size = col("size")
    partition = ceil(log2(size))
    length = least(
        size, _max_missing_shingles(F.pow(2, partition), threshold) + _MIN_HITS
    )
    return materialize(
        counted.withColumn("rank", rank)
        .filter(col("rank") <= length)
        .select(
            "item",
            partition.alias("partition"),
            (size - _max_missing_shingles(size, threshold)).alias("least_shared"),
            (length - _max_missing_shingles(size, threshold)).alias("least_hits"),
            "hash",
        )
    )


def _find_candidate_pairs(
    texts: DataFrame, sketches: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """The (doc, item) whose sketches agree enough. Sizes are integers, so 32 partitions at most."""
    partitions = (
        sketches.groupBy("partition")
        .agg(F.min("least_shared"), F.max("hash"))
        .collect()
    )
    size = greatest(F.size("words") - max(widths) + 1, lit(1))
    ceilings = [
        when(size >= smallest, lit(ceiling)) for _, smallest, ceiling in partitions
    ]
    minima = (
        _with_words(repartition_if_small(texts), document_key().alias("doc"))
        .withColumn("ceiling", array_max(array(*ceilings).cast("array<bigint>")))
        .withColumn(
            "hash", explode(transform(_build_shingles(widths), lambda s: xxhash64(s)))
        )
        .filter(col("hash") <= col("ceiling"))
        .select("doc", "hash")
    )
    return (
        lookup_join(minima, sketches, ["hash"], spread_by="doc", mostly_misses=True)
        .groupBy("doc", "item", "least_hits")
        .agg(count_distinct("hash").alias("hits"))
        .filter(col("hits") >= col("least_hits"))
        .select("doc", "item")
    )


def _compute_containment(
    texts: DataFrame, candidates: DataFrame, sets: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """(doc, item, containment). A document is shingled once, however many items it may hold."""
    asked = lookup_join(candidates, sets, ["item"], spread_by="doc").select(
        "doc", "item", explode("shingles").alias("shingle")
    )
    wanted = asked.groupBy("doc").agg(collect_set("shingle").alias("wanted"))
    suspects = (
        filter_by_keys(texts, candidates.select("doc").distinct())
        .select(document_key().alias("doc"), "text")
        .dropDuplicates(["doc"])
    )
    shared = array_intersect(_shingles_to_strings(_build_shingles(widths)), "wanted")
    present = (
        _with_words(suspects, "doc")
        .join(wanted.hint("merge"), "doc")
        .select("doc", explode(shared).alias("shingle"), lit(True).alias("present"))
    )
    return (
        asked.join(present.hint("merge"), ["doc", "shingle"], "left")
        .groupBy("doc", "item")
        .agg((count("present") / count("*")).alias("containment"))
    )
