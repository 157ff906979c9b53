"""Remove blocks of lines that a document shares with an earlier document.

A *block* is a contiguous run of lines that reaches a minimum length or spans a whole document. It
is removed if any earlier document contains it, regardless of its position there or its frequency.

1. Lines are hashed, and those unique to one document are filtered out.
2. Every block is covered by *seeds*: blocks that would be too short without their first line, or
   without their last. A document is paired with the first document that contains each of its seeds.
   Every duplicate block thus has a source, and the pair count is linear in the number of lines.
3. Each pair receives only the line ranges covered by its own seeds, so the shuffle size is also
   linear in the number of lines, however many sources a document has.
4. These ranges are aligned by patience diff. A diff preserves order and matches each line once, so
   it is rerun on the unmatched ranges, in smaller batches if many remain.
5. Only the blocks that a diff has aligned are deleted from the later document.

The first document that contains a line always keeps it. Lines are split on LF and trimmed before
comparison. Blank lines neither match nor break a block, and are only removed from inside one.
Repeats within a document are kept unless an earlier document has the block. A null text stays null,
and duplicate rows all get the same result. Very long texts are not truncated, and an empty input
gives an empty result.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from lakeshift.llm.alignment import patience_matches
from lakeshift.llm.documents import (
    KEY_TYPE,
    annotate,
    document_key,
    doc_id_from_key,
    unique_column_name,
)
from lakeshift.llm.grouping import with_group_totals
from lakeshift.llm.tasks import map_partition_rows
from lakeshift.workspace import materialize

_TRIM_CHARS = " \t\r\f\v"


@dataclass(frozen=True)
class BlockDedupConfig:
    # Minimum block length in characters, regardless of how many documents contain the block.
    block_chars: int = 40


def remove_duplicate_blocks(
    docs: DataFrame, rules: BlockDedupConfig = BlockDedupConfig()
) -> DataFrame:
    """Remove duplicate blocks from ``text`` and add lines_deleted and deleted_blocks to every row.

    A block is (first_line, last_line, source_id), with 0-based line numbers in the original text.
    """
    return annotate(
        docs,
        _find_lines_to_delete(docs, rules),
        lambda deletion: {
            "text": _remove_deleted_lines(deletion),
            "lines_deleted": coalesce(array_size(deletion["numbers"]), lit(0)),
            "deleted_blocks": coalesce(deletion["blocks"], array()),
        },
    )


def deduplicate_text_blocks(
    docs: DataFrame,
    rules: BlockDedupConfig = BlockDedupConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Remove duplicate blocks from ``text`` and drop rows that become blank, keeping the columns.

    For modified texts, ``length_column`` is updated to the new character count.
    """
    changed_column = unique_column_name(docs, "_changed")
    cleaned = annotate(
        docs,
        _find_lines_to_delete(docs, rules),
        lambda deletion: {
            "text": _remove_deleted_lines(deletion),
            changed_column: deletion.isNotNull(),
        },
    )
    if length_column:
        length = when(col(changed_column), F.length("text")).otherwise(
            col(length_column)
        )
        cleaned = cleaned.withColumn(length_column, length)
    return cleaned.filter(~col(changed_column) | col("text").rlike(r"\S")).drop(
        changed_column
    )


def _find_lines_to_delete(docs: DataFrame, rules: BlockDedupConfig) -> DataFrame:
    """Return (doc, blocks, numbers) per affected document; ``numbers`` are the lines to delete."""
    block = struct(
        "first_line", "last_line", doc_id_from_key(col("source")).alias("source_id")
    )
    line_ranges = transform(
        "blocks", lambda block: sequence(block.first_line, block.last_line)
    )
    return (
        _find_duplicate_blocks(docs, rules)
        .groupBy("doc")
        .agg(sort_array(collect_list(block)).alias("blocks"))
        .withColumn("numbers", array_distinct(flatten(line_ranges)))
    )


def _find_duplicate_blocks(docs: DataFrame, rules: BlockDedupConfig) -> DataFrame:
    """Return (doc, source, first_line, last_line) for each block to delete. Blocks may overlap."""
    lines = collect_list(struct("digest", "chars", "at")).alias("lines")
    shared_lines = materialize(
        _find_shared_lines(docs).groupBy("doc", "n_lines").agg(lines)
    )
    return map_partition_rows(
        shared_lines.join(_find_seed_matches(shared_lines, rules).hint("merge"), "doc"),
        partial(_iter_aligned_blocks, rules),
        f"doc {KEY_TYPE}, source {KEY_TYPE}, first_line int, last_line int",
    )


def _remove_deleted_lines(deletion: Column) -> Column:
    """Return the text without the deleted lines. The outer transform avoids repeating the split."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = array_except(
            sequence(lit(0), size(lines) - 1), deletion["numbers"]
        )
        return concat_ws(
            "\n", transform(remaining_numbers, lambda number: lines[number])
        )

    cleaned_text = array_join(
        transform(array(split("text", "\n")), join_remaining_lines), ""
    )
    return when(deletion.isNull(), col("text")).otherwise(cleaned_text)


def _find_shared_lines(docs: DataFrame) -> DataFrame:
    """Return (doc, n_lines, digest, chars, at) for lines that appear in more than one document.

    ``at`` lists the line's occurrences in the document, each with its line ``number`` and its
    index, ``place``, among the ``n_lines`` non-blank lines.
    """

    def to_line_struct(line: Column, number: Column) -> Column:
        digest = unhex(md5(line))
        chars = F.length(line)
        return struct(
            number.alias("number"), digest.alias("digest"), chars.alias("chars")
        )

    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(_TRIM_CHARS)))
    non_blank = F.filter(
        transform(trimmed, to_line_struct), lambda line: line.chars > 0
    )
    lines = materialize(
        docs.select(
            document_key().alias("doc"), explode(array(non_blank)).alias("lines")
        )
        .withColumn("n_lines", size("lines"))
        .select("doc", "n_lines", posexplode("lines").alias("place", "line"))
        .groupBy("doc", "n_lines", "line.digest", "line.chars")
        .agg(collect_set(struct("place", "line.number")).alias("at"))
    )
    with_counts = with_group_totals(lines, ["digest"], holders=count("*"))
    return with_counts.filter(col("holders") > 1).drop("holders")


def _find_seed_matches(shared_lines: DataFrame, rules: BlockDedupConfig) -> DataFrame:
    """Return (doc, seeds): the seeds found in an earlier document, with their first occurrence."""
    runs = map_partition_rows(
        shared_lines,
        partial(_iter_run_hashes, rules),
        f"doc {KEY_TYPE}, digest binary, length int, starts array<int>, is_seed boolean",
    )
    first_occurrence = F.min(struct("doc", col("starts")[0].alias("start")))
    return (
        with_group_totals(materialize(runs), ["digest"], first=first_occurrence)
        .filter(col("is_seed") & (col("first.doc") < col("doc")))
        .groupBy("doc")
        .agg(collect_list(struct("first", "length", "starts")).alias("seeds"))
    )


class _LineOccurrence(NamedTuple):
    place: int
    number: int
    digest: bytes
    chars: int


class _SeedMatch(NamedTuple):
    """A run of lines in the later document, and its start position in the source document."""

    lines: list[_LineOccurrence]
    source_place: int


def _sort_occurrences(lines: list[dict]) -> list[_LineOccurrence]:
    return sorted(
        _LineOccurrence(
            occurrence["place"], occurrence["number"], line["digest"], line["chars"]
        )
        for line in lines
        for occurrence in line["at"]
    )


def _hash_run(run: list[_LineOccurrence]) -> bytes:
    return hashlib.md5(
        b"".join(line.digest for line in run), usedforsecurity=False
    ).digest()


def _is_block(
    rules: BlockDedupConfig, n_lines: int, run: list[_LineOccurrence]
) -> bool:
    return sum(line.chars for line in run) >= rules.block_chars or len(run) == n_lines


def _iter_candidate_runs(
    rules: BlockDedupConfig, lines: list[_LineOccurrence]
) -> Iterator[list[_LineOccurrence]]:
    """Yield the seeds and all shorter runs, since any of those may match a whole later document."""
    for start, first_line in enumerate(lines):
        yield [first_line]
        chars = first_line.chars
        for end in range(start + 1, len(lines)):
            last_line = lines[end]
            chars += last_line.chars
            has_gap = last_line.place - first_line.place != end - start
            if (
                has_gap
                or chars - max(first_line.chars, last_line.chars) >= rules.block_chars
            ):
                break
            yield lines[start : end + 1]


def _iter_run_hashes(rules: BlockDedupConfig, docs: Iterator[tuple]) -> Iterator[tuple]:
    for doc, n_lines, lines in docs:
        starts_by_run = defaultdict(list)
        for run in _iter_candidate_runs(rules, _sort_occurrences(lines)):
            starts_by_run[
                _hash_run(run), len(run), _is_block(rules, n_lines, run)
            ].append(run[0].place)
        for (digest, length, is_seed), starts in starts_by_run.items():
            yield doc, digest, length, starts, is_seed


def _iter_patience_diff_runs(
    seeds: list[_SeedMatch],
) -> Iterator[list[_LineOccurrence]]:
    """Align the seeds' lines by patience diff and yield the runs contiguous in both documents."""
    target_lines = sorted({line for seed in seeds for line in seed.lines})
    source_lines = sorted(
        {
            (position, line.digest)
            for lines, start in seeds
            for position, line in enumerate(lines, start)
        }
    )
    matches = patience_matches(
        [line.digest for line in target_lines], [digest for _, digest in source_lines]
    )
    # Gaps and islands: within a contiguous run, each position minus the match index is constant.
    keyed_matches = [
        (
            (target_lines[i].place - match_index, source_lines[j][0] - match_index),
            target_lines[i],
        )
        for match_index, (i, j) in enumerate(matches)
    ]
    for _, run in groupby(keyed_matches, key=lambda match: match[0]):
        yield [line for _, line in run]


def _iter_pair_blocks(
    is_block: Callable[[list[_LineOccurrence]], bool], seeds: list[_SeedMatch]
) -> Iterator[list[_LineOccurrence]]:
    """Yield a pair's aligned blocks. Halving each retry keeps even shuffled text near linear."""
    aligned_lines, stack = set(), [sorted(seeds)]
    while stack:
        batch = [
            seed for seed in stack.pop() if not aligned_lines.issuperset(seed.lines)
        ]
        for block in filter(is_block, _iter_patience_diff_runs(batch)):
            aligned_lines.update(block)
            yield block
        unmatched = [seed for seed in batch if not aligned_lines.issuperset(seed.lines)]
        if len(batch) > 1:
            stack += reversed(list(batched(unmatched, (len(batch) + 1) // 2)))


def _iter_aligned_blocks(
    rules: BlockDedupConfig, docs: Iterator[tuple]
) -> Iterator[tuple]:
    for doc, n_lines, lines, seeds in docs:
        by_position, by_source = {
            line.place: line for line in _sort_occurrences(lines)
        }, defaultdict(list)
        for seed in seeds:
            source, source_start = seed["first"].values()
            for start in seed["starts"]:
                run = [
                    by_position[position]
                    for position in range(start, start + seed["length"])
                ]
                by_source[tuple(source.values())].append(_SeedMatch(run, source_start))
        for source, source_seeds in by_source.items():
            for block in _iter_pair_blocks(
                partial(_is_block, rules, n_lines), source_seeds
            ):
                yield doc, source, block[0].number, block[-1].number
