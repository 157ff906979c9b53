"""Compare blocks of near-duplicate candidates within tasks. Block sizes are bounded upstream."""

from collections.abc import Iterator
from itertools import groupby

import numpy as np

from lakeshift.llm.characters import distinct
from lakeshift.llm.order_minhash import OrderMinHash, label_occurrences, unpack_words

_WORDS_PER_PRODUCT = 2048


def with_centralities(method: OrderMinHash, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Map (block, node, sketch, words), sorted by block, to (node, sketch, words, centrality)."""
    for _, block_rows in groupby(rows, key=lambda row: row[0]):
        _, nodes, sketches, words = zip(*block_rows)
        shingle_sets = [label_occurrences(method.shingles(packed)) for packed in words]
        lengths = np.array([len(shingles) for shingles in shingle_sets])
        unique_result = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        shared_counts = np.add.reduceat(
            unique_result[2][unique_result[1]] - 1, np.cumsum(lengths) - lengths
        )
        centralities = shared_counts / (lengths * len(shingle_sets) + lengths.sum())
        yield from zip(nodes, sketches, words, centralities.tolist())


def tile_links(method: OrderMinHash, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield enough (root, root) edges to connect the near-duplicates.

    Input rows are (tile, block, root, sketch, words), sorted by tile. A tile identifies a bucket,
    its hash table, and two of its blocks.
    """
    for (_, table_index, left_block, right_block), tile_rows in groupby(
        rows, key=lambda row: row[0]
    ):
        _, blocks, roots, sketches, words = zip(*tile_rows)
        left, right = (
            np.flatnonzero(np.array(blocks) == block)
            for block in (left_block, right_block)
        )
        components = np.unique(np.array(roots, object), return_inverse=True)[1]
        candidate_mask = components[left, None] != components[right]
        if left_block == right_block:
            candidate_mask &= left[:, None] < right
        # A pair that collides in several buckets is only compared in the first one.
        for table_hashes in np.array(sketches).T[:table_index]:
            candidate_mask &= table_hashes[left, None] != table_hashes[right]
        if not candidate_mask.any():
            continue
        word_sets = [label_occurrences(unpack_words(packed)) for packed in words]
        lengths = np.array([len(word_set) for word_set in word_sets])
        overlaps = _compute_intersection_sizes(
            *([word_sets[index] for index in side] for side in (left, right))
        )
        candidate_mask &= overlaps >= method.needed(
            lengths[left, None] + lengths[right]
        )
        for i, row_mask in zip(left, candidate_mask):
            for j in right[row_mask & (components[right] != components[i])]:
                if components[i] != components[j] and method.are_near(
                    words[i], words[j]
                ):
                    components[components == components[j]] = components[i]
                    yield roots[i], roots[j]


def _compute_intersection_sizes(
    left: list[np.ndarray], right: list[np.ndarray]
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    values = [np.concatenate(side) for side in (left, right)]
    common_values = np.intersect1d(*map(distinct, values), assume_unique=True)
    overlaps = np.zeros((len(left), len(right)))

    def iter_indicator_chunks(
        sets: list[np.ndarray], flat_values: np.ndarray
    ) -> Iterator[np.ndarray]:
        order = np.argsort(flat_values)
        order = order[np.isin(flat_values[order], common_values)]
        row_indices = np.repeat(
            np.arange(len(sets)), [len(members) for members in sets]
        )[order]
        col_indices = np.searchsorted(common_values, flat_values[order])
        for start in range(0, len(common_values), _WORDS_PER_PRODUCT):
            width = min(_WORDS_PER_PRODUCT, len(common_values) - start)
            chunk_slice = slice(*np.searchsorted(col_indices, [start, start + width]))
            chunk = np.zeros((len(sets), width), np.float32)
            chunk[row_indices[chunk_slice], col_indices[chunk_slice] - start] = 1
            yield chunk

    for left_chunk, right_chunk in zip(
        iter_indicator_chunks(left, values[0]), iter_indicator_chunks(right, values[1])
    ):
        overlaps += left_chunk @ right_chunk.T
    return overlaps
