"""In-task similarity join of two blocks of sets using signature trees. Spark bounds the block sizes.

The leaves of a tree are token bitmaps, one per set, sorted by set size. An internal node stores the
OR of its children's bitmaps and their size range. Two trees are traversed together, and a node pair
is pruned when its shared bits are too few for even its smallest sets to match. Every token found in
at least two sets gets its own bit, so the bound is exact at the leaves.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from lakeshift.llm.shingle_sets import JaccardRule

_FAN_OUT = 4
# Number of 64-bit bitmap words per batch of node pairs.
_WORD_BATCH_SIZE = 1 << 20
_MIXED_CLASS = -1


class Nodes(NamedTuple):
    """The nodes at one level of a tree."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    #: Maximum bit count of any single set in the subtree.
    most_bits: np.ndarray
    #: Class (cluster) id shared by all sets in the subtree, or ``_MIXED_CLASS`` if they differ.
    classes: np.ndarray

    def parents(self) -> "Nodes":
        starts = np.arange(0, len(self.bitmaps), _FAN_OUT)
        min_class, max_class = (
            ufunc.reduceat(self.classes, starts) for ufunc in (np.minimum, np.maximum)
        )
        return Nodes(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
            np.maximum.reduceat(self.most_bits, starts),
            np.where(min_class == max_class, min_class, _MIXED_CLASS),
        )


def build_leaves(sets: Sequence[np.ndarray], classes: np.ndarray) -> Nodes:
    sizes = np.array([len(tokens) for tokens in sets])
    _, token_ids, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    shared_mask = is_shared[token_ids]
    set_ids = np.arange(len(sets)).repeat(sizes)[shared_mask]
    bit_positions = (np.cumsum(is_shared) - 1)[token_ids[shared_mask]].astype(np.uint64)
    width = int(is_shared.sum()) // 64 + 1
    bitmaps = np.zeros(len(sets) * width, np.uint64)
    np.add.at(
        bitmaps,
        set_ids * width + (bit_positions // 64).astype(np.int64),
        1 << bit_positions % 64,
    )
    bit_counts = np.bincount(set_ids, minlength=len(sets))
    return Nodes(bitmaps.reshape(-1, width), sizes, sizes, bit_counts, classes)


class SignatureTree:
    """A tree over the leaves indexed by ``members``. The last entry of ``levels`` is the root."""

    def __init__(self, leaves: Nodes, members: np.ndarray):
        self.members = members[np.argsort(leaves.smallest[members], kind="stable")]
        self.levels = [Nodes(*(column[self.members] for column in leaves))]
        # Use the total leaf count so that trees built from the same leaves have equal height.
        while _FAN_OUT ** (len(self.levels) - 1) < len(leaves.classes):
            self.levels.append(self.levels[-1].parents())


def _may_link(
    rule: JaccardRule, a: Nodes, b: Nodes, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    shared_bits = np.bitwise_count(a.bitmaps[i] & b.bitmaps[j]).sum(
        axis=1, dtype=np.int64
    )
    overlap_bounds = (
        shared_bits,
        a.most_bits[i],
        b.most_bits[j],
        a.largest[i],
        b.largest[j],
    )
    connected = (a.classes[i] == b.classes[j]) & (a.classes[i] != _MIXED_CLASS)
    return (
        rule.reaches(np.minimum.reduce(overlap_bounds), a.smallest[i] + b.smallest[j])
        & ~connected
    )


def iter_similar_pairs(
    rule: JaccardRule, left: SignatureTree, right: SignatureTree
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of matching leaf pairs from different classes by depth-first dual traversal."""
    batch_size = max(_WORD_BATCH_SIZE // left.levels[0].bitmaps.shape[1], 1)
    left_offsets, right_offsets = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    stack = [(len(left.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, i, j = stack.pop()
        if len(i) > batch_size:
            stack.append((level, i[batch_size:], j[batch_size:]))
            i, j = i[:batch_size], j[:batch_size]
        a, b = left.levels[level], right.levels[level]
        is_valid = (
            (i < len(a.classes))
            & (j < len(b.classes))
            & ((i <= j) | (left is not right))
        )
        i, j = i[is_valid], j[is_valid]
        is_candidate = _may_link(rule, a, b, i, j)
        i = i[is_candidate, None]
        j = j[is_candidate, None]
        if level == 0:
            yield left.members[i.ravel()], right.members[j.ravel()]
        elif len(i):
            children = (i * _FAN_OUT + left_offsets).ravel(), (
                j * _FAN_OUT + right_offsets
            ).ravel()
            stack.append((level - 1, *children))


def tile_links(rule: JaccardRule, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield enough (class, class) edges to connect all matching sets.

    Input rows are (tile, side, class, tokens), sorted by tile. A tile has two sides, or a single
    side that is self-joined.
    """
    for _, tile_rows in groupby(rows, itemgetter(0)):
        _, sides, labels, packed_sets = zip(*tile_rows)
        unique_labels, classes = np.unique(labels, return_inverse=True)
        if len(unique_labels) == 1:
            continue
        leaves = build_leaves(
            [np.frombuffer(tokens, "<u8") for tokens in packed_sets], classes
        )
        sides = np.array(sides)
        trees = [
            SignatureTree(leaves, np.flatnonzero(sides == side)) for side in set(sides)
        ]
        roots = np.arange(len(unique_labels))
        for pair_batch in iter_similar_pairs(rule, trees[0], trees[-1]):
            roots = _union_classes(
                roots, *(classes[leaf_ids] for leaf_ids in pair_batch)
            )
        is_merged = roots != np.arange(len(unique_labels))
        yield from zip(
            unique_labels[is_merged].tolist(), unique_labels[roots[is_merged]].tolist()
        )


def _union_classes(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union ``a`` with ``b`` elementwise and return each class's root (smallest connected class)."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
