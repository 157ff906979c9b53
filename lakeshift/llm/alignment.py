"""Pairwise sequence alignment helpers that run on executors."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence

import numpy as np

# Number of unmatched items in the shorter sequence that the initial band allows.
_FIRST_SPARE = 256


def patience_matches(
    a: Sequence[Hashable], b: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the ascending index pairs (i, j) where patience diff aligns ``a[i]`` with ``b[j]``.

    The common prefix and suffix are matched first. The longest increasing subsequence of items
    that are unique in both sequences then splits the rest into gaps, which are aligned the same
    way. If a gap shares only repeated items, they are paired by occurrence number.
    """
    matches, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        i, a_end, j, b_end = gaps.pop()
        while i < a_end and j < b_end and a[i] == b[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < a_end and j < b_end and a[a_end - 1] == b[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if i == a_end or j == b_end:
            continue
        anchors = [
            (i + x, j + y)
            for x, y in _longest_increasing_subsequence(
                _find_anchors(a[i:a_end], b[j:b_end])
            )
        ]
        for x, y in anchors:
            gaps.append((i, x, j, y))
            i, j = x + 1, y + 1
        if anchors:
            gaps.append((i, a_end, j, b_end))
        matches += anchors
    return sorted(matches)


def _index_occurrences(items: Sequence[Hashable]) -> dict[tuple[Hashable, int], int]:
    """Map each (item, 1-based occurrence number) to its index."""
    counts, positions = Counter(), {}
    for index, item in enumerate(items):
        counts[item] += 1
        positions[item, counts[item]] = index
    return positions


def _find_anchors(
    a: Sequence[Hashable], b: Sequence[Hashable]
) -> list[tuple[int, int]]:
    positions_a = _index_occurrences(a)
    positions_b = _index_occurrences(b)
    common = [
        (index, positions_b[key])
        for key, index in positions_a.items()
        if key in positions_b
    ]
    unique = [
        (i, j)
        for i, j in common
        if (a[i], 2) not in positions_a and (a[i], 2) not in positions_b
    ]
    return unique or common


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    tops, piles = [], []
    for pair in pairs:
        pile = bisect_left(tops, pair[1])
        tops[pile : pile + 1] = [pair[1]]
        piles[pile : pile + 1] = [(pair, piles[pile - 1] if pile else None)]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def has_common_subsequence(a: np.ndarray, b: np.ndarray, needed: int) -> bool:
    """Return whether ``a`` and ``b`` have a common subsequence of at least ``needed`` items.

    Items missing from the other sequence, and the common prefix and suffix, are stripped first.
    This never changes the result, and leaves little work for the banded alignment when the inputs
    are near-duplicates. The band starts narrow and is widened only if the alignment fails.
    """
    a, b = a[is_in(a, b)], b[is_in(b, a)]
    if min(len(a), len(b)) < needed:
        return False
    for _ in ("start", "end"):
        min_len = min(len(a), len(b))
        prefix_len = np.append(a[:min_len] != b[:min_len], True).argmax()
        a = a[prefix_len:][::-1]
        b = b[prefix_len:][::-1]
        needed = needed - prefix_len
    min_len, slack = min(len(a), len(b)), _FIRST_SPARE
    while needed > 0 and min_len - slack > needed:
        if _aligns_in_band(a, b, min_len - slack):
            return True
        slack *= 4
    return needed <= 0 or _aligns_in_band(a, b, needed)


def is_in(items: np.ndarray, others: np.ndarray) -> np.ndarray:
    sorted_others = np.sort(others)
    return np.searchsorted(sorted_others, items, "right") > np.searchsorted(
        sorted_others, items, "left"
    )


def _aligns_in_band(a: np.ndarray, b: np.ndarray, needed: int) -> bool:
    """Check for ``needed`` matches, filling only the LCS diagonals such an alignment can reach."""
    slack_a = len(a) - needed
    slack_b = len(b) - needed
    lcs_lengths = np.zeros(len(b) + 1, np.int32)
    for row, item in enumerate(a):
        low = max(row - slack_a, 0)
        high = min(row + slack_b + 1, len(b))
        diagonal = lcs_lengths[low:high] + (b[low:high] == item)
        cells = lcs_lengths[low + 1 : high + 1]
        np.maximum.accumulate(np.maximum(diagonal, cells), out=cells)
        if cells[-1] >= needed:
            return True
        if row + 1 - cells[-1] > slack_a:
            break
    return False
