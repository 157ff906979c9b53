from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeshift.llm.alignment import has_common_subsequence, patience_matches
from tests.llm.building import lcs_length

SEQUENCES = st.lists(st.integers(0, 5), max_size=14)


@settings(max_examples=300, deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_banded_lcs_matches_full_dp(a, b):
    expected_length = lcs_length(a, b)
    for min_length in range(16):
        assert has_common_subsequence(np.array(a), np.array(b), min_length) == (
            min_length <= expected_length
        )


@settings(max_examples=300, deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_patience_matches_are_equal_and_in_order(a, b):
    matches = patience_matches(a, b)
    assert all(a[i] == b[j] for i, j in matches)
    assert all(i < k and j < m for (i, j), (k, m) in pairwise(matches))
    assert bool(matches) == bool(set(a) & set(b))


@settings(deadline=None, database=None)
@given(st.permutations(range(12)), st.permutations(range(4, 14)))
def test_patience_diff_is_optimal_without_duplicates(a, b):
    assert len(patience_matches(a, b)) == lcs_length(a, b)


def test_patience_diff_anchors_on_unique_lines_first():
    assert patience_matches("a}}}U", "bU}}}") == [(4, 1)]
