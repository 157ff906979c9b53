"""NumPy text helpers for executor tasks: code points, word hashes and character n-gram hashes.

A *word* is a run of letters, marks and digits, or one character of a script written without spaces.
"""

import sys
from collections.abc import Iterator

import numpy as np
import regex

# Regex character classes, valid in both Python and Java. The second covers kana and Han.
WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"
UNSPACED_CHARACTERS = r"ぁ-ゖァ-ヺ㐀-䶿一-鿿"

# Long texts are processed in windows of about this many characters to bound memory use.
WINDOW_SIZE = 1 << 18

_ALL_CHARACTERS = (
    np.arange(sys.maxunicode + 1, dtype="<u4")
    .tobytes()
    .decode("utf-32-le", "surrogatepass")
)
_WORD_END_PATTERN = regex.compile(f"[^{WORD_CHARACTERS}]|[{UNSPACED_CHARACTERS}]")


def build_character_class_table(*char_classes: str) -> np.ndarray:
    """Map each code point to the 1-based index of the last class that contains it, or 0."""
    table = np.zeros(len(_ALL_CHARACTERS), np.uint8)
    for class_id, char_class in enumerate(char_classes, 1):
        for run in regex.finditer(f"[{char_class}]+", _ALL_CHARACTERS):
            table[run.start() : run.end()] = class_id
    return table


_WORD_KINDS = build_character_class_table(WORD_CHARACTERS, UNSPACED_CHARACTERS)
_JOINING = 1


def iter_windows(text: str) -> Iterator[str]:
    """Yield the text in windows that end at word boundaries. Empty text yields nothing."""
    start = 0
    while start < len(text):
        boundary = _WORD_END_PATTERN.search(text, start + WINDOW_SIZE)
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_words(codepoints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and start offset of each word."""
    class_ids = _WORD_KINDS.take(codepoints)
    is_word_char = class_ids != 0
    is_joining = class_ids == _JOINING
    is_word_start = is_word_char.copy()
    is_word_start[1:] &= ~(is_joining[1:] & is_joining[:-1])
    starts = np.flatnonzero(is_word_start)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    positions = np.arange(len(codepoints))
    offsets = positions - np.maximum.accumulate(positions * is_word_start)
    char_hashes = mix64((offsets << 21 | codepoints).view(np.uint64)) * is_word_char
    return np.add.reduceat(char_hashes, starts), starts


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the 64-bit hash of each ``width``-word shingle. Shorter input forms one shingle."""
    width = min(width, len(word_hashes))
    num_shingles = len(word_hashes) - width + 1
    hashes = word_hashes[:num_shingles].astype(np.uint64)
    for offset in range(1, width):
        hashes = (
            hashes * 0x9E3779B97F4A7C15 + word_hashes[offset : offset + num_shingles]
        )
    return mix64(hashes)


def ngram_buckets(codepoints: np.ndarray, orders: range, bits: int) -> np.ndarray:
    """Return the hash bucket of each n-gram, indexed by n-gram order and start position.

    N-grams that extend past the end are padded with spaces.
    """
    padded = np.concatenate([codepoints, np.full(orders[-1], ord(" "), np.uint32)])
    hashes = np.ones(len(codepoints), np.uint32)
    buckets = np.empty((len(orders), len(codepoints)), np.uint32)
    for order in range(1, orders[-1] + 1):
        hashes = (
            hashes ^ (hashes >> 15) ^ padded[order - 1 :][: len(codepoints)]
        ) * 0x9E3779B1
        if order in orders:
            np.right_shift(hashes, 32 - bits, out=buckets[orders.index(order)])
    return buckets


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on short arrays."""
    sorted_values = np.sort(values, axis=None)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def occurrence_numbers(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each value."""
    prior_counts = np.zeros(len(values), np.uint64)
    if len(distinct(values)) < len(values):
        sort_indices = np.argsort(values, kind="stable")
        sorted_values = values[sort_indices]
        prior_counts[sort_indices] = np.arange(len(values)) - np.searchsorted(
            sorted_values, sorted_values
        )
    return prior_counts
