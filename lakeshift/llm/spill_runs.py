"""Spill and merge sorted, compressed runs of (id pair, document) records.

A *spill* holds a bounded number of documents, each identified by a local index, its *slot*. Records
are partitioned by the *radix* of their A id and sorted by A id, B id and slot. A run has two zstd
streams: *pairs*, the distinct pairs with their document counts, and *postings*, the documents that
contain them. Counting reads only the first, so a pair in every document costs one record per spill.
"""

import heapq
import struct
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import zstandard

from lakeshift.llm.token_links import ID_BITS

NUM_RADIXES = 64

_SLOT_BITS = 22
_RADIX_SHIFT = 2 * ID_BITS + _SLOT_BITS

# Fields: pair, document count, and maximum count of any pair with the same A id (0 until merged).
_PAIR_FORMAT = "<3q"
_BYTES_PER_READ = 2048 * struct.calcsize(_PAIR_FORMAT)


def _find_group_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each group of consecutive equal values."""
    is_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def compress_columns(columns: np.ndarray) -> bytes:
    """Compress a two-row integer array, byte-shuffled to group bytes of equal significance."""
    return zstandard.compress(
        columns.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def decompress_columns(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        8, -1
    )
    return byte_planes.T.copy().view("<i8").reshape(2, -1)


class SpillBuffer:
    """Buffers the records of the documents a task has read since its last spill."""

    def __init__(self):
        self.documents = self.records = 0
        self._keys, self._links = [], []

    def add(self, pairs: np.ndarray, doc_indices: np.ndarray, n_documents: int) -> None:
        """Add a batch of documents, given each link's pair and its document's index in the batch."""
        radixes = (pairs >> ID_BITS) % NUM_RADIXES
        slots = doc_indices.astype(np.uint64) + self.documents
        keys = np.sort(radixes << _RADIX_SHIFT | pairs << _SLOT_BITS | slots)
        starts = _find_group_starts(keys)
        self._keys.append(keys[starts])
        self._links.append(np.diff(starts, append=len(keys)).astype(np.uint32))
        self.documents += n_documents
        self.records += len(starts)

    def runs(self) -> Iterator[tuple[int, bytes, bytes]]:
        """Yield (radix, pairs, postings) for each non-empty radix partition."""
        boundaries = np.arange(1, NUM_RADIXES, dtype=np.uint64) << _RADIX_SHIFT
        split_points = [np.searchsorted(keys, boundaries) for keys in self._keys]
        by_radix = (
            zip(*map(np.split, column, split_points))
            for column in (self._keys, self._links)
        )
        for radix, chunks in enumerate(zip(*by_radix)):
            keys, link_counts = map(np.concatenate, chunks)
            if not len(keys):
                continue
            order = np.argsort(keys, kind="stable")
            keys = (keys[order] % (1 << _RADIX_SHIFT)).astype(np.int64)
            pairs = keys >> _SLOT_BITS
            slots = keys % (1 << _SLOT_BITS)
            starts = _find_group_starts(pairs)
            pair_columns = [
                pairs[starts],
                np.diff(starts, append=len(pairs)),
                np.zeros_like(starts),
            ]
            slot_deltas = np.diff(slots, prepend=0) % (1 << _SLOT_BITS)
            yield (
                radix,
                zstandard.compress(
                    np.column_stack(pair_columns).astype("<i8").tobytes(), 1
                ),
                compress_columns(np.stack([slot_deltas, link_counts[order]])),
            )


def read_pairs(run: bytes) -> Iterator[tuple[int, int, int]]:
    """Stream a run's pair records, decompressing one small chunk at a time."""
    with zstandard.ZstdDecompressor().stream_reader(run) as stream:
        while chunk := stream.read(_BYTES_PER_READ):
            yield from struct.iter_unpack(_PAIR_FORMAT, chunk)


def merge_pair_runs(runs: Iterable[bytes]) -> bytes:
    """Combine runs with a k-way heap merge, summing the counts of each pair.

    Pairs with the same A id are adjacent, so their maximum count is computed in the same pass.
    """
    merged = groupby(heapq.merge(*map(read_pairs, runs)), itemgetter(0))
    pair_counts = (
        (pair, sum(entry[1] for entry in entries)) for pair, entries in merged
    )
    compressor = zstandard.ZstdCompressor(1).compressobj()
    chunks = []
    for _, group in groupby(pair_counts, lambda entry: entry[0] >> ID_BITS):
        group_counts = list(group)
        max_count = max(doc_count for _, doc_count in group_counts)
        records = (
            struct.pack(_PAIR_FORMAT, *pair_count, max_count)
            for pair_count in group_counts
        )
        chunks.append(compressor.compress(b"".join(records)))
    return b"".join([*chunks, compressor.flush()])


def decode_pair_table(run: bytes) -> np.ndarray:
    """Decode a run into three rows: pairs, document counts and maximum counts."""
    content = zstandard.ZstdDecompressor().decompressobj().decompress(run)
    return np.frombuffer(content, "<i8").reshape(-1, 3).T.copy()


def compute_slot_contributions(
    totals: np.ndarray, pairs: bytes, postings: bytes
) -> np.ndarray:
    """Return one run's contribution to each slot's number of best links and sum of pair counts.

    ``totals`` is the corpus-wide :func:`decode_pair_table` result for the run's radix.
    """
    (run_pairs, run_counts, _), (slot_deltas, link_counts) = decode_pair_table(
        pairs
    ), decompress_columns(postings)
    _, corpus_counts, max_counts = totals[:, np.searchsorted(totals[0], run_pairs)]
    slots = np.cumsum(slot_deltas) % (1 << _SLOT_BITS)
    sums = np.zeros((2, slots.max() + 1), np.int64)
    for row, weights in zip(sums, (corpus_counts == max_counts, corpus_counts)):
        np.add.at(row, slots, weights.repeat(run_counts) * link_counts)
    return sums
