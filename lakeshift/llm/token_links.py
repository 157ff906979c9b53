"""Encode texts with two tokenizers and align their tokens by byte offset within tasks.

Neither tokenizer produces tokens that span a word and the following space. Each distinct word in a
batch is therefore encoded and aligned once, and each text is reassembled from its words.
"""

import json
import re
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakeshift.errors import InvalidSettingsError

#: Bits per token id in a packed id pair. The A id occupies the high bits.
ID_BITS = 18

_SPACE_MARK = "▁"
# Matches a space that follows a visible character and is not at the end of the text.
_WORD_BREAK = re.compile(rf" (?<=[^\s\u180e{_SPACE_MARK}] )(?!\Z)")


@dataclass(frozen=True)
class TokenizerPair:
    """A serialized ``tokenizers`` byte-level BPE (side A) and SentencePiece model (side B)."""

    byte_level: str
    pieces: bytes


def read_tokenizers(byte_level_path: str, sentencepiece_path: str) -> TokenizerPair:
    """Load a tokenizer pair from two files, rejecting any that can't be applied word by word."""
    pair = TokenizerPair(
        Path(byte_level_path).read_text("utf-8"), Path(sentencepiece_path).read_bytes()
    )
    config = json.loads(pair.byte_level)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if config["normalizer"] or not splits_words:
        raise InvalidSettingsError(
            f"{byte_level_path} is no byte-level tokenizer that splits at words"
        )
    token_bytes = TokenAligner(pair).spellings
    if any(re.search(rb"[^ ] ", piece) for piece in token_bytes[1].to_pylist()):
        raise InvalidSettingsError(
            f"{sentencepiece_path} has pieces that span several words"
        )
    if max(map(len, token_bytes)) > 1 << ID_BITS:
        raise InvalidSettingsError(
            f"a vocabulary may have at most {1 << ID_BITS} tokens"
        )
    return pair


class AlignedBatch(NamedTuple):
    #: n_a, n_b, n_groups, n_links and groups, with one value per text.
    columns: dict[str, pa.Array]
    #: For each link in the batch: its packed id pair, and the index of its text in the batch.
    pairs: np.ndarray
    texts: np.ndarray


def _byte_level_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return the raw bytes of each token in the vocabulary.

    Visible Latin-1 characters map to their own byte; code points from U+0100 encode the rest.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    byte_decoder = {256 + offset: byte for offset, byte in enumerate(remapped_bytes)}
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [
        token.translate(byte_decoder).encode("latin-1", "replace") for token in tokens
    ]


def _sentencepiece_token_bytes(model: SentencePieceProcessor) -> list[bytes]:
    def token_to_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes.fromhex(piece[3:-1])
        return piece.replace(_SPACE_MARK, " ").encode()

    return list(map(token_to_bytes, range(model.get_piece_size())))


def _split_words(text: bytes | None) -> list[str]:
    try:
        return _WORD_BREAK.split(text.decode()) if text else []
    except UnicodeDecodeError:
        return []


def _join_segments(
    values: pa.Array, ends: np.ndarray, separator: str | bytes
) -> pa.Array:
    """Join each segment of ``values``; ``ends`` holds the segments' exclusive end offsets."""
    offsets = np.append(0, ends).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), separator)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


class TokenAligner:
    """Loads a tokenizer pair and aligns its tokens by byte offset."""

    def __init__(self, pair: TokenizerPair):
        self._a = Tokenizer.from_str(pair.byte_level)
        self._a.encode_special_tokens = True
        self._a.no_padding()
        self._a.no_truncation()
        self._b = SentencePieceProcessor(model_proto=pair.pieces)
        vocabs = _byte_level_token_bytes(self._a), _sentencepiece_token_bytes(self._b)
        #: Raw token bytes for each tokenizer, indexed by token id.
        self.spellings = [pa.array(vocab, pa.binary()) for vocab in vocabs]

    def align(self, texts: list[bytes | None]) -> AlignedBatch:
        """Align a batch. Texts that don't round-trip through both tokenizers get no tokens."""
        word_lists = pa.array(map(_split_words, texts), pa.list_(pa.string()))
        dict_encoded = word_lists.flatten().dictionary_encode()
        word_ids, text_indices = (
            dict_encoded.indices.to_numpy(),
            word_lists.value_parent_indices().to_numpy(),
        )
        encodings, is_lossless = self._encode(dict_encoded.dictionary.to_pylist())
        valid_mask = ~np.isin(text_indices, text_indices[~is_lossless[word_ids]])
        word_ids, text_indices = (np.cumsum(is_lossless) - 1)[
            word_ids[valid_mask]
        ], text_indices[valid_mask]

        counts, groups, pairs = self._align_words(
            *(ids.filter(is_lossless) for ids in encodings)
        )
        columns = {
            name: pa.array(
                np.bincount(text_indices, count[word_ids], len(texts)).astype(np.int64)
            )
            for name, count in counts.items()
        }
        text_ends = np.cumsum(np.bincount(text_indices, minlength=len(texts)))
        columns["groups"] = _join_segments(groups.take(word_ids), text_ends, ";")
        link_counts = counts["n_links"]
        link_indices = _concat_ranges(
            (np.cumsum(link_counts) - link_counts)[word_ids], link_counts[word_ids]
        )
        return AlignedBatch(
            columns, pairs[link_indices], text_indices.repeat(link_counts[word_ids])
        )

    def _encode(self, words: list[str]) -> tuple[list[pa.ListArray], np.ndarray]:
        """Return each tokenizer's ids for each space-prefixed word, and whether both round-trip."""
        prefixed_words = [f" {word}" for word in words]
        a_ids = [
            encoding.ids
            for encoding in self._a.encode_batch_fast(
                prefixed_words, add_special_tokens=False
            )
        ]
        b_ids = self._b.encode(words, num_threads=1)
        encodings = [pa.array(ids, pa.list_(pa.int32())) for ids in (a_ids, b_ids)]
        is_lossless = np.ones(len(words), bool)
        expected = pa.array(prefixed_words, pa.binary())
        for ids, token_bytes in zip(encodings, self.spellings):
            decoded = _join_segments(
                token_bytes.take(ids.values), ids.offsets.to_numpy()[1:], b""
            )
            is_lossless &= pc.equal(decoded, expected).to_numpy(zero_copy_only=False)
        return encodings, is_lossless

    def _align_words(
        self, a_ids: pa.ListArray, b_ids: pa.ListArray
    ) -> tuple[dict[str, np.ndarray], pa.Array, np.ndarray]:
        """Return per-word counts and groups, and the packed id pairs of all links in order."""
        flat_ids = [ids.flatten() for ids in (a_ids, b_ids)]
        token_ends = [
            np.cumsum(pc.binary_length(token_bytes).take(tokens).to_numpy())
            for token_bytes, tokens in zip(self.spellings, flat_ids)
        ]
        # Consecutive token boundaries enclose exactly one link. A shared boundary ends a group.
        link_ends, boundary_counts = np.unique(
            np.concatenate(token_ends), return_counts=True
        )
        group_ends = link_ends[boundary_counts == 2]
        n_a, n_b = (ids.value_lengths().to_numpy() for ids in (a_ids, b_ids))
        word_ends = token_ends[0][np.cumsum(n_a) - 1]

        group_strings = [
            _join_segments(
                tokens.cast(pa.string()),
                np.searchsorted(ends, group_ends, "right"),
                ",",
            )
            for tokens, ends in zip(flat_ids, token_ends)
        ]
        group_offsets = np.searchsorted(group_ends, word_ends, "right")
        groups = _join_segments(
            pc.binary_join_element_wise(*group_strings, "|"), group_offsets, ";"
        )
        linked_a_ids, linked_b_ids = (
            tokens.to_numpy().astype(np.uint64)[np.searchsorted(ends, link_ends)]
            for tokens, ends in zip(flat_ids, token_ends)
        )
        counts = {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.diff(group_offsets, prepend=0),
            "n_links": np.diff(
                np.searchsorted(link_ends, word_ends, "right"), prepend=0
            ),
        }
        return counts, groups, linked_a_ids << ID_BITS | linked_b_ids
