"""Streaming BPE encoding and decoding of text corpora.

The encoder reads text in chunks and emits each token as soon as later input can no longer change
it. The required lookahead is derived from the merge list, so the encoder's state is bounded
regardless of text or word length. Only a contiguous run of combining marks is buffered in full,
since normalization may reorder it. The decoder maps tokens to bytes and feeds an incremental UTF-8
decoder, so a character may span tokens. Both match the output of the tokenizers library.

Rows are processed independently, without a shuffle. Null and empty texts produce no tokens, and
null or empty token sequences decode to an empty string. Special tokens in the text are recognized,
but none are added. Long texts are not truncated, and empty input produces an empty DataFrame.
"""

import codecs
import re
import struct
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, shiftright

from lakeshift.llm.bpe_model import SPLIT_LOOKAHEAD, BpeModel
from lakeshift.llm.documents import apply_binary_udf, text_or_empty, with_struct_fields

_CHUNK_BYTES = 2048
_CHUNK_TOKENS = 8192

# Maximum entry count and word length of the per-task token cache, which uses about 25 MB.
_REMEMBERED_WORDS = 170_000
_REMEMBERED_LENGTH = 32


def encode_texts(docs: DataFrame, model: BpeModel) -> DataFrame:
    """Add ``token_ids`` (a binary column of packed little-endian uint32s) and ``n_tokens``."""
    token_ids = apply_binary_udf(
        text_or_empty().cast("binary"), lambda: StreamEncoder(model).encode, "binary"
    )
    return _with_token_count(docs.withColumn("token_ids", token_ids))


def decode_tokens(df: DataFrame, model: BpeModel, readable: bool = False) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``; see :meth:`BpeModel.spellings` for ``readable``."""
    token_bytes, separator = model.spellings(readable)
    text = apply_binary_udf(
        col("token_ids"), lambda: StreamDecoder(token_bytes, separator).decode, "string"
    )
    return df.withColumn("decoded", text)


def encode_and_decode(docs: DataFrame, model: BpeModel) -> DataFrame:
    """Apply :func:`encode_texts` and then :func:`decode_tokens` in one Python worker per task."""
    token_bytes, separator = model.spellings(readable=False)

    def make_round_trip() -> Callable[[bytes], tuple[bytes, str]]:
        encoder = StreamEncoder(model)
        decoder = StreamDecoder(token_bytes, separator)
        return lambda text: (tokens := encoder.encode(text), decoder.decode(tokens))

    result = apply_binary_udf(
        text_or_empty().cast("binary"),
        make_round_trip,
        "token_ids binary, decoded string",
    )
    return _with_token_count(with_struct_fields(docs, result))


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn("n_tokens", shiftright(length("token_ids"), 2).cast("bigint"))


def _pack_tokens(tokens: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(tokens)}I", *tokens)


class _WordTokenCache(dict):
    """Cache of packed tokens for complete words, computed on first access."""

    def __init__(self, model: BpeModel):
        self._merge = model.merge

    def __missing__(self, word: str) -> bytes:
        tokens = _pack_tokens(self._merge(word.encode(), True))
        if len(word) <= _REMEMBERED_LENGTH:
            if len(self) >= _REMEMBERED_WORDS:
                self.clear()
            self[word] = tokens
        return tokens


class StreamEncoder:
    """Incremental encoder from text chunks to packed tokens, reusable across texts."""

    def __init__(self, model: BpeModel):
        self._model = model
        self._known = _WordTokenCache(model)
        special_tokens = sorted(model.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._longest_special = max(map(len, special_tokens), default=1)
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        # _raw: input that can't be normalized yet. _open: normalized words that may be incomplete.
        # _sent: number of bytes of the first character of _open already emitted as tokens.
        self._raw, self._open, self._sent = "", "", 0

    @property
    def held(self) -> int:
        """The number of buffered characters not yet emitted."""
        return len(self._raw) + len(self._open)

    def encode(self, text: bytes) -> bytes:
        """Encode a complete UTF-8 text into packed tokens."""
        emitted = []
        for start in range(0, len(text), _CHUNK_BYTES):
            last = start + _CHUNK_BYTES >= len(text)
            chunk = self._utf8.decode(text[start : start + _CHUNK_BYTES], last)
            emitted.append(self.feed(chunk, last))
        return b"".join(emitted)

    def feed(self, chunk: str, last: bool = False) -> bytes:
        """Return the tokens finalized by ``chunk``. ``last`` flushes and resets the encoder."""
        raw = self._raw + chunk
        boundary = len(raw) if last else self._settled(raw)
        self._raw = raw[boundary:]
        *parts, rest = self._special.split(raw[:boundary])
        emitted = [
            self._advance(segment, True)
            + _pack_tokens([self._model.special_ids[special]])
            for segment, special in zip(parts[::2], parts[1::2])
        ]
        return b"".join(emitted) + self._advance(rest, last)

    def _settled(self, raw: str) -> int:
        """Return the last offset that can't split a special token or a composed character."""
        boundary = self._model.last_starter(raw, len(raw) - self._longest_special)
        spanning = (
            m for m in self._special.finditer(raw) if m.start() < boundary < m.end()
        )
        return next((match.start() for match in spanning), boundary)

    def _advance(self, raw: str, flush: bool) -> bytes:
        text = self._open + self._model.normalise(raw)
        words = self._model.words(text)
        pending_start, pending_word = len(text), ""
        while words and not flush:
            word_start = text.rindex(words[-1], 0, pending_start)
            if word_start + len(words[-1]) + SPLIT_LOOKAHEAD <= len(text):
                break
            pending_start = word_start
            pending_word = words.pop()
        self._open = text[pending_start:]
        resumed_tokens = b""
        if words and self._sent:
            resumed_tokens = _pack_tokens(
                self._model.merge(words.pop(0).encode()[self._sent :], True)
            )
            self._sent = 0
        return (
            resumed_tokens
            + b"".join(map(self._known.__getitem__, words))
            + self._stable(pending_word)
        )

    def _stable(self, word: str) -> bytes:
        """Emit the tokens of the first pending word that end before the lookahead window."""
        prefix = word[:-SPLIT_LOOKAHEAD].encode()
        # The last byte of the prefix may still turn out to be the end of the word.
        limit = len(prefix) - 1 - self._model.lookahead
        end = self._sent
        stable_tokens = []
        if limit <= end:
            return b""
        for token in self._model.merge(prefix[end:], False):
            if end + self._model.lengths[token] > limit:
                break
            end += self._model.lengths[token]
            stable_tokens.append(token)
        consumed = prefix[:end].decode(errors="ignore")
        self._open, self._sent = self._open[len(consumed) :], end - len(
            consumed.encode()
        )
        return _pack_tokens(stable_tokens)


class StreamDecoder:
    """Incremental decoder from tokens to text, reusable across texts. Buffers at most three bytes.

    Unknown tokens are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, token_bytes: dict[int, bytes], separator: bytes):
        self._spelling = token_bytes.get
        self._separator = separator
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        self._begun = False

    def decode(self, packed: bytes) -> str:
        """Decode a complete sequence of packed tokens into text."""
        tokens = np.frombuffer(packed, "<u4")
        chunks = (
            tokens[i : i + _CHUNK_TOKENS] for i in range(0, len(tokens), _CHUNK_TOKENS)
        )
        return "".join([self.feed(chunk.tolist()) for chunk in chunks]) + self.feed(
            [], True
        )

    def feed(self, tokens: Sequence[int], last: bool = False) -> str:
        """Return the text completed by ``tokens``. ``last`` flushes and resets the decoder."""
        chunk_bytes = self._separator.join(filter(None, map(self._spelling, tokens)))
        if chunk_bytes and self._begun:
            chunk_bytes = self._separator + chunk_bytes
        self._begun = not last and (self._begun or bool(chunk_bytes))
        return self._utf8.decode(chunk_bytes, last)
