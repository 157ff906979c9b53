import os
import random
import struct
from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeshift.llm.bpe import (
    StreamDecoder,
    StreamEncoder,
    decode_tokens,
    encode_and_decode,
    encode_texts,
)
from lakeshift.llm.bpe_model import BpeModel, compute_lookahead_bytes
from tests.llm.building import (
    assert_clashing_columns_intact,
    random_text,
    table,
    with_clashing_columns,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"

# Contractions, special tokens, characters that compose or change length, and unusual whitespace.
EDGE_CASE_FRAGMENTS = [
    *"ab'stre l.!1\n\t\x1c\x85\xa0éΣİ½中😀",
    "e\u0301",
    "\u0338",
    "\u1100",
    "\u1161",
    "\u11a8",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|end",
]


@cache
def loaded(name: str) -> tuple[BpeModel, Tokenizer, StreamDecoder]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    model = BpeModel(path)
    return (
        model,
        Tokenizer.from_file(path),
        StreamDecoder(*model.spellings(readable=False)),
    )


def reference_round_trip(name: str, text: str) -> tuple[bytes, str]:
    hf_tokenizer = loaded(name)[1]
    ids = hf_tokenizer.encode(text, add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids), hf_tokenizer.decode(
        ids, skip_special_tokens=False
    )


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=300, deadline=None, database=None)
@given(
    chunks=st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)),
    step=st.integers(1, 20),
)
def test_streaming_matches_hf_tokenizer_for_any_chunk_size(name, chunks, step):
    model, _, decoder = loaded(name)
    text = "".join(chunks) * 3
    encoder = StreamEncoder(model)
    encoded_chunks = [
        encoder.feed(text[start : start + step]) for start in range(0, len(text), step)
    ]
    packed = b"".join(encoded_chunks) + encoder.feed("", last=True)
    assert (packed, decoder.decode(packed)) == reference_round_trip(name, text)


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_latin_character_encoding_matches_hf_tokenizer(name):
    text = "".join(f"a{c}{c}.{c}1{c} {c}" for c in map(chr, range(0x180)))
    assert (
        StreamEncoder(loaded(name)[0]).encode(text.encode())
        == reference_round_trip(name, text)[0]
    )


@pytest.mark.parametrize("name", [WORDS, BYTES])
@pytest.mark.parametrize("letters", ["a", "abcdeé中", ".-", " "])
def test_encoder_buffer_stays_bounded_for_very_long_word(name, letters):
    model = loaded(name)[0]
    text = "".join(random.Random(1).choices(letters, k=10_000))
    encoder = StreamEncoder(model)
    packed = b""
    for start in range(0, len(text), 250):
        packed += encoder.feed(text[start : start + 250])
        assert encoder.held <= model.lookahead + max(model.lengths.values()) + 20
    assert packed + encoder.feed("", last=True) == reference_round_trip(name, text)[0]


def test_lookahead_follows_chains_of_later_merges():
    assert (
        compute_lookahead_bytes([("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]) == 4
    )
    assert (
        compute_lookahead_bytes([("a", "b"), ("b", "c"), ("c", "d"), ("d", "e")]) == 1
    )
    with pytest.raises(ValueError, match="before it is made"):
        compute_lookahead_bytes([("ab", "c"), ("a", "b")])


def test_incremental_decoding_handles_partial_and_invalid_utf8():
    _, hf_tokenizer, decoder = loaded(BYTES)
    ids = hf_tokenizer.encode("😀 中文").ids + random.Random(1).choices(
        range(256), k=500
    )
    text = "".join(decoder.feed([token]) for token in ids) + decoder.feed([], last=True)
    assert text == hf_tokenizer.decode(ids)


def test_readable_decoding_restores_words():
    decoder = StreamDecoder(*loaded(WORDS)[0].spellings(readable=True))
    assert (
        decoder.decode(reference_round_trip(WORDS, "Größe,  中文!")[0])
        == "größe , 中文 ! "
    )


def in_two_steps(docs, model):
    return decode_tokens(encode_texts(docs, model), model)


@pytest.mark.parametrize("round_trip", [in_two_steps, encode_and_decode])
def test_handles_edge_case_rows(spark, round_trip):
    model = loaded(WORDS)[0]
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "Twice"),
        (4, "Twice"),
        (None, "é " * 700_000),
    ]
    rows += [(5, random_text(1, 1000))]
    docs = with_clashing_columns(table(spark, rows))
    actual_rows = round_trip(docs, model).collect()
    assert Counter(
        (row.doc_id, row.token_ids, row.decoded) for row in actual_rows
    ) == Counter(
        (doc_id, *reference_round_trip(WORDS, text or "")) for doc_id, text in rows
    )
    assert all(row.n_tokens * 4 == len(row.token_ids) for row in actual_rows)
    assert_clashing_columns_intact(actual_rows)
    assert round_trip(docs.limit(0), model).isEmpty()
