import hashlib
import os
import random
import subprocess
import sys
from collections import Counter
from functools import cache
from itertools import accumulate

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, lit, unhex, when
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakeshift.errors import InvalidSettingsError
from lakeshift.llm import jobs, token_alignment
from lakeshift.llm.token_alignment import SpillLimits, align_tokenizers
from lakeshift.llm.token_links import read_tokenizers
from tests.comparing import connect
from tests.conftest import clone_session
from tests.llm.building import (
    collect_multiset,
    random_text,
    table,
    with_clashing_columns,
)

TOKENIZER_PATHS = [
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in jobs.ALIGNED_TOKENIZER_FILES
]
TOKENIZER_PAIR = read_tokenizers(*TOKENIZER_PATHS)
NO_TOKENS = (0, 0, 0, 0, 0, 0, "")


@cache
def encoders():
    """Return one function per tokenizer that encodes a full text as (token ID, bytes) pairs."""
    tokenizer_a = Tokenizer.from_file(TOKENIZER_PATHS[0])
    tokenizer_b = SentencePieceProcessor(model_file=TOKENIZER_PATHS[1])
    tokenizer_a.encode_special_tokens = True
    printable_bytes = [*range(33, 127), *range(161, 173), *range(174, 256)]
    char_to_byte = {chr(byte): byte for byte in printable_bytes}
    char_to_byte |= {
        chr(256 + n): byte
        for n, byte in enumerate(sorted({*range(256)} - {*printable_bytes}))
    }

    def encode_a(text: str) -> list[tuple[int, bytes]]:
        encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        return [
            (token_id, bytes(map(char_to_byte.get, token)))
            for token_id, token in zip(encoding.ids, encoding.tokens)
        ]

    def encode_b(text: str) -> list[tuple[int, bytes]]:
        pieces = (
            (token_id, tokenizer_b.id_to_piece(token_id))
            for token_id in tokenizer_b.encode(text)
        )
        return [
            (
                token_id,
                (
                    bytes([int(piece[1:-1], 16)])
                    if tokenizer_b.is_byte(token_id)
                    else piece.replace("▁", " ").encode()
                ),
            )
            for token_id, piece in pieces
        ]

    return encode_a, encode_b


def reference_alignment(text: str | None) -> tuple[list, list]:
    """Return alignment groups (pairs of token ID lists) and links between tokens sharing a byte."""
    encodings = [encode(text) for encode in encoders()] if text else []
    if not text or any(
        b"".join(t for _, t in tokens) != f" {text}".encode() for tokens in encodings
    ):
        return [], []
    tokens_by_byte = [
        [(i, token_id) for i, (token_id, token) in enumerate(tokens) for _ in token]
        for tokens in encodings
    ]
    links = [(a, b) for (_, a), (_, b) in dict.fromkeys(zip(*tokens_by_byte))]
    end_offsets = [
        list(accumulate(len(token) for _, token in tokens)) for tokens in encodings
    ]
    shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
    groups = [([], []) for _ in shared_boundaries]
    for side, tokens in enumerate(encodings):
        group_index = 0
        for (token_id, _), end in zip(tokens, end_offsets[side]):
            groups[group_index][side].append(token_id)
            group_index += end in shared_boundaries
    return groups, links


def expected_alignment_results(rows: list[tuple]) -> tuple[Counter, Counter]:
    alignments = [reference_alignment(text) for _, text in rows]
    doc_counts = Counter(pair for _, links in alignments for pair in set(links))
    max_doc_counts = Counter()
    for (a, _), count in doc_counts.items():
        max_doc_counts[a] = max(max_doc_counts[a], count)
    documents = Counter(
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(doc_counts[link] == max_doc_counts[link[0]] for link in links),
            sum(doc_counts[link] for link in links),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for (doc_id, _), (groups, links) in zip(rows, alignments)
    )
    return documents, Counter(
        (*pair, n, n == max_doc_counts[pair[0]]) for pair, n in doc_counts.items()
    )


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(11)
    pieces = [
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\u00a0",
        "\u3000",
        "\u180e",
        "\x1c",
        "\x85",
    ]
    pieces += [
        "the",
        "ing",
        "'s",
        "'",
        "1234",
        "é",
        "e\u0301",
        "今天",
        "🙂",
        "\x00",
        "\ufffd",
        "...",
    ]
    pieces += ["<|endoftext|>", "<s>", "<unk>", "<0x41>", "\u00ad", "\ufeff", "ﬁ", "Ġ"]
    return ["".join(rng.choices(pieces, k=rng.randint(1, 25))) for _ in range(count)]


@pytest.mark.parametrize("limits", [SpillLimits(), SpillLimits(records=500, fan_in=3)])
def test_alignments_and_counts_match_full_text_encoding(shuffling_spark, limits):
    spark = clone_session(
        shuffling_spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    )
    rows = list(
        enumerate(make_edge_case_texts(1000) + [random_text(n, 30) for n in range(100)])
    )
    result = align_tokenizers(table(spark, rows), TOKENIZER_PAIR, limits)
    assert (
        collect_multiset(result.documents),
        collect_multiset(result.pairs),
    ) == expected_alignment_results(rows)


def test_very_long_text_and_many_duplicates(compiling_spark):
    texts = [random_text("long", 60_000), "x" * 20_000, *["the same words"] * 9000]
    result = align_tokenizers(table(compiling_spark, enumerate(texts)), TOKENIZER_PAIR)
    assert (
        collect_multiset(result.documents)
        == expected_alignment_results(list(enumerate(texts)))[0]
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a ▁ b"),
        (4, " "),
        (5, "twice"),
        (5, "twice"),
        (None, "no id"),
    ]
    actual = collect_multiset(
        align_tokenizers(
            with_clashing_columns(table(spark, rows)), TOKENIZER_PAIR
        ).documents
    )
    assert actual == expected_alignment_results(rows)[0]
    assert {row[0] for row in actual if row[1:] == NO_TOKENS} == {1, 2, 3}


def test_table_with_only_untokenizable_texts(spark):
    # Deliberately invalid UTF-8 bytes.
    invalid_text = when(col("doc_id") == 1, unhex(lit("61ff")).cast("string"))
    docs = table(spark, [(1, ""), (2, "")]).withColumn("text", invalid_text)
    assert collect_multiset(align_tokenizers(docs, TOKENIZER_PAIR).documents) == {
        (1, *NO_TOKENS): 1,
        (2, *NO_TOKENS): 1,
    }


def test_empty_table(spark):
    result = align_tokenizers(table(spark, []), TOKENIZER_PAIR)
    assert result.documents.isEmpty() and result.pairs.isEmpty()


def test_rejects_lossy_tokenizer():
    with pytest.raises(InvalidSettingsError, match="no byte-level tokenizer"):
        lossy_tokenizer_path = os.path.join(
            os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE
        )
        read_tokenizers(lossy_tokenizer_path, TOKENIZER_PATHS[1])


def test_tasks_deserialize_without_lakeshift_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        (token_alignment._align_and_spill, TOKENIZER_PAIR, SpillLimits())
    )
    script = "import pickle, sys; sys.modules['lakeshift'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_task, cwd=tmp_path, check=True
    )


def test_job_matches_reference_on_sample_data(compiling_spark, data_root):
    with connect(f"{data_root}/sf0.001") as connection:
        rows = connection.sql("SELECT doc_id, text FROM documents").fetchall()
    expected = Counter(
        (*row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest())
        for row in expected_alignment_results(rows)[0]
    )
    assert (
        collect_multiset(jobs.token_alignment(compiling_spark, f"{data_root}/sf0.001"))
        == expected
    )
