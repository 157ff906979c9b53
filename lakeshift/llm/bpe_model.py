"""A byte-level BPE tokenizer loaded from a Hugging Face ``tokenizers`` JSON file."""

import json
import re
from itertools import pairwise, repeat
from pathlib import Path

import regex
from tokenizers import Tokenizer

# Pre-tokenizer patterns that support streaming: one drops whitespace, the other keeps it. Neither
# looks more than SPLIT_LOOKAHEAD characters past the end of a word.
_DROP_SPACES_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_KEEP_SPACES_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
SPLIT_LOOKAHEAD = 3

_NFC = {"type": "NFC"}
_LOWERCASE = {"type": "Lowercase"}
_COLLAPSE_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# Latin text behaves the same in all Unicode versions, so it can be normalised and split in Python,
# which is much faster. Other text needs the exact Unicode tables that tokenizers was built with.
_NON_LATIN_PATTERN = re.compile(r"[^\x00-ſ]")

# Searches backwards for an NFC starter, a character that never composes with the preceding one.
_NFC_STARTER_PATTERN = regex.compile(
    r"(?rV1)[\p{NFC_Quick_Check=Yes}&&\p{Canonical_Combining_Class=0}]"
)

_NO_MERGE = 2**29


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if printable, else the next unused one from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def _get_pretokenizer_pattern(config: dict) -> str:
    """Validate that the tokenizer config supports streaming and return its pre-tokenizer regex."""
    model = config["model"]
    match _get_stage_steps(config["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            pattern = _KEEP_SPACES_PATTERN
        case [
            {
                "pattern": {"Regex": split_pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if split_pattern in (_DROP_SPACES_PATTERN, _KEEP_SPACES_PATTERN):
            pattern = split_pattern
        case _:
            raise ValueError(
                "the tokenizer splits words in a way that can't be streamed"
            )
    supported_steps = [_NFC, _LOWERCASE] + [_COLLAPSE_WHITESPACE_NORMALIZER] * (
        pattern == _DROP_SPACES_PATTERN
    )
    if any(
        step not in supported_steps
        for step in _get_stage_steps(config["normalizer"], "normalizers")
    ):
        raise ValueError("the tokenizer normalises in a way that can't be streamed")
    unsupported_options = list(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    unsupported_options += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip", "normalized")
    ]
    if model["type"] != "BPE" or any(unsupported_options):
        raise ValueError(
            "only plain byte-level BPE with literal special tokens is supported"
        )
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        raise ValueError("only the byte-level decoder is supported")
    return pattern


def compute_lookahead_bytes(merges: list[tuple[str, str]]) -> int:
    """Return how many bytes of a word must follow a token before that token is final.

    Unread input can change whether a merge (a, b) applies immediately before it, which makes ``a``
    uncertain. That uncertainty propagates left only through a later merge whose right operand was
    built from that ``a``. The lookahead is the maximum length of such a chain (after Berglund and
    van der Merwe, "Formalizing BPE Tokenization", 2023). This requires every token to be produced
    by a single merge that precedes its uses, as in any trained merge list; others raise ValueError.
    """
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(merges)}
    if len(rank_by_token) < len(merges) or any(
        rank_by_token.get(part, -1) >= rank
        for rank, merge in enumerate(merges)
        for part in merge
    ):
        raise ValueError(
            "the merge list makes a token twice or uses it before it is made"
        )
    max_chain_lengths: dict[str, int] = {}
    for left, right in reversed(merges):
        chain_length = len(left) + max_chain_lengths.get(left, 0)
        while right:
            max_chain_lengths[right] = max(
                max_chain_lengths.get(right, 0), chain_length
            )
            right = merges[rank_by_token[right]][0] if right in rank_by_token else ""
    return max(max_chain_lengths.values(), default=0)


class BpeModel:
    """A tokenizer's vocabulary and merge tables, loaded once and serialised with each task."""

    def __init__(self, path: str):
        config_json = Path(path).read_text("utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        self._pattern = regex.compile(_get_pretokenizer_pattern(config))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._lowers = _LOWERCASE in _get_stage_steps(
            config["normalizer"], "normalizers"
        )
        self._restores_bytes = config["decoder"] is not None

        model = config["model"]
        vocab = self._ids = model["vocab"]
        merges = [
            tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
        ]
        self._word_end = model["end_of_word_suffix"] or ""
        self._inner_ids = [vocab[symbol] for symbol in _bytes_to_unicode()]
        self._final_ids = [
            vocab[symbol + self._word_end] for symbol in _bytes_to_unicode()
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._products = [vocab[left + right] for left, right in merges]

        self.lookahead = compute_lookahead_bytes(merges)
        self.lengths = {token_id: len(token) for token, token_id in vocab.items()}
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

    def last_starter(self, text: str, limit: int) -> int:
        """Return the last index up to ``limit`` that is a safe normalisation boundary, or 0."""
        starter = _NFC_STARTER_PATTERN.search(text, 0, max(limit + 1, 0))
        return starter.start() if starter else 0

    def normalise(self, text: str) -> str:
        if self._normalizer is not None and _NON_LATIN_PATTERN.search(text):
            return self._normalizer.normalize_str(text)
        return text.lower() if self._lowers else text

    def words(self, normalised_text: str) -> list[str]:
        if _NON_LATIN_PATTERN.search(normalised_text):
            return [
                normalised_text[a:b]
                for _, (a, b) in self._splitter.pre_tokenize_str(normalised_text)
            ]
        return self._pattern.findall(normalised_text)

    def merge(self, word: bytes, is_complete: bool) -> list[int]:
        """Encode a word or word prefix, applying the lowest-rank merge first (leftmost on ties)."""
        tokens = [self._inner_ids[byte] for byte in word]
        get_rank = self._ranks.get
        if is_complete:
            tokens[-1] = self._final_ids[word[-1]]
        ranks = list(map(get_rank, pairwise(tokens), repeat(_NO_MERGE)))
        while ranks and (rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(rank)
            del ranks[index], tokens[index]
            tokens[index] = merged_id = self._products[rank]
            if index:
                ranks[index - 1] = get_rank((tokens[index - 1], merged_id), _NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank((merged_id, tokens[index + 1]), _NO_MERGE)
        return tokens

    def spellings(self, readable: bool) -> tuple[dict[int, bytes], bytes]:
        """Return the decoded bytes for each token id, and the separator to put between tokens.

        A tokenizer without a decoder returns the raw token strings. With ``readable``, it returns
        the underlying bytes instead, with a space at the end of each word.
        """
        special_tokens = {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        if not (readable or self._restores_bytes):
            return {
                token_id: token.encode() for token, token_id in self._ids.items()
            } | special_tokens, b" "
        byte_decoder = {symbol: byte for byte, symbol in enumerate(_bytes_to_unicode())}

        def decode_token(token: str) -> bytes:
            stem = token.removesuffix(self._word_end)
            return bytes(byte_decoder[symbol] for symbol in stem) + b" " * (
                stem != token
            )

        regular_tokens = {
            i: decode_token(token)
            for token, i in self._ids.items()
            if i not in special_tokens
        }
        return regular_tokens | special_tokens, b""
