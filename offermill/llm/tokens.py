"""Byte-level BPE vocabularies in tiktoken's format."""

import base64
import os
import re
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from tiktoken import Encoding

from offermill.llm.batches import map_texts
from offermill.session import pickle_module_by_value

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Splits text into pre-tokens. Tokens never cross a pre-token boundary.
_PRETOKENIZER_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s"""

# The tokenizer regex overflows its stack on a million consecutive whitespace characters, unless they are trailing.
_SAFE_CHARS = 100_000
_LONG_WHITESPACE_PATTERN = re.compile(r"[^\S\x1c-\x1f]{1000,}")


def load_vocabulary(path: str | None = None) -> Encoding:
    """Load a BPE rank file, by default from ``TOKENIZER_DIR``. The result is serialized with the tasks that use it."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a rank file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_VOCABULARY}"
        )
    rank_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.read_bytes().splitlines())
    }
    return Encoding(
        str(rank_file),
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def encode(vocabulary: Encoding, text: str) -> list[int]:
    """Encode text of any length into token ids, treating special tokens as ordinary text."""
    if len(text) <= _SAFE_CHARS:
        return vocabulary.encode_ordinary(text)
    # The last whitespace character before a word starts the next pre-token, so splitting there gives the same tokens.
    split_offsets = [
        match.end() - 1
        for match in _LONG_WHITESPACE_PATTERN.finditer(text)
        if match.end() < len(text)
    ]
    chunks = (
        text[start:stop] for start, stop in pairwise([0, *split_offsets, len(text)])
    )
    return [token for chunk in chunks for token in vocabulary.encode_ordinary(chunk)]


def token_count(text: Column, vocabulary: Encoding) -> Column:
    """Return the token count, or 0 for null text."""

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            [len(encode(vocabulary, value)) for value in texts.to_pylist()], pa.int64()
        )

    return map_texts(count_tokens, text, pa.int64())


def token_ids(text: Column, vocabulary: Encoding) -> Column:
    """Return an array of token ids, or an empty array for null text."""
    return_type = pa.list_(pa.int32())

    def tokenize(texts: pa.Array) -> pa.Array:
        return pa.array(
            [encode(vocabulary, value) for value in texts.to_pylist()], return_type
        )

    return map_texts(tokenize, text, return_type)


pickle_module_by_value(__name__)
