"""Compute the set of word shingles in a text as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from offermill.llm.batches import map_texts
from offermill.session import pickle_module_by_value

_SHINGLE_SET_TYPE = pa.struct(
    {
        "digest": pa.int64(),
        "check": pa.int64(),
        "size": pa.int64(),
        "shingles": pa.list_(pa.int64()),
    }
)


def shingle_set(text: Column, width: int, *, share: float = 1.0) -> Column:
    """Return a struct of the set's ``size``, its 128-bit hash (``digest`` and ``check``), and its ``shingles``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words has one
    shingle, and a text with no words has none. ``shingles`` includes only hashes in the lowest ``share`` of the
    hash range, so sampling is consistent across texts.
    """
    max_hash = min(int(share * 2**64) - 2**63, 2**63 - 1)

    def shingle_sets(texts: pa.Array) -> pa.Array:
        hash_sets = [_sorted_unique(hashes) for hashes in _hash_shingles(texts, width)]
        digests = np.frombuffer(
            b"".join(xxhash.xxh3_128_digest(hashes) for hashes in hash_sets), np.int64
        )
        sizes = pa.array([len(hashes) for hashes in hash_sets], pa.int64())
        sampled = pa.array(
            [hashes[: hashes.searchsorted(max_hash, "right")] for hashes in hash_sets],
            _SHINGLE_SET_TYPE["shingles"].type,
        )
        return pa.StructArray.from_arrays(
            [pa.array(digests[::2]), pa.array(digests[1::2]), sizes, sampled],
            _SHINGLE_SET_TYPE.names,
        )

    return map_texts(shingle_sets, text, _SHINGLE_SET_TYPE)


def _hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's shingle hashes in order of occurrence."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    row_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad the end of each text so that a short text still produces one full-width shingle.
    padded = np.zeros(len(row_indices) + (len(texts) + 1) * width, np.uint64)
    padded[np.arange(len(row_indices)) + row_indices * width] = word_hashes[
        words.indices.to_numpy()
    ]
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset - width]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)

    word_counts = np.bincount(row_indices, minlength=len(texts))
    starts = np.cumsum(word_counts + width) - word_counts - width
    ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    return [hashes[start:end].view(np.int64) for start, end in zip(starts, ends)]


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )


pickle_module_by_value(__name__)
