"""Naive Bayes language classifier over hashed character trigrams."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offermill.functions.columns import map_lookup
from offermill.llm.batches import map_texts, sanitize_utf8, iter_slices
from offermill.llm.corpus import hash_fraction
from offermill.session import pickle_module_by_value

_BUCKET_BITS = 17
_BUCKETS = 2**_BUCKET_BITS
_SPACE = ord(" ")

# Probability mass reserved for trigrams not seen in a language's training sample.
_SMOOTHING = 0.05

# A text is classified as unknown if it scores below this fraction of a language's score on its own training sample.
_MIN_FIT = 0.25

# Each letter appears in three trigrams, so summing their scores counts the evidence three times.
_OVERLAP = 3

_SCORES = pa.struct(
    [("n_letters", pa.int64()), ("log_likelihoods", pa.list_(pa.float64()))]
)


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood ratios per language and trigram bucket, relative to an unknown-language baseline."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return ``n_letters`` and ``log_likelihoods`` (one per language, then 0 for unknown) for the full text."""
        weights = self.weights
        letter_table = _letter_table()

        def language_likelihoods(texts: pa.Array) -> pa.Array:
            buckets, counts = _trigrams(texts, letter_table)
            nonempty = np.flatnonzero(counts)
            starts = (np.cumsum(counts) - counts)[nonempty]
            scores = np.zeros((len(texts), len(weights) + 1))
            for language, row in enumerate(weights):
                scores[nonempty, language] = np.add.reduceat(
                    row.take(buckets), starts, dtype=np.float64
                )
            score_lists = pa.FixedSizeListArray.from_arrays(
                scores.ravel(), scores.shape[1]
            )
            return pa.StructArray.from_arrays(
                [pa.array(counts), score_lists], _SCORES.names
            )

        return map_texts(language_likelihoods, text, _SCORES)


def fit_text_model(
    labelled: DataFrame, *, rows_per_language: int = 1000, max_languages: int = 256
) -> TextModel:
    """Fit a model on the ``lang`` labels, using at most ``rows_per_language`` full texts per language.

    Rows are sampled by a hash of ``doc_id`` and ``text``. Rows with a null label or text are ignored; if none
    remain, the model has no languages. Raises ``ValueError`` for more than ``max_languages`` distinct labels.
    """
    rows = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    rows = rows.select(
        F.col("lang").cast("string"),
        "text",
        hash_fraction("doc_id", "text").alias("draw"),
    )
    label_counts = dict(rows.groupBy("lang").count().take(max_languages + 1))
    if len(label_counts) > max_languages:
        raise ValueError(
            f"the column lang holds more than {max_languages} different labels"
        )
    languages = tuple(sorted(label_counts))
    if not languages:
        return TextModel(languages, np.zeros((0, _BUCKETS), np.float32))
    sample = (
        rows.filter(
            F.col("draw") * map_lookup(F.col("lang"), label_counts)
            < 2 * rows_per_language
        )
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("rank") <= rows_per_language)
    )
    counts = _count_trigrams(sample, languages)
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_ratios = np.log((1 - _SMOOTHING) * _BUCKETS * probs + _SMOOTHING)
    median_train_score = np.median((probs * log_ratios).sum(axis=1))
    return TextModel(
        languages,
        ((log_ratios - _MIN_FIT * median_train_score) / _OVERLAP).astype(np.float32),
    )


def _count_trigrams(sample: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    """Return a matrix of trigram bucket counts with one row per language."""
    letter_table = _letter_table()

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            buckets, counts = _trigrams(chunk["text"], letter_table)
            cells, n = np.unique_counts(
                np.repeat(chunk["language"].to_numpy(), counts) * _BUCKETS + buckets
            )
            yield pa.record_batch({"cell": cells, "n": n})

    language_index = map_lookup(
        F.col("lang"), {language: i for i, language in enumerate(languages)}
    )
    texts = sample.select(
        language_index.cast("bigint").alias("language"),
        sanitize_utf8(F.col("text")).alias("text"),
    )
    totals = (
        texts.mapInArrow(count_buckets, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(len(languages) * _BUCKETS)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts.reshape(len(languages), _BUCKETS)


@cache
def _letter_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks, and maps everything else to a space.

    Only the first four Unicode planes are covered, since later planes contain no letters.
    """
    characters = map(chr, range(4 * 2**16))
    normalized = [
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in characters
    ]
    return np.frombuffer("".join(normalized).encode("utf-32-le"), np.uint32)


def _trigrams(
    texts: pa.Array, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each letter-centered trigram, flattened across texts, and the letter count per text."""
    strings = texts.to_pylist()
    codes = letter_table.take(
        np.frombuffer(f" {' '.join(strings)} ".encode("utf-32-le"), np.uint32),
        mode="clip",
    )
    multiplier = np.uint32(0x9E3779B1)
    hashes = (
        (codes[:-2] * multiplier + codes[1:-1]) * multiplier + codes[2:]
    ) * multiplier
    letter_positions = np.flatnonzero(codes[1:-1] != _SPACE)
    end_offsets = np.cumsum([len(text) + 1 for text in strings], dtype=np.int64)
    buckets = hashes[letter_positions] >> np.uint32(32 - _BUCKET_BITS)
    return buckets.astype(np.int64), np.diff(
        np.searchsorted(letter_positions, end_offsets), prepend=0
    )


pickle_module_by_value(__name__)
