"""Detects licences in documents by classifying each paragraph and confirming predictions with template matching."""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.llm.batches import map_texts
from offermill.llm.license_model import UNKNOWN, LicenseModel, split_sentences
from offermill.session import pickle_module_by_value

_NOTICES = pa.list_(
    pa.struct(
        [
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("family", pa.string()),
            ("probability", pa.float64()),
            ("likeness", pa.float64()),
            ("confirmed", pa.bool_()),
        ]
    )
)


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    *,
    min_likeness: float = 0.8,
    wrap_width: int = 100,
) -> DataFrame:
    """Add ``notices`` (paragraphs that state a licence) and ``licenses`` (their distinct confirmed families, sorted).

    Each notice has ``start`` and ``end`` offsets (code points, end exclusive), a ``family`` or 'unknown', its
    calibrated ``probability``, and ``likeness``: the fraction of the family's best-matching name or standard notice
    found in the paragraph. Only the classifier assigns families. Template matching then marks a notice ``confirmed``
    if it reaches ``min_likeness``; unknown licences are never confirmed. A paragraph yields one notice per predicted
    family, ordered by descending probability and then by name.

    Each line is a paragraph, except that hard-wrapped lines (at most ``wrap_width`` characters, ending mid-sentence)
    are merged with the next line. Paragraphs are never truncated. Null and empty texts yield empty arrays. Only
    ``text`` is read, so null ids and duplicate rows need no special handling. Empty input yields empty output.
    Existing ``notices`` and ``licenses`` columns are overwritten; all other columns are preserved.
    """

    def classify_paragraphs(texts: pa.Array) -> pa.Array:
        return pa.array(
            _find_notices(texts.to_pylist(), model, min_likeness, wrap_width), _NOTICES
        )

    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    scanned = docs.withColumn(
        "notices", map_texts(classify_paragraphs, F.col("text"), _NOTICES)
    )
    return scanned.withColumn(
        "licenses", F.sort_array(F.array_distinct(confirmed["family"]))
    )


def _find_notices(
    texts: list[str], model: LicenseModel, min_likeness: float, wrap_width: int
) -> list[list[tuple]]:
    pattern = re.compile(
        rf"(?:(?=.{{0,{wrap_width:d}}}\n).*\w[^\w\n.!?]*\n(?=[^\w\n]*\w))*+.+"
    )
    paragraphs = [
        (row, match, split_sentences(match[0]))
        for row, text in enumerate(texts)
        for match in pattern.finditer(text)
    ]
    bounds = np.cumsum([0, *(len(sentences) for *_, sentences in paragraphs)])
    offsets, features = model.ngrams.find(
        [sentence for *_, sentences in paragraphs for sentence in sentences]
    )
    probs = np.maximum.reduceat(model.probabilities(offsets, features), bounds[:-1])
    notices = [[] for _ in texts]
    for index in np.flatnonzero(probs[:, 0] >= 0.5):
        row, paragraph, _ = paragraphs[index]
        paragraph_features = features[
            offsets[bounds[index]] : offsets[bounds[index + 1]]
        ]
        for family, probability in _select_probable_families(model, probs[index]):
            likeness = model.likeness(family, paragraph_features)
            notices[row].append(
                (
                    *paragraph.span(),
                    family,
                    probability,
                    likeness,
                    likeness >= min_likeness,
                )
            )
    return notices


def _select_probable_families(
    model: LicenseModel, probs: np.ndarray
) -> list[tuple[str, float]]:
    """Return the families that reach the probability threshold, or ``UNKNOWN`` if none does."""
    families = zip(model.classes[1:], probs[1:].tolist())
    predictions = [
        (family, round(prob, 4))
        for family, prob in families
        if prob >= model.min_probability
    ]
    unknown_prob = round(float(probs[0] - probs[1:].max()), 4)
    return sorted(predictions, key=lambda pred: (-pred[1], pred[0])) or [
        (UNKNOWN, unknown_prob)
    ]


pickle_module_by_value(__name__)
