"""Licence family classifier: one-vs-rest logistic regression on sparse word unigrams and bigrams.

Classification is multi-label because a paragraph may state several licences. Each sentence is scored separately so
that surrounding text cannot dilute a statement. Words in the scope of a negation are treated as separate features.
"""

import random
import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.llm.batches import sanitize_utf8
from offermill.llm.corpus import hash_fraction
from offermill.llm.license_texts import (
    DENIALS,
    FAMILIES,
    GRANTS,
    HARD_NEGATIVE_EXAMPLES,
    OTHER_LICENSES,
    LicenseFamily,
)
from offermill.session import pickle_module_by_value

# ANY labels every licence statement; UNKNOWN labels those outside the known families.
ANY, UNKNOWN = "any", "unknown"

# Longer sentences are split into sliding windows of this many words, with 50% overlap.
_WINDOW_WORDS = 64
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+(?=[^\d\s])")
# The scope of a negation extends to the end of its clause.
_NEGATED = re.compile(
    rb"(?:\b(?:not(?! only)|never|neither|no longer|instead of|rather than|unlike)|n't|n\xe2\x80\x99t)"
    rb"(?:\s++(?!but\b)[^\s,;:]++)++"
)

_EXAMPLES_PER_CLASS = 200
_NOTICE_HINT = r"(?i)licen[cs]|copyright|rights reserved|public domain|redistribut|permission|warrant"
_TEMPERATURES = np.geomspace(0.25, 4, 33)
_PENALTY = 1e-5

_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(128, 256)}
_FOLDED_BYTES = bytes(byte if byte in _WORD_BYTES else ord(" ") for byte in range(256))

# A sentence and its class labels.
_Example = tuple[str, tuple[str, ...]]


@dataclass(frozen=True)
class NGrams:
    """Feature vocabulary: unigrams (``words``) indexed from 0, followed by bigrams (encoded ``pairs`` of word ids)."""

    words: pa.Array
    pairs: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "NGrams":
        """Build a vocabulary from all unigrams and bigrams in ``texts``."""
        words = pc.unique(_tokenize(texts).flatten())
        unigrams = cls(words.filter(pc.not_equal(words, "")), np.empty(0, np.int64))
        return replace(unigrams, pairs=np.unique(unigrams._known(texts)[3]))

    def __len__(self) -> int:
        return len(self.words) + len(self.pairs)

    def find(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Vectorize texts as a binary CSR matrix, where text i has ``features[offsets[i]:offsets[i + 1]]``."""
        word_rows, word_ids, pair_rows, pair_codes = self._known(texts)
        indices = np.searchsorted(self.pairs, pair_codes).clip(max=len(self.pairs) - 1)
        known = self.pairs[indices] == pair_codes
        cells = [
            word_rows * len(self) + word_ids,
            pair_rows[known] * len(self) + len(self.words) + indices[known],
        ]
        cells = np.sort(np.concatenate(cells))
        rows, features = np.divmod(cells[np.diff(cells, prepend=-1) > 0], len(self))
        return np.searchsorted(rows, np.arange(len(texts) + 1)), features

    def _known(self, texts: Sequence[str]) -> tuple[np.ndarray, ...]:
        """Return the rows and ids of in-vocabulary words, then the rows and codes of the bigrams they form."""
        tokens = _tokenize(texts)
        rows = pc.list_parent_indices(tokens).to_numpy()
        ids = (
            pc.index_in(tokens.flatten(), self.words)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        known = ids >= 0
        pair_starts = np.flatnonzero(known[:-1] & known[1:] & (rows[:-1] == rows[1:]))
        return (
            rows[known],
            ids[known],
            rows[pair_starts],
            ids[pair_starts] * len(self.words) + ids[pair_starts + 1],
        )


@dataclass(frozen=True)
class LicenseModel:
    """The fitted classifier.

    classes: ``ANY`` followed by the families, in the row order of ``weights``.
    templates: for each family, the feature set of each of its names and notices.
    min_probability: the decision threshold; a statement is reported as unknown if no family reaches it.
    """

    ngrams: NGrams
    classes: tuple[str, ...]
    weights: np.ndarray
    intercepts: np.ndarray
    templates: Mapping[str, list[frozenset[int]]]
    temperature: float = 1.0
    min_probability: float = 0.5

    def probabilities(self, offsets: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each row from ``NGrams.find``, capped at the probability of ``ANY``."""
        logits = (
            _sparse_matmul(
                self.weights,
                features,
                _offsets_to_row_indices(offsets),
                len(offsets) - 1,
            ).T
            + self.intercepts
        )
        probs = _sigmoid(logits / self.temperature)
        return np.minimum(probs, probs[:, :1])

    def likeness(self, family: str, features: np.ndarray) -> float:
        """Return the maximum containment: the largest fraction of any family template found in ``features``."""
        present = set(features.tolist())
        return max(
            (
                len(tmpl & present) / len(tmpl)
                for tmpl in self.templates.get(family, ())
            ),
            default=0.0,
        )


def split_sentences(paragraph: str) -> list[str]:
    """Split a paragraph into sentences, and long sentences into overlapping windows, without dropping any words."""
    segments, step = [], _WINDOW_WORDS // 2
    for sentence in _SENTENCE_END.split(paragraph):
        words = sentence.split() if sentence.count(" ") >= _WINDOW_WORDS else []
        segments += [
            " ".join(words[i : i + _WINDOW_WORDS])
            for i in range(0, len(words) - step, step)
        ] or [sentence]
    return segments


def fit_license_model(
    docs: DataFrame, *, background_rows: int = 1000, **options
) -> LicenseModel:
    """Run ``train_classifier`` with up to ``background_rows`` lines of ``docs`` as negatives. ``docs`` may be empty."""
    sampled = docs.filter(
        hash_fraction("doc_id", "text") * docs.count() < background_rows
    )
    lines = sampled.select(
        F.explode(F.split(sanitize_utf8(F.col("text")), "\n")).alias("line")
    )
    negatives = lines.filter(
        F.col("line").rlike(r"\S") & ~F.col("line").rlike(_NOTICE_HINT)
    ).distinct()
    return train_classifier(
        [
            row.line
            for row in negatives.orderBy(F.xxhash64("line")).take(background_rows)
        ],
        **options,
    )


def train_classifier(
    background: Sequence[str],
    *,
    families: Mapping[str, LicenseFamily] = FAMILIES,
    false_family_rate: float = 0.02,
    steps: int = 150,
    seed: int = 0,
) -> LicenseModel:
    """Train and calibrate a classifier on synthetic licence statements, using ``background`` lines as negatives.

    false_family_rate: the fraction of held-out unknown licences that may be misclassified as a known family.
    steps: the number of gradient steps.
    """
    rng = random.Random(seed)
    classes = (ANY, *families)
    family_texts = {
        name: [*family.names, *family.notices] for name, family in families.items()
    }
    # Calibrate on licences and prose unseen in training, as that is what the model faces at inference time.
    training = _generate_statements(
        families, [name for i, name in enumerate(OTHER_LICENSES) if i % 3], rng
    )
    held_out = _generate_statements(families, OTHER_LICENSES[::3], rng)
    ngrams = NGrams.of(
        [
            *(text for text, _ in training),
            *HARD_NEGATIVE_EXAMPLES,
            *sum(family_texts.values(), []),
        ]
    )
    weights, intercepts = _fit_regressions(
        ngrams, classes, _augment_with_context(training, background[::2], rng), steps
    )
    templates = {
        name: [
            frozenset(ngrams.find(split_sentences(text))[1].tolist())
            for text in family_texts[name]
        ]
        for name in families
    }
    model = LicenseModel(ngrams, classes, weights, intercepts, templates)
    return _calibrate(
        model, _augment_with_context(held_out, background[1::2], rng), false_family_rate
    )


def _tokenize(texts: Sequence[str]) -> pa.ListArray:
    """Split each text into lowercase words, uppercasing those in the scope of a negation."""
    mark_negations = partial(_NEGATED.sub, lambda match: match[0].upper())
    normalized = [
        mark_negations(text.encode().lower().replace(b"licenc", b"licens")).translate(
            _FOLDED_BYTES
        )
        for text in texts
    ]
    return pc.ascii_split_whitespace(
        pa.array(normalized, pa.binary()).view(pa.string())
    )


def _generate_statements(
    families: Mapping[str, LicenseFamily],
    other_licenses: Sequence[str],
    rng: random.Random,
) -> list[_Example]:
    """Generate labelled single-licence, multi-licence and negated statements."""
    statements = []
    named_families = [label for label, family in families.items() if family.names]
    for label, family in {
        **families,
        UNKNOWN: LicenseFamily(tuple(other_licenses)),
    }.items():
        for phrase in rng.choices(family.names + family.notices, k=_EXAMPLES_PER_CLASS):
            text = (
                rng.choice(GRANTS).format(phrase)
                if phrase in family.names
                else rng.choice(split_sentences(phrase))
            )
            statements.append((text, (label,)))
    for _ in range(_EXAMPLES_PER_CLASS * len(named_families) // 2):
        labels = rng.choices(named_families, k=rng.randint(2, 3))
        *names, last = (rng.choice(families[label].names) for label in labels)
        statements.append(
            (
                rng.choice(GRANTS).format(
                    rng.choice([" or ", " and "]).join([*names, last])
                ),
                (*labels,),
            )
        )
        if rng.random() < 0.2:
            statements.append((rng.choice(DENIALS).format(last), ()))
            statements.append(
                (rng.choice(GRANTS).format(f"{names[0]}, not the {last}"), (labels[0],))
            )
    return statements


def _augment_with_context(
    statements: list[_Example], background: Sequence[str], rng: random.Random
) -> list[_Example]:
    """Randomly prefix statements with prose or a copyright line, and add negative examples."""
    prose = [sentence for line in background for sentence in split_sentences(line)]

    def add_prefix(text: str) -> str:
        copyright_line = f"Copyright (c) {rng.randint(1990, 2030)} the authors"
        return (
            f"{rng.choice(['', '', copyright_line, rng.choice(prose or [''])])} {text}"
        )

    negatives = [*prose, *map(add_prefix, HARD_NEGATIVE_EXAMPLES * 10), *[""] * 10]
    negatives += [
        " ".join(line.split()[: rng.randint(1, 8)])
        for line in HARD_NEGATIVE_EXAMPLES * 3
    ]
    return [
        *((add_prefix(text), labels) for text, labels in statements),
        *((text, ()) for text in negatives),
    ]


def _fit_regressions(
    ngrams: NGrams, classes: Sequence[str], examples: list[_Example], steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit all logistic regressions at once, using Nesterov accelerated gradient descent with per-feature step sizes."""
    (offsets, features), y_true = (
        ngrams.find([text for text, _ in examples]),
        _label_matrix(examples, classes).T,
    )
    # Model the intercept as an extra feature that is present in every example.
    rows = np.append(_offsets_to_row_indices(offsets), np.arange(len(examples)))
    features = np.append(features, np.full(len(examples), len(ngrams)))
    penalty = np.append(np.full(len(ngrams), _PENALTY * len(examples)), 0)
    step_sizes = 1 / (np.bincount(features) + _EXAMPLES_PER_CLASS / 10 + penalty)
    weights = lookahead = np.zeros((len(classes), len(ngrams) + 1))
    for step in range(steps):
        errors = (
            _sigmoid(_sparse_matmul(lookahead, features, rows, len(examples))) - y_true
        )
        updated = lookahead - step_sizes * (
            _sparse_matmul(errors, rows, features, len(penalty)) + penalty * lookahead
        )
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights[:, :-1], weights[:, -1]


def _calibrate(
    model: LicenseModel, held_out: list[_Example], false_family_rate: float
) -> LicenseModel:
    """Choose the temperature that minimizes log loss, then the probability threshold that rejects unknown licences."""
    feature_matrix = model.ngrams.find([text for text, _ in held_out])
    y_true = _label_matrix(held_out, model.classes)

    def log_loss(candidate: LicenseModel) -> float:
        return -np.log(
            1 - np.abs(candidate.probabilities(*feature_matrix) - y_true) + 1e-12
        ).mean()

    model = min(
        (
            replace(model, temperature=float(temperature))
            for temperature in _TEMPERATURES
        ),
        key=log_loss,
    )
    unknown_matrix = model.ngrams.find(
        [text for text, labels in held_out if UNKNOWN in labels]
    )
    max_probs = model.probabilities(*unknown_matrix)[:, 1:].max(axis=1)
    return replace(
        model,
        min_probability=max(
            model.min_probability, float(np.quantile(max_probs, 1 - false_family_rate))
        ),
    )


def _label_matrix(examples: list[_Example], classes: Sequence[str]) -> np.ndarray:
    return np.array(
        [
            [bool(labels), *(name in labels for name in classes[1:])]
            for _, labels in examples
        ]
    )


def _offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _sparse_matmul(
    values: np.ndarray, sources: np.ndarray, targets: np.ndarray, size: int
) -> np.ndarray:
    """Multiply each row of ``values`` by the sparse matrix with a 1 at each (source, target) coordinate."""
    return np.array([np.bincount(targets, row[sources], size) for row in values])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


pickle_module_by_value(__name__)
