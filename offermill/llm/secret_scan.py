"""Detect credentials, using regexes for known formats and tokenization efficiency for all others.

A BPE vocabulary averages about four characters per token on words and identifiers, and fewer than two on random
strings. Digests and generated ids are also random but are not secrets, so they are excluded first. The rest of each
candidate is compared with random strings of the same alphabet and length, both whole and fragment by fragment.
"""

import random
import re
import string
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations, product
from math import log
from statistics import NormalDist, fmean

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from offermill.llm.batches import map_texts
from offermill.llm.tokens import encode
from offermill.session import pickle_module_by_value

# Known secret formats, as kind -> (regex, minimum value length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[a-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 16),
    "hex": (r"(?P<value>[0-9a-f]{32,})", 32),
}
RANDOM_KIND = "random"

_ALLOWLIST_PATTERN = re.compile(r"""(?x)
      (?i: (?:0x|md5-|sha\d+-)? (?:[0-9a-f]{24}|[0-9a-f]{40}|[0-9a-f]{56}|(?:[0-9a-f]{32}){1,4}) )    # a digest
    | sha(?:1|256|384|512)-.+                                                       # a digest in base 64
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                                                   # a ULID
    | [0-9TZ+/_-]+                                                                  # a number, date or time stamp
    """)
_UUID = re.compile(
    r"(?i)(?<![a-z0-9])[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![a-z0-9])"
)
_MEDIA_HEADER = re.compile(r"data:(?:audio|font|image|video)/[\w.+-]{1,40};base64,\Z")
_MEDIA_HEADER_CHARS = 64

# Fragments to test, in fallback order: the whole candidate, each path segment, each identifier part.
_FRAGMENT_PATTERNS = tuple(map(re.compile, (r".+", r"[^/]+", r"[^_-]+")))
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")

# Words in an identifier or path average at least this many characters. In a random string,
# the runs between case or digit transitions average about two.
_NAME_PART_CHARS = 3.5

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_CALIBRATION_STRINGS = 1000
_CALIBRATION_CHARS = 32

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("chars_per_token", pa.float64()),
        ]
    )
)


@dataclass(frozen=True)
class RandomnessConfig:
    """Thresholds for classifying a run of letters, digits and ``+/_-`` as random.

    min_chars: shorter runs are not tested.
    min_distinct_chars: runs with fewer distinct characters, such as divider lines, are never random.
    skip_media: skip the payload of images, audio, video and fonts embedded as data URLs.
    max_chars_per_token: a run with too many case or digit transitions for an identifier is always random at or
        below this ratio.
    max_chars_per_word_token: the same threshold for single-case letters, which may be a rare or foreign word.
    recall: target fraction of comparable random strings to detect, used to calibrate the token count threshold.
        Single-case letters are treated as a word instead if their trigram score exceeds this quantile of
        random strings.
    """

    min_chars: int = 16
    min_distinct_chars: int = 8
    skip_media: bool = True
    max_chars_per_token: float = 2.0
    max_chars_per_word_token: float = 1.5
    recall: float = 0.99


def scan_secrets(
    docs: DataFrame, encoding: Encoding, config: RandomnessConfig = RandomnessConfig()
) -> DataFrame:
    """Add ``secrets``: an array of structs with ``kind``, ``start``, ``end`` and the value's ``chars_per_token``.

    Spans are code point offsets into the full text, end exclusive, sorted by start and then by kind: 'assign'
    (a value and the name it is assigned to), 'access' (a cloud access key), 'hex', and 'random' (detected only
    by tokenization). Spans of the same kind never overlap, and a 'random' span overlaps no other span.

    Null and empty texts get an empty array. Only ``text`` is read, so null ids and duplicate rows get no special
    handling. Empty input gives empty output. An existing ``secrets`` column is replaced; all others are preserved.
    """
    patterns = [
        (kind, re.compile(pattern), min_length)
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
    ]
    candidate_regex = re.compile(rf"[A-Za-z0-9+/_-]{{{config.min_chars},}}={{0,2}}")
    token_rates = _random_token_rates(encoding)
    is_word = _build_word_detector(encoding, config)

    def chars_per_token(value: str) -> float:
        return len(value) / len(encode(encoding, value))

    def find_random_fragments(
        text: str, start: int, end: int, level: int = 0
    ) -> Iterator[tuple]:
        for fragment in _FRAGMENT_PATTERNS[level].finditer(text, start, end):
            if len(fragment[0]) < config.min_chars or _ALLOWLIST_PATTERN.fullmatch(
                fragment[0]
            ):
                continue
            if (ratio := chars_per_token(fragment[0])) <= _chars_per_token_threshold(
                fragment[0], config, token_rates, is_word
            ):
                yield RANDOM_KIND, *fragment.span(), ratio
            elif level + 1 < len(_FRAGMENT_PATTERNS):
                yield from find_random_fragments(text, *fragment.span(), level + 1)

    def scan_text(text: str) -> list[tuple]:
        findings = [
            (kind, *match.span(), chars_per_token(match["value"]))
            for kind, regex, min_length in patterns
            for match in regex.finditer(text)
            if len(match["value"]) >= min_length
        ]
        for run in candidate_regex.finditer(
            _mask_spans(text, sorted(finding[1:3] for finding in findings))
        ):
            header = _MEDIA_HEADER.search(
                text, max(run.start() - _MEDIA_HEADER_CHARS, 0), run.start()
            )
            if not (header and config.skip_media):
                for segment in candidate_regex.finditer(
                    _mask_spans(
                        run[0], [uuid.span() for uuid in _UUID.finditer(run[0])]
                    )
                ):
                    findings += find_random_fragments(
                        text, run.start() + segment.start(), run.start() + segment.end()
                    )
        return sorted(findings, key=lambda finding: finding[1])

    def find_secrets(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(text) for text in texts.to_pylist()], _FINDINGS_TYPE)

    return docs.withColumn(
        "secrets", map_texts(find_secrets, F.col("text"), _FINDINGS_TYPE)
    )


def _mask_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """Replace the spans and their adjacent separators with spaces. ``spans`` must be sorted."""
    parts, prev_end = [], 0
    for start, end in spans:
        if end > prev_end:
            gap = text[prev_end:start]
            parts.append(
                (gap.lstrip("/_-").rjust(len(gap)) if parts else gap)
                .rstrip("/_-")
                .ljust(end - prev_end)
            )
            prev_end = end
    return (
        "".join(parts) + text[prev_end:].lstrip("/_-").rjust(len(text) - prev_end)
        if parts
        else text
    )


def _random_token_rates(encoding: Encoding) -> dict[str, NormalDist]:
    """Estimate the tokens-per-character distribution of random strings for each alphabet."""
    sizes = range(1, len(_CHARACTER_CLASSES) + 1)
    alphabets = [
        "".join(char_classes)
        for size in sizes
        for char_classes in combinations(_CHARACTER_CLASSES, size)
    ]
    return {
        alphabet: _estimate_random_rate(
            alphabet, lambda text: len(encode(encoding, text))
        )
        for alphabet in alphabets
    }


def _build_word_detector(
    encoding: Encoding, config: RandomnessConfig
) -> Callable[[str], bool]:
    """Build a predicate for whether a string's trigrams are more frequent in the vocabulary than random trigrams."""
    letters = string.ascii_lowercase
    rng = random.Random(0)
    counts = Counter(
        _trigrams(b" ".join(encoding.token_byte_values()).lower().decode("latin-1"))
    )
    log_counts = {
        trigram: log(counts[trigram] + 1)
        for trigram in map("".join, product(letters, repeat=3))
    }
    mean = fmean(log_counts.values())

    def score_trigrams(text: str) -> float:
        return (
            sum(
                log_counts.get(trigram, 0) - mean for trigram in _trigrams(text.lower())
            )
            / max(len(text) - 2, 1) ** 0.5
        )

    # Scores are skewed, especially for the shortest runs, so use an empirical quantile from samples of that length.
    scores = sorted(
        score_trigrams("".join(rng.choices(letters, k=config.min_chars)))
        for _ in range(_CALIBRATION_STRINGS)
    )
    threshold = scores[int(config.recall * len(scores))]
    return lambda text: score_trigrams(text) > threshold


def _estimate_random_rate(alphabet: str, metric: Callable[[str], float]) -> NormalDist:
    """Estimate the per-character distribution of ``metric`` by sampling random strings."""
    rng = random.Random(0)
    samples = (
        "".join(rng.choices(alphabet, k=_CALIBRATION_CHARS))
        for _ in range(_CALIBRATION_STRINGS)
    )
    sample_dist = NormalDist.from_samples([metric(sample) for sample in samples])
    return NormalDist(
        sample_dist.mean / _CALIBRATION_CHARS,
        sample_dist.stdev / _CALIBRATION_CHARS**0.5,
    )


def _trigrams(text: str) -> list[str]:
    return [text[start : start + 3] for start in range(len(text) - 2)]


def _chars_per_token_threshold(
    value: str,
    config: RandomnessConfig,
    token_rates: Mapping[str, NormalDist],
    is_word: Callable[[str], bool],
) -> float:
    """Return the maximum chars per token at which a value is random, or 0 if it has too few distinct characters."""
    if len(set(value)) < config.min_distinct_chars:
        return 0
    rate = token_rates[
        "".join(
            chars for chars in _CHARACTER_CLASSES if not set(value).isdisjoint(chars)
        )
    ]
    token_count_dist = NormalDist(
        rate.mean * len(value), rate.stdev * len(value) ** 0.5
    )
    calibrated = len(value) / max(token_count_dist.inv_cdf(1 - config.recall), 1)
    num_parts = len(_NAME_PART_PATTERN.findall(value))
    if num_parts == 1:
        # A foreign compound word may tokenize as poorly as a key, but it consists of common trigrams.
        return (
            config.max_chars_per_word_token
            if is_word(value)
            else max(calibrated, config.max_chars_per_word_token)
        )
    return (
        max(calibrated, config.max_chars_per_token)
        if len(value) < _NAME_PART_CHARS * num_parts
        else calibrated
    )


pickle_module_by_value(__name__)
