"""Language identification that combines a document's text, host and declared language.

    posterior(l)  ∝  P(text | l) · P(declared language | l) · P(l | host)

The last two terms are estimated from the corpus, using each text's language probabilities as soft votes.
Priors are smoothed hierarchically: host toward domain, domain toward suffix (TLD), and suffix toward the whole
corpus. The vectors below have one entry per known language, plus a final entry for all others.
"""

from collections.abc import Collection, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.functions.columns import constant_array, let, map_lookup
from offermill.llm.corpus import ROW_KEY, to_keyed_rows, row_key
from offermill.llm.language_model import TextModel
from offermill.operators.skew import lookup_small
from offermill.session import materialize

# Country-code TLDs with a single dominant language.
SUFFIXES_OF_LANGUAGE = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "vi": ("vn",),
    "zh": ("cn", "tw"),
}

# Priors before observing the corpus: the odds in favor of a suffix's dominant language, and the
# probability that a declared language is informative rather than random.
_SUFFIX_ODDS = 20.0
_DECLARATION_TRUST = 0.9

# Fraction of texts assumed independent of host and markup. Prevents a large host from overriding clear text evidence.
_PRIOR_SMOOTHING = 0.01

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_DOMAIN = r"(?:^|\.)([^.]+\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+\.[a-z][^.]*)$"
_SUFFIX = r"\.([a-z][^.]*)$"

# An unclosed script, style or comment extends to the end of the page, as in a browser.
# The content of an unclosed navigation element is kept.
_NOT_PROSE = (
    r"(?is)<(?:(script|style)[\s/>].*?(?:</\1\s*>|\z)"
    r"|(nav|footer|aside)[\s/>][^<]*+(?:<(?!/?\2[\s/>])[^<]*+)*+</\2\s*>"
    r"|!--.*?(?:-->|\z)|[^<>]*+>)|&#?\w++;"
)
_DECLARATIONS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]+)""",
)


def page_text(html: Column) -> Column:
    """Extract a page's text by stripping tags, entities, comments, scripts, styles and navigation."""
    return F.regexp_replace(html, _NOT_PROSE, " ")


def declared_language(html: Column) -> Column:
    """Extract the language from the ``html`` tag, falling back to a content-language ``meta`` tag, then null."""
    return F.coalesce(
        *(
            F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
            for pattern in _DECLARATIONS
        )
    )


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    *,
    address: Column | None = None,
    declared: Column | None = None,
    carry: Sequence[str | Column] = ("doc_id",),
    wanted: Collection[str] | None = None,
    min_confidence: float = 0.65,
    prior_weight: float = 10.0,
) -> DataFrame:
    """Return the ``carry`` columns, ``language``, ``confidence`` and ``accepted`` for each row of ``docs``.

    address: a URL, host name or source name.
    declared: a language tag such as ``de-AT``.
    wanted: the languages to accept; defaults to all of the model's languages.
    prior_weight: the number of texts at which a host's own votes weigh as much as the parent-level prior.

    A final column, ``text_language``, holds the text-only prediction. Texts are never truncated. A text that is
    null, has no letters or matches no known language gets a null language and is not accepted; without letters
    its confidence is 0. Rows without an address are treated as one host, and null declarations are ignored.
    Ties go to the language that sorts first. Duplicate rows are each counted and returned, and empty input gives
    empty output. Other columns are ignored, and result columns overwrite ``carry`` columns of the same name.
    """
    languages = model.languages
    null_string = F.lit(None).cast("string")
    scored = docs.select(
        F.struct(*carry).alias("carried"),
        _extract_host(null_string if address is None else address).alias("host"),
        _language_tag_index(
            null_string if declared is None else declared, languages
        ).alias("declared"),
        model.score(F.col("text")).alias("score"),
    )
    scored = materialize(scored.select("carried", "host", "declared", "score.*"))
    has_letters = F.col("n_letters") > 0
    votes = F.transform(
        _softmax(F.col("log_likelihoods")),
        lambda prob: prob * has_letters.cast("double"),
    )
    doc_votes = scored.withColumn("votes", votes)
    n_classes = len(languages) + 1

    by_declaration = {
        row[0]: np.array(row[1])
        for row in _sum_votes(doc_votes, "declared", n_classes).collect()
    }
    hosts = _host_priors(
        doc_votes,
        languages,
        sum(by_declaration.values(), np.ones(n_classes)),
        prior_weight,
    )
    prior = _leave_one_out_prior(
        F.col("host_votes"), F.col("votes"), F.col("domain_prior"), prior_weight
    )
    declaration_matrix = constant_array(
        _declaration_likelihoods(by_declaration, n_classes, prior_weight),
        "array<double>",
    )
    declaration_probs = F.coalesce(
        F.get(declaration_matrix, F.col("declared")),
        F.array_repeat(F.lit(1.0), n_classes),
    )
    context_scores = F.zip_with(
        prior,
        declaration_probs,
        lambda x, y: _smoothed_log_prob(x, n_classes)
        + _smoothed_log_prob(y, n_classes),
    )
    posterior = _softmax(
        F.zip_with("log_likelihoods", context_scores, lambda x, y: x + y)
    )

    with_posterior = lookup_small(doc_votes, hosts, ["host"]).withColumn(
        "posterior", posterior
    )
    predictions = with_posterior.select(
        "carried",
        F.when(has_letters, _most_likely_language(F.col("posterior"), languages)).alias(
            "language"
        ),
        F.when(has_letters, F.round(F.array_max("posterior"), 6))
        .otherwise(0.0)
        .alias("confidence"),
        F.when(
            has_letters, _most_likely_language(F.col("log_likelihoods"), languages)
        ).alias("text_language"),
    )
    is_wanted = F.col("language").isin(list(languages if wanted is None else wanted))
    accepted = F.coalesce(
        is_wanted & (F.col("confidence") >= min_confidence), F.lit(False)
    )
    result_cols = ("language", "confidence", "accepted", "text_language")
    carry_cols = [
        F.col("carried")[c].alias(c)
        for c in scored.schema["carried"].dataType.names
        if c not in result_cols
    ]
    return predictions.withColumn("accepted", accepted).select(
        *carry_cols, *result_cols
    )


def keep_identified(docs: DataFrame, model: TextModel, **options) -> DataFrame:
    """Return the rows that ``identify_languages`` accepts, with all columns and ``lang`` set to the prediction.

    Rows with the same ID and text are filtered together: all are kept if any of them is accepted.
    """
    label = F.col("lang").cast("string").alias("label")
    predictions = identify_languages(docs, model, carry=[*row_key(), label], **options)
    accepted_language = F.when(F.col("accepted"), F.col("language"))
    # Most rows keep their label, so join only the relabelled and rejected keys back to the documents.
    overrides = (
        predictions.groupBy(*ROW_KEY)
        .agg(
            F.min(accepted_language).alias("answer"),
            F.every(
                F.coalesce(accepted_language == F.col("label"), F.lit(False))
            ).alias("as_is"),
        )
        .filter(~F.col("as_is"))
    )
    joined = lookup_small(to_keyed_rows(docs), overrides, ROW_KEY, "left")
    relabelled = F.col("row").withField("lang", F.coalesce("answer", "row.lang"))
    return (
        joined.filter("as_is IS NULL OR answer IS NOT NULL")
        .select(relabelled.alias("row"))
        .select("row.*")
    )


def _host_priors(
    doc_votes: DataFrame,
    languages: Sequence[str],
    corpus_votes: np.ndarray,
    weight: float,
) -> DataFrame:
    """Return ``host_votes`` for each ``host``, and a ``domain_prior`` estimated from outside that host."""
    n_classes = len(corpus_votes)
    domain = F.coalesce(
        F.nullif(F.regexp_extract("host", _DOMAIN, 1), F.lit("")), "host"
    )
    levels = {"domain": domain, "suffix": F.regexp_extract("host", _SUFFIX, 1)}
    hosts = joined = materialize(
        _sum_votes(doc_votes, "host", n_classes).withColumns(levels)
    )
    for level in levels:
        joined = lookup_small(
            joined,
            _sum_votes(hosts, level, n_classes).toDF(level, f"{level}_votes"),
            [level],
        )

    index_by_suffix = {
        suffix: i
        for i, name in enumerate(languages)
        for suffix in SUFFIXES_OF_LANGUAGE.get(name, ())
    }
    dominant_index = (
        map_lookup(F.col("suffix"), index_by_suffix) if index_by_suffix else F.lit(-1)
    )
    boosted_votes = F.transform(
        constant_array(corpus_votes.tolist(), "double"),
        lambda votes, i: votes
        * F.when(i == dominant_index, _SUFFIX_ODDS).otherwise(1.0),
    )
    suffix_prior = _leave_one_out_prior(
        F.col("suffix_votes"), F.col("domain_votes"), _normalize(boosted_votes), weight
    )
    domain_prior = _leave_one_out_prior(
        F.col("domain_votes"), F.col("votes"), suffix_prior, weight
    )
    return joined.select(
        "host", F.col("votes").alias("host_votes"), domain_prior.alias("domain_prior")
    )


def _declaration_likelihoods(
    votes: dict[int | None, np.ndarray], n_classes: int, weight: float
) -> list[list[float]]:
    """Estimate P(declared | language), with one row per declared language.

    A tag that templates add to every page provides only weak evidence.
    """
    prior = (
        _DECLARATION_TRUST * np.eye(n_classes) + (1 - _DECLARATION_TRUST) / n_classes
    )
    counts = weight * prior + np.array(
        [votes.get(declared, np.zeros(n_classes)) for declared in range(n_classes)]
    )
    return (counts / counts.sum(axis=0)).tolist()


def _sum_votes(df: DataFrame, key: str, n_classes: int) -> DataFrame:
    sums = [F.sum(F.col("votes")[i]) for i in range(n_classes)]
    return df.groupBy(key).agg(F.array(*sums).alias("votes"))


def _leave_one_out_prior(
    group_votes: Column, own_votes: Column, parent_prior: Column, weight: float
) -> Column:
    """Estimate a member's prior from its group, excluding its own votes to avoid double-counting its evidence."""
    other_votes = F.zip_with(
        group_votes, own_votes, lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    return _normalize(
        F.zip_with(other_votes, parent_prior, lambda votes, prob: votes + weight * prob)
    )


def _smoothed_log_prob(prob: Column, n_classes: int) -> Column:
    return F.log((1 - _PRIOR_SMOOTHING) * prob + _PRIOR_SMOOTHING / n_classes)


def _normalize(vector: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            total, lambda divisor: F.transform(values, lambda value: value / divisor)
        )

    return let(vector, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda max_value: F.transform(
                values, lambda value: F.exp(value - max_value)
            ),
        )

    return _normalize(let(logits, exponentiate))


def _most_likely_language(scores: Column, languages: Sequence[str]) -> Column:
    return F.get(
        constant_array(languages, "string"),
        (F.array_position(scores, F.array_max(scores)) - 1).cast("int"),
    )


def _extract_host(address: Column) -> Column:
    return F.coalesce(
        F.btrim(F.regexp_extract(F.lower(address), _HOST, 1), F.lit(".")), F.lit("")
    )


def _language_tag_index(tag: Column, languages: Sequence[str]) -> Column:
    """Return the vector index for a language tag, or null if the tag is missing or malformed."""
    code = F.regexp_extract(F.lower(tag), r"^\s*([a-z]{2,3})(?![a-z])", 1)
    index = F.array_position(constant_array(languages, "string"), code) - 1
    return F.when(index >= 0, index).when(code != "", len(languages)).cast("int")
