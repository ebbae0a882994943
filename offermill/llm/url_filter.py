"""URL-based filtering of corpus pages.

Explicit rules take precedence. Other URLs are classified by multinomial naive Bayes over the words that
``segmentation`` extracts from the host and path. Matching words rather than substrings blocks ``bestcasinoonline``
without a false positive on ``essexlibrary``. The rules, lexicon and weights are DataFrames and can be any size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.functions.columns import alias_columns
from offermill.llm.segmentation import letter_runs, segment_names
from offermill.operators.skew import lookup_small
from offermill.session import materialize

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ADDRESS_COLUMNS = ["host", "path"]


@dataclass(frozen=True)
class UrlModel:
    """A segmentation ``lexicon`` and the log-odds of blocking: ``weights`` per URL part and word, and a ``prior``."""

    lexicon: DataFrame
    weights: DataFrame
    prior: float


def split_url(url: Column) -> list[Column]:
    """Extract ``host`` (from the first ``://`` to ``/``, ``?`` or ``#``) and ``path`` (up to ``?`` or ``#``).

    ASCII letters in the host are lowercased. Both values are empty if the URL is null or has no ``://``.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return [_lower_ascii(host).alias("host"), path.alias("path")]


def fit_url_model(
    labelled: DataFrame, lexicon: DataFrame, *, smoothing: float = 0.1
) -> UrlModel:
    """Fit naive Bayes on all ``labelled`` rows (``url``, ``blocked``), with additive ``smoothing`` of word counts.

    Host words and path words are separate features. Rows with a null label are ignored, and duplicates are
    counted each time. With no training rows, every URL gets a probability of 0.5.
    """
    examples = materialize(
        labelled.filter(F.col("blocked").isNotNull()).select(
            "blocked", *split_url(F.col("url"))
        )
    )
    class_counts = F.count_if("blocked").alias(BLOCK), F.count_if(
        ~F.col("blocked")
    ).alias(ALLOW)
    names = _names(examples)
    words = lookup_small(names, segment_names(names, lexicon), ["name"]).withColumn(
        "word", F.explode("words")
    )
    counts = materialize(words.groupBy("part", "word").agg(*class_counts))
    totals = counts.agg(
        *(
            F.sum(F.col(verdict) + smoothing).alias(verdict)
            for verdict in (BLOCK, ALLOW)
        )
    ).first()
    block_likelihood, allow_likelihood = (
        (F.col(verdict) + smoothing) / (totals[verdict] or 1)
        for verdict in (BLOCK, ALLOW)
    )
    blocked_count, allowed_count = examples.agg(*class_counts).first()
    weights = counts.select(
        "part", "word", F.log(block_likelihood / allow_likelihood).alias("weight")
    )
    return UrlModel(
        lexicon, weights, math.log((blocked_count + 1) / (allowed_count + 1))
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    model: UrlModel,
    *,
    carry: Sequence[str | Column] = ("page_id",),
    min_probability: float = 0.9,
) -> DataFrame:
    """Classify each row of ``pages`` by ``url``, returning the ``carry`` columns, ``host``, ``path`` and ``verdict``.

    rules: a DataFrame with ``RULES_SCHEMA``. A rule matches by path prefix on its host and all subdomains. The longest
        match wins and is reported in ``rule``; ties go to the longer host, then to 'block'.
    min_probability: URLs with no matching rule are blocked at or above this ``block_probability``.

    ``host_words`` holds the segmented host. URLs are never truncated, and out-of-vocabulary words do not affect the
    score. Null or malformed URLs get an empty host and path, and the model's prior. Rules containing nulls are
    ignored. Duplicate rows are preserved, and empty input gives empty output. Other columns are dropped, and result
    columns overwrite ``carry`` columns of the same name.
    """
    parsed = materialize(
        pages.select(F.struct(*carry).alias("carried"), *split_url(F.col("url")))
    )
    urls = materialize(parsed.select(*_ADDRESS_COLUMNS).distinct())
    scores_and_rules = _score_addresses(urls, model).join(
        _match_longest_rules(urls, rules), _ADDRESS_COLUMNS, "full"
    )
    probability = 1 / (1 + F.exp(-F.coalesce("weight", F.lit(0.0)) - model.prior))
    results = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("rule.name"),
        "verdict": F.coalesce(
            "rule.verdict", F.when(probability >= min_probability, BLOCK), F.lit(ALLOW)
        ),
        "block_probability": F.round(probability, 6),
        "host_words": F.coalesce("host_words", F.array()),
    }
    passthrough = {
        name: F.col("carried")[name] for name in parsed.schema["carried"].dataType.names
    }
    return lookup_small(parsed, scores_and_rules, _ADDRESS_COLUMNS, "left").select(
        *alias_columns(passthrough | results)
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _names(urls: DataFrame) -> DataFrame:
    """Explode URLs into one row per run of letters (``name``), with its ``part`` and position in it (``place``)."""
    text_by_part = F.create_map(
        F.lit("host"),
        "host",
        F.lit("path"),
        F.coalesce(F.try_url_decode("path"), "path"),
    )
    parts = urls.select("*", F.explode(text_by_part).alias("part", "text"))
    return parts.select(
        *urls.columns,
        "part",
        F.posexplode(letter_runs(F.col("text"))).alias("place", "name"),
    )


def _score_addresses(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Return the total ``weight`` and ``host_words`` of each URL containing letters. Each name is segmented once."""
    names = _names(urls)
    distinct_names = materialize(names.select("part", "name").distinct())
    words = distinct_names.join(
        segment_names(distinct_names, model.lexicon), "name"
    ).withColumn("word", F.explode("words"))
    word_weights = lookup_small(words, model.weights, ["part", "word"], "left")
    name_weights = word_weights.groupBy("part", "name", "words").agg(
        F.sum("weight").alias("weight")
    )
    host_segments = F.sort_array(
        F.collect_list(F.when(F.col("part") == "host", F.struct("place", "words")))
    )
    return (
        lookup_small(names, name_weights, ["part", "name"])
        .groupBy(*_ADDRESS_COLUMNS)
        .agg(
            F.sum("weight").alias("weight"),
            F.flatten(host_segments["words"]).alias("host_words"),
        )
    )


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` for each URL with a match.

    The join keys are host suffixes and path prefixes, generated only for lengths that occur in the rules. Each URL
    therefore joins only to matching rules, however many rules its host has.
    """
    rules = rules.select(
        _lower_ascii(F.col("host")).alias("domain"),
        F.col("path").alias("start"),
        "verdict",
    )
    rules = materialize(rules.dropna().distinct())
    rule_sizes = rules.agg(
        F.collect_set(F.size(F.split("domain", r"\."))),
        F.collect_set(F.length("start")),
    ).first()
    label_counts, prefix_lengths = (
        F.lit(sizes).cast("array<int>") for sizes in rule_sizes
    )
    domains = F.transform(
        label_counts,
        lambda count: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -count
        ),
    )
    prefixes = F.transform(prefix_lengths, lambda length: F.left("path", length))
    candidates = urls.withColumn("domain", F.explode(F.array_distinct(domains)))
    domain_matches = lookup_small(
        candidates, rules.select("domain").distinct(), ["domain"], "left_semi"
    )
    rule_matches = lookup_small(
        domain_matches.withColumn("start", F.explode(F.array_distinct(prefixes))),
        rules,
        ["domain", "start"],
    )
    rule_name = F.concat("domain", "start")
    precedence = F.struct(
        F.length(rule_name), F.length("domain"), "verdict", rule_name.alias("name")
    )
    return rule_matches.groupBy(*_ADDRESS_COLUMNS).agg(F.max(precedence).alias("rule"))
