"""Segment names written without spaces, such as ``bestonlinecasino``, into their most likely words.

The Viterbi algorithm finds the minimum-cost segmentation under a unigram language model. The lexicon stays a
DataFrame, so it can be any size: each distinct name is joined only to the words that are its substrings.
"""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.functions.columns import let
from offermill.operators.skew import lookup, measure_keys, prune_by_keys
from offermill.session import materialize, create_local_table

# Maximum length of a hostname label, and of a candidate word within one.
MAX_NAME_LETTERS, MAX_WORD_LETTERS = 63, 24

# An out-of-vocabulary segment costs as much as a very rare word, plus a uniform random draw per letter.
UNKNOWN_COST = math.log(1e6)
LETTER_COST = math.log(26)

# Probability mass reserved for the seed words.
SEED_WORD_SHARE = 0.05


def letter_runs(text: Column) -> Column:
    """Extract lowercased runs of letters, splitting any that exceed ``MAX_NAME_LETTERS``."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(rf"\p{{L}}{{1,{MAX_NAME_LETTERS}}}"), 0
    )


def fit_lexicon(
    docs: DataFrame, text: Column, seed_words: Collection[str] = ()
) -> DataFrame:
    """Fit a unigram lexicon on the full texts, returning each ``word`` and its ``cost`` (negative log probability).

    seed_words: words to include regardless of their frequency in the texts.

    Null and empty texts contribute no words, and duplicate texts are counted each time. If the texts contain
    no words, the lexicon holds only the seed words.
    """
    tokens = docs.select(
        F.explode(F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)).alias("word")
    )
    corpus_words = tokens.select(
        F.lower("word").alias("word"), F.lit(1).alias("count"), F.lit(0).alias("listed")
    )
    seeds = create_local_table(
        docs.sparkSession,
        [(word, 0, 1) for word in set(seed_words)],
        "word string, count int, listed int",
    )
    word_counts = materialize(
        corpus_words.union(seeds).groupBy("word").sum().toDF("word", "count", "listed")
    )
    total = word_counts.agg(F.sum("count")).first()[0] or 1
    probability = F.col("count") * ((1 - SEED_WORD_SHARE) / total) + F.col("listed") * (
        SEED_WORD_SHARE / max(len(set(seed_words)), 1)
    )
    return word_counts.select("word", (-F.log(probability)).alias("cost"))


def segment_names(names: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Segment each distinct ``name``, as extracted by ``letter_runs``, into ``words``.

    Ties are broken in favor of the longest last word, then the longest preceding word, and so on.
    """

    def substrings_from(start: Column) -> Column:
        lengths = F.sequence(
            F.lit(1), F.least(F.length("name") - start + 1, F.lit(MAX_WORD_LETTERS))
        )
        return F.transform(lengths, lambda length: F.substr("name", start, length))

    distinct_names = materialize(names.select("name").distinct())
    substrings = F.array_distinct(
        F.flatten(F.transform(F.sequence(F.lit(1), F.length("name")), substrings_from))
    )
    candidates = distinct_names.select("name", F.explode(substrings).alias("word"))
    key_stats = measure_keys(candidates, ["word"])
    matches = lookup(
        candidates,
        prune_by_keys(lexicon, candidates, key_stats),
        ["word"],
        load=key_stats,
    )
    costs = matches.groupBy("name").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "cost"))).alias("costs")
    )
    return distinct_names.join(costs, "name", "left").select(
        "name", _viterbi(F.col("name"), F.col("costs")).alias("words")
    )


def _viterbi(name: Column, costs: Column) -> Column:
    """Return the minimum-cost segmentation of ``name``.

    State i holds the best segmentation of the first i letters: its cost, the start of its last word, and its words.
    """

    def append_best_state(states: Column, end: Column) -> Column:
        def extend_state(prev_state: Column, start: Column) -> Column:
            def append_word(word: Column) -> Column:
                cost = F.coalesce(
                    F.try_element_at(costs, word),
                    UNKNOWN_COST + LETTER_COST * (end - start),
                )
                return _viterbi_state(
                    prev_state["cost"] + cost,
                    start,
                    F.array_append(prev_state["words"], word),
                )

            return let(F.substr(name, start + 1, end - start), append_word)

        return F.array_append(states, F.array_min(F.transform(states, extend_state)))

    initial = F.array(
        _viterbi_state(F.lit(0.0), F.lit(0), F.array().cast("array<string>"))
    )
    return F.element_at(
        F.aggregate(F.sequence(F.lit(1), F.length(name)), initial, append_best_state),
        -1,
    )["words"]


def _viterbi_state(cost: Column, start: Column, words: Column) -> Column:
    return F.struct(cost.alias("cost"), start.alias("start"), words.alias("words"))
