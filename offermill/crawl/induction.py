"""Wrapper induction: learn a site's field selectors by evaluating candidates on labelled pages.

1. Generate candidates from the tags, classes and attributes that occur on enough pages.
2. Apply each candidate to every page, exactly as in extraction, and compare its output with each expected value.
3. Greedily pick the best candidate per field, then repeat on the unmatched pages to find fallback selectors.

Expected values may be stale or cover only part of the displayed text. Extracted text therefore agrees with a value
if it contains it, and scores higher the less extra text it has. This also ranks an element above its ancestors.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.functions.html import Selector, select_elements
from offermill.functions.text import strip
from offermill.session import limit_arrow_batches, materialize

# These patterns only generate candidates, so false matches inside comments and scripts are harmless.
_START_TAG = r"<[a-zA-Z][^<>]*+>"
_TAG_NAME = r"^<([^\s/>]+)"
_ATTRIBUTE = r"""\s([^\s/=>"']++)\s*+=\s*+(?:"[^"]*+"|'[^']*+')?"""
_CLASS_LIST = r"""(?i)\sclass\s*=\s*("[^"]*|'[^']*|[^\s>]*)"""

# Minimum fraction of matched pages on which a selector must agree, regardless of how many expected values are stale.
_MIN_AGREEMENT = 0.3
# Minimum quality of a fallback selector on the remaining pages, relative to the field's first selector.
_MIN_RELATIVE_QUALITY = 0.8
# Selectors reaching this fraction of the best ``merit`` differ only on a few outliers; ``sharpness`` breaks the tie.
_NEAR_BEST_RATIO = 0.98


@dataclass(frozen=True)
class SelectorEvaluation:
    """Metrics for a selector on the pages that earlier selectors did not match.

    matched: number of pages on which the selector matched.
    agreed: number of pages on which the extracted text contains the expected value.
    closeness: fraction of the extracted text covered by the expected value, summed over the agreeing pages.
    """

    selector: Selector
    matched: int
    agreed: int
    closeness: float

    def quality(self) -> float:
        return self.closeness / self.matched

    def merit(self) -> float:
        """Return coverage multiplied by precision."""
        return self.closeness * self.agreed / self.matched

    def sharpness(self) -> tuple:
        """Return a sort key favouring specific selectors to limit false matches: mean closeness, class count, merit."""
        return (
            round(self.closeness / self.agreed, 2),
            len(self.selector.css_class.split()),
            self.merit(),
        )


def find_candidate_selectors(pages: DataFrame, min_pages: int) -> list[Selector]:
    """Return the selectors that match the ``body`` of at least ``min_pages`` pages.

    Each candidate is a tag with one, all or none of its classes. If ``min_pages`` is 1% of the page count,
    there are at most 100 times as many candidates as on an average page.
    """

    def enumerate_selectors(tag: Column) -> Column:
        classes = F.array_union(
            F.array(F.lit(""), F.array_join(tag["classes"], " ")), tag["classes"]
        )
        attrs = F.array_union(
            F.array(F.lit("")), F.array_remove(tag["attributes"], "class")
        )
        by_class = F.transform(
            classes,
            lambda css: F.transform(
                attrs, lambda attr: F.array(tag["name"], css, attr)
            ),
        )
        return F.flatten(by_class)

    def parse_tag(tag: Column) -> Column:
        classes = F.regexp_extract_all(
            F.regexp_extract(tag, _CLASS_LIST, 1), F.lit(r"""[^\s"']+"""), 0
        )
        return F.struct(
            F.lower(F.regexp_extract(tag, _TAG_NAME, 1)).alias("name"),
            classes.alias("classes"),
            F.regexp_extract_all(F.lower(tag), F.lit(_ATTRIBUTE)).alias("attributes"),
        )

    tags = F.array_distinct(F.regexp_extract_all("body", F.lit(_START_TAG), 0))
    selectors = F.array_distinct(
        F.flatten(
            F.transform(
                F.array_distinct(F.transform(tags, parse_tag)), enumerate_selectors
            )
        )
    )
    frequent = (
        pages.select(F.explode(selectors))
        .groupBy("col")
        .count()
        .filter(F.col("count") >= min_pages)
    )
    return [build_selector(*row.col) for row in sorted(frequent.collect())]


def build_selector(tag: str, css_class: str, attribute: str | None) -> Selector:
    """Build a selector for the text of the first match, or for ``attribute`` of the first match that has it."""
    return Selector(tag, css_class, attribute or None, attribute or None)


def learn_selectors(
    examples: DataFrame,
    fields: Sequence[str],
    candidates: Sequence[Selector],
    min_pages: int,
) -> dict[str, list[SelectorEvaluation]]:
    """Learn each field's selectors in fallback order. Each must agree on at least ``min_pages`` pages.

    ``examples`` has the page ``body`` and a column of expected values per field. Null and blank values are ignored.
    """
    learned = {field: [] for field in fields}
    if not candidates:
        return learned
    remaining_scores = materialize(_score_candidates(examples, fields, candidates))
    while best_by_field := _select_best_per_field(
        remaining_scores, candidates, learned, min_pages
    ):
        unmatched = F.lit(False)
        for field, best in best_by_field.items():
            learned[field].append(best)
            unmatched |= (F.col("field") == field) & F.col("closeness")[
                candidates.index(best.selector)
            ].isNull()
        remaining_scores = remaining_scores.filter(unmatched)
    return learned


def extract_fields(
    pages: DataFrame, profile: Mapping[str, Sequence[Selector]]
) -> DataFrame:
    """Add a column per field, extracted from ``body`` by its first matching selector, or null if none matches."""
    flat_profile = {
        f"{field}_{rank}": selector
        for field, selectors in profile.items()
        for rank, selector in enumerate(selectors)
    }
    limit_arrow_batches(pages.sparkSession)
    parsed = (
        pages.withColumn("_read", select_elements(F.col("body"), flat_profile))
        if flat_profile
        else pages
    )
    null_string = F.lit(None).cast("string")
    field_cols = {
        field: [f"_read.{field}_{rank}" for rank in range(len(selectors))]
        for field, selectors in profile.items()
    }
    return parsed.withColumns(
        {field: F.coalesce(*cols, null_string) for field, cols in field_cols.items()}
    ).drop("_read")


def _score_candidates(
    examples: DataFrame, fields: Sequence[str], candidates: Sequence[Selector]
) -> DataFrame:
    """Return one row per page and labelled ``field``, with a ``closeness`` score for each candidate.

    The score is null if the candidate does not match, and 0 if its text does not contain the expected value.
    """
    profile = {
        f"candidate_{index}": selector for index, selector in enumerate(candidates)
    }
    limit_arrow_batches(examples.sparkSession)
    parsed = examples.withColumn("read", select_elements(F.col("body"), profile))
    expected = F.explode(
        F.map_from_arrays(F.lit(list(fields)), F.array(*fields))
    ).alias("field", "known")

    def score_text(text: Column) -> Column:
        contains_expected = text.contains(F.col("trimmed"))
        lengths = (F.length("known"), F.length(text))
        return F.when(contains_expected, F.least(*lengths) / F.greatest(*lengths)).when(
            ~contains_expected, 0.0
        )

    comparisons = parsed.select(F.array("read.*").alias("texts"), expected).withColumn(
        "trimmed", strip("known")
    )
    return comparisons.filter(F.col("trimmed") != "").select(
        "field", F.transform("texts", score_text).alias("closeness")
    )


def _select_best_per_field(
    scores: DataFrame,
    candidates: Sequence[Selector],
    learned: Mapping[str, list[SelectorEvaluation]],
    min_pages: int,
) -> dict[str, SelectorEvaluation]:
    """Return each field's best candidate on the remaining pages, omitting fields where none meets the thresholds."""
    matches = scores.select(
        "field", F.posexplode("closeness").alias("number", "closeness")
    ).dropna()
    aggregations = (
        F.count("*"),
        F.count_if(F.col("closeness") > 0).alias("agreed"),
        F.sum("closeness"),
    )
    candidate_stats = (
        matches.groupBy("field", "number")
        .agg(*aggregations)
        .filter(F.col("agreed") >= min_pages)
    )
    eligible = defaultdict(list)
    for field, index, *metrics in sorted(candidate_stats.collect()):
        evaluation = SelectorEvaluation(candidates[index], *metrics)
        min_quality = (
            _MIN_RELATIVE_QUALITY * learned[field][0].quality() if learned[field] else 0
        )
        if (
            evaluation.agreed >= _MIN_AGREEMENT * evaluation.matched
            and evaluation.quality() >= min_quality
        ):
            eligible[field].append(evaluation)
    return {
        field: _select_best_candidate(evaluations)
        for field, evaluations in eligible.items()
    }


def _select_best_candidate(
    evaluations: Sequence[SelectorEvaluation],
) -> SelectorEvaluation:
    min_merit = _NEAR_BEST_RATIO * max(map(SelectorEvaluation.merit, evaluations))
    return max(
        (result for result in evaluations if result.merit() >= min_merit),
        key=SelectorEvaluation.sharpness,
    )
