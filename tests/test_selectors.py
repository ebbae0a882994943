"""Tests for selector induction from stored listings, on the sample data and after markup changes."""

import re
from zlib import crc32

import pyarrow.parquet as pq

from offermill.models.selectors import (
    EXAMPLE_COLUMNS,
    load_learned_site,
    selector_induction,
)
from offermill.sources.inputs import Inputs, Source
from offermill.sources.workspace import Workspace
from tests.support import dom
from tests.support import page_rules as rules
from tests.support.expected import JOBS, get_oracle
from tests.support.tables import collect_rows, collect_sorted_tuples

CLASS_ATTRIBUTE_PATTERN = re.compile(r'(?<=class=")[^"]*')


def extract_ground_truth(folder):
    """Extract listings by URL with the known selectors, ignoring class order and repeated underscores."""

    def normalize_classes(classes):
        return frozenset(re.sub("_+", "_", classes).split())

    known_classes = {
        normalize_classes(classes): classes for _, classes in rules.MARKUP.values()
    }
    bodies = {
        url: row["body"]
        for url, row in get_oracle(folder).latest("detail_captures").items()
    }
    return {
        url: rules.listing(
            url,
            dom.parse(
                CLASS_ATTRIBUTE_PATTERN.sub(
                    lambda match: known_classes.get(
                        normalize_classes(match[0]), match[0]
                    ),
                    body,
                )
            ),
        )
        for url, body in bodies.items()
        if body is not None
    }


def assert_accurate(rows, ground_truth):
    for field in EXAMPLE_COLUMNS:
        assert (
            sum(row[field] == ground_truth[row["url"]][field] for row in rows)
            >= 0.985 * len(rows)
            > 0
        ), field


def test_learned_selectors_are_accurate_on_held_out_pages(spark, sample, out):
    rows = collect_rows(selector_induction(spark, sample, out))
    ground_truth = extract_ground_truth(sample)
    stored = get_oracle(sample).latest("listing_store")
    assert sorted((row["url"], row["role"] == "train") for row in rows) == sorted(
        (url, url in stored) for url in ground_truth
    )
    assert_accurate([row for row in rows if row["role"] == "apply"], ground_truth)
    report = collect_rows(Workspace(spark, out).snapshot("selector_profile").read())
    assert {row["field"] for row in report} == set(EXAMPLE_COLUMNS)
    assert all(0 < row["agreed"] <= row["matched"] for row in report)


def test_learned_selectors_restore_extraction_after_css_classes_are_renamed(
    spark, sample, tables, out
):
    def rename_classes(body):
        return body and CLASS_ATTRIBUTE_PATTERN.sub(
            lambda match: " ".join(
                f"c{crc32(css_class.encode())}" for css_class in match[0].split()
            ),
            body,
        )

    captures = pq.read_table(f"{sample}/detail_captures.parquet").to_pylist()
    file = tables.add(
        "detail_captures",
        *(row | {"body": rename_classes(row["body"])} for row in captures),
    )
    modified_inputs = Inputs(spark, sample, detail_captures=Source(file))
    ground_truth = extract_ground_truth(sample)
    assert_accurate(
        collect_rows(
            selector_induction(spark, modified_inputs, out).filter("role = 'apply'")
        ),
        ground_truth,
    )

    assert (
        JOBS["detail_extract"](spark, modified_inputs)
        .filter("title IS NOT NULL")
        .isEmpty()
    )
    recovered_rows = collect_rows(
        JOBS["detail_extract"](
            spark, modified_inputs, site=load_learned_site(Workspace(spark, out))
        )
    )
    assert_accurate(recovered_rows, ground_truth)


def test_learns_two_layouts_despite_stale_partial_and_missing_examples(
    spark, tables, any_size
):
    # The pages and names are synthetic.
    def make_page(n):
        seller = (
            f'<b class="who">Seller {n}.</b>'
            if n % 3
            else f"<img alt='Seller {n}.' CLASS=face>"
        )
        return f'<b class="ad">Sale</b><div><p class="box tel"> 09{n:03} · show</p><p class="box">Hi</p>{seller}</div>'

    def make_record(n):
        seller = f"Seller {n if n % 5 else -1}."
        phone = f"09{n:03}" if n % 4 else None
        return {"url": str(n), "published_by": seller, "phone_number": phone}

    tables.add(
        "detail_captures",
        *({"url": str(n), "body": make_page(n)} for n in range(90)),
        {"url": "timed out"},
    )
    tables.add("listing_store", *map(make_record, range(60)))
    actual = collect_sorted_tuples(
        selector_induction(spark, tables.folder),
        "url",
        "published_by",
        "phone",
        "title",
    )
    assert actual == sorted(
        (str(n), f"Seller {n}.", f" 09{n:03} · show", None) for n in range(90)
    )


def test_returns_one_row_per_edge_case_page(spark, awkward):
    assert collect_sorted_tuples(selector_induction(spark, awkward), "url") == sorted(
        (url,) for url in get_oracle(awkward).details
    )


def test_extracts_no_fields_without_training_examples(spark, tables):
    assert selector_induction(spark, tables.folder).isEmpty()
    tables.add("detail_captures", {"url": "u", "body": "<h1>x</h1>"})
    assert collect_sorted_tuples(selector_induction(spark, tables.folder)) == [
        ("u", "apply", *[None] * 5)
    ]
