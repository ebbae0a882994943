"""Tests for HTML parsing and selectors. The malformed HTML is synthetic and intentional."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from offermill.crawl import responses
from offermill.functions.html import Selector, profile_from_dict, select_elements
from tests.support import dom
from tests.support.tables import collect_rows

TEXT_OF_FIRST_P = {
    "<p>A<br><div>B</div>C</p>D": "ABC",
    "<p> a\n</p><p>b</p>": " a\n",
    "<P CLASS=x>a</p >b": "a",
    "<p></p>": "",
    "<p/>a": "",
    "<p id=a/>b": "b",
    "<p id=a />b": "",
    '<p a=b="c d=">">e': "e",
    "<div><p>a<b>b</div>c": "ab",
    "<p>a</i></br>b</p>": "ab",
    "<p>a<p>b</p>c": "abc",
    "<p>a &amp; b &#xEA; &copy &nope; <5 > 🏠": "a & b ê © &nope; <5 > 🏠",
    "<p>&am<b>p;": "&amp;",
    f"<p>&#{'9' * 5000};&#{'0' * 5000}65;": "\ufffdA",
    "<p title='a>b' alt=\"</p>\">c</p>": "c",
    "<p it's>a</p>b's": "a",
    "<!-- <p>a</p> --><p>b<!-- </p> -->c</p>": "bc",
    "<script>'<p>a'</script><p>b<STYLE>i>b{}</p></STYLE >c</p>": "bc",
    "<!DOCTYPE html><?xml?><p>a<![CDATA[b]]>c": "ac",
    "<p>a<script>b": "a",
    "<p>a<!-- b": "a",
    '<p>a<span class="cut': "a",
    "<pre>a</pre>": None,
    "": None,
    None: None,
}


def read(spark, pages, profile):
    df = spark.createDataFrame(list(enumerate(pages)), "id int, html string")
    return [
        row["page"]
        for row in collect_rows(
            df.withColumn("page", select_elements(F.col("html"), profile)).sort("id")
        )
    ]


def test_text_extraction_follows_tag_closing_rules(spark):
    parsed_pages = read(spark, TEXT_OF_FIRST_P, {"p": Selector("p")})
    assert (
        dict(zip(TEXT_OF_FIRST_P, (page["p"] for page in parsed_pages)))
        == TEXT_OF_FIRST_P
    )


def test_single_class_matches_any_token_and_multiple_classes_match_exact_list(spark):
    html = '<i class="a b">1</i><i class="b a">2</i><i class=" a\n b ">3</i><i class="a b c">4</i><i class="ab">5</i>'
    profile = {
        "word": Selector("i", "a", many=True),
        "list": Selector("i", "a b", many=True),
    }
    assert read(spark, [html], profile) == [
        {"word": ["1", "2", "3", "4"], "list": ["1", "3"]}
    ]


def test_fields_use_first_matching_descendant_even_if_attribute_is_missing(spark):
    html = '<b id=0></b><a href="/x?a&amp;b"><b></b><b id=1></b></a><a href><b id=2></a><a>none</a><b id=3>'
    fields = {"href": {"attribute": "href"}, "id": {"tag": "b", "attribute": "id"}}
    profile = profile_from_dict(
        {"links": {"tag": "a", "having": "href", "many": True, "fields": fields}}
    )
    assert read(spark, [html], profile) == [
        {"links": [{"href": "/x?a&b", "id": None}, {"href": "", "id": "2"}]}
    ]


def test_random_malformed_html_matches_standard_parser(spark):
    tag_suffixes = ("", " class=x", " class='y x' id=\"a>b\"", "/")
    fragments = [
        *(
            f"<{tag}{suffix}>"
            for tag in ("div", "SPAN", "br")
            for suffix in tag_suffixes
        ),
        *(
            "</div>",
            "</span>",
            "</DIV >",
            "</b>",
            "a",
            " ",
            "&lt;",
            "1 < 2",
            "<!-- <div class=x> -->",
        ),
        "<script>if (a<b) '</div>'</script>",
    ]
    rng = random.Random(1)
    pages = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    fields = {"text": Selector(), "id": Selector("span", "x", "id")}
    expected = [
        {
            "divs": [
                {"text": div.text, "id": div.first("span", "x", "id")}
                for div in dom.parse(page).all("div", "x")
            ]
        }
        for page in pages
    ]
    assert (
        read(spark, pages, {"divs": Selector("div", "x", many=True, fields=fields)})
        == expected
    )


def test_pages_in_a_batch_are_parsed_independently(spark):
    pages = [
        "<p>a",
        "b</p>",
        "<p>c<!-- ",
        "<p>d-->",
        "<p title='",
        "'>e",
        "<script>",
        "f<p>g",
    ]
    expected = ["a", None, "c", "d-->", None, None, None, "g"]
    assert [
        page["p"] for page in read(spark, pages * 50, {"p": Selector("p")})
    ] == expected * 50


def test_slicing_a_large_batch_preserves_page_order(spark):
    padding = F.repeat(F.lit(" "), F.when(F.col("id") == 1, 30_000_000).otherwise(10))
    html = F.concat(padding, F.format_string("<p>%d", "id"))
    pages = spark.range(4, numPartitions=1).select(
        select_elements(html, {"p": Selector("p")})["p"].alias("p")
    )
    assert [row["p"] for row in collect_rows(pages)] == ["0", "1", "2", "3"]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    html = F.lit(b"<p title='\xff'>a\xc3</p>").cast("string")
    profile = {"text": Selector("p"), "title": Selector("p", attribute="title")}
    page = spark.range(1).select(select_elements(html, profile).alias("page"))
    assert collect_rows(page) == [{"page": {"text": "a\ufffd", "title": "\ufffd"}}]


def test_extracts_only_first_of_many_nested_matches(spark):
    assert read(spark, ["<p>a" * 200_000], {"p": Selector("p")}) == [
        {"p": "a" * 200_000}
    ]


def test_nested_match_extraction_scales_with_text_size(spark):
    assert read(
        spark, ["<p><br>" * 100_000 + "a"], {"p": Selector("p", many=True)}
    ) == [{"p": ["a"] * 100_000}]


def test_top_level_selector_requires_a_tag(spark):
    with pytest.raises(ValueError, match="price"):
        select_elements(F.lit(""), {"price": Selector(css_class="price")})


@pytest.mark.parametrize("filler", ["<li></i>", "< ", "<a b='", "<!-"])
def test_long_pathological_pages_are_fully_parsed(spark, filler):
    assert read(spark, [filler * 200_000 + "'><p>end"], {"p": Selector("p")}) == [
        {"p": "end"}
    ]


@pytest.mark.parametrize(
    ("chosen", "least", "most"), [(None, 1, 5_000_000), ("16m", 16_000_000, 18_000_000)]
)
def test_arrow_batch_size_is_bounded(spark, monkeypatch, chosen, least, most):
    @F.arrow_udf("struct<batch_bytes: bigint>")
    def measure_batch_bytes(bodies: pa.Array) -> pa.Array:
        return pa.array([{"batch_bytes": bodies.nbytes}] * len(bodies))

    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", chosen)
    monkeypatch.setattr(
        responses, "select_elements", lambda html, _: measure_batch_bytes(html)
    )
    captures = session.range(3000, numPartitions=1).selectExpr(
        "lpad(string(id), 10000, 'x') AS body"
    )
    page_count, max_batch_bytes = (
        responses.parse_pages(captures, {})
        .agg(F.count("batch_bytes"), F.max("batch_bytes"))
        .first()
    )
    assert page_count == 3000 and least <= max_batch_bytes <= most
