"""Tests for document database dump import and export. Documents and IDs are synthetic, some deliberately malformed."""

import json
import math

from offermill import Inputs, Source
from offermill.plans.dumps import ad_export, ad_import, listing_export, listing_import
from offermill.sources.workspace import Workspace
from tests.support.expected import get_oracle
from tests.support.tables import START_TIME, assert_same_rows, at, collect_sorted_tuples

ID = {"_id": {"$oid": f"{int(START_TIME.timestamp()):08x}" + "0a" * 8}}
LISTING = ID | {
    "url": "u",
    "real_estate_type": "nha_rieng",
    "detail_location": "",
    "title": "Nhà",
}


def dump(tmp_path, *documents):
    path = tmp_path / "dump.json"
    path.write_text(
        "\n".join(doc if isinstance(doc, str) else json.dumps(doc) for doc in documents)
    )
    return Source(str(path), "text")


def to_the_second(record):
    return record | {"stored_at": record["stored_at"].replace(microsecond=0)}


def test_listing_export_import_round_trip(spark, folder):
    imported_df = listing_import(
        spark, Inputs(spark, listing_dump=listing_export(spark, folder))
    )
    stored_records = map(to_the_second, get_oracle(folder).table("listing_store"))
    expected = (
        record if record["price"] is None else record | {"price_text": None}
        for record in stored_records
    )
    assert_same_rows(imported_df.drop("record_id"), expected)
    assert imported_df.dtypes == Inputs(spark, folder).table("listing_store").dtypes
    assert imported_df.select("record_id").distinct().count() == imported_df.count()


def test_ad_export_import_round_trip(spark, folder):
    imported_df = ad_import(spark, Inputs(spark, ad_dump=ad_export(spark, folder)))
    expected = (
        ad
        | {
            "doc": json.loads(ad["doc"])
            | {"list_id": ad["list_id"], "list_time": ad["list_time"]}
        }
        for ad in map(to_the_second, get_oracle(folder).table("ad_store"))
    )
    assert_same_rows(imported_df.drop("record_id"), expected)
    assert imported_df.dtypes == Inputs(spark, folder).table("ad_store").dtypes


def test_round_trip_preserves_record_order_within_a_second(spark, tables, any_size):
    sort_keys = [
        (at(microseconds=5), 8),
        (at(microseconds=900), 2),
        (at(microseconds=900), 3),
        (at(seconds=1), 1),
    ]
    records = [
        {"stored_at": timestamp, "record_id": n, "url": "u", "price": float(n)}
        for timestamp, n in sort_keys
    ]
    tables.add("listing_store", *reversed(records))
    imported_df = listing_import(
        spark, Inputs(spark, listing_dump=listing_export(spark, tables.folder))
    )
    assert [
        price
        for *_, price in collect_sorted_tuples(
            imported_df, "stored_at", "record_id", "price"
        )
    ] == [8, 2, 3, 1]


def test_exports_price_as_number_or_display_text(spark, tables):
    prices = [{"price": 2.0}, {"price_text": "Thỏa thuận"}, {"price": -math.inf}, {}]
    tables.add("listing_store", *(price | {"url": "u"} for price in prices))
    tables.add(
        "ad_store", {"record_id": 10, "list_id": 1, "doc": '{\n"a": "b\\nc"\r\n}'}
    )
    exported_prices = [
        json.loads(line)["price"]
        for (line,) in collect_sorted_tuples(listing_export(spark, tables.folder))
    ]
    assert exported_prices == [2.0, "Thỏa thuận", {"$numberDouble": "-Infinity"}, None]
    ((line,),) = collect_sorted_tuples(ad_export(spark, tables.folder))
    object_id = {"$oid": "649f6c80000000000000000a"}
    assert json.loads(line) == {
        "_id": object_id,
        "list_id": 1,
        "list_time": None,
        "a": "b\nc",
    }


def test_unwraps_extended_json_numbers_at_any_depth_except_in_strings(spark, tmp_path):
    wrapped_numbers = {
        "price": {"$numberDouble": "2.5"},
        "area": {"$numberDouble": "Infinity"},
        "no_toilet": {"$numberInt": "2"},
    }
    listings_df = listing_import(
        spark, Inputs(spark, listing_dump=dump(tmp_path, LISTING | wrapped_numbers))
    )
    assert collect_sorted_tuples(listings_df, "stored_at", *wrapped_numbers) == [
        (START_TIME, 2.5, math.inf, 2)
    ]
    wrapped_long = {"$numberLong": "3000000000"}
    ad = {
        "list_id": wrapped_long,
        "list_time": None,
        "ad": {"prices": [wrapped_long], "body": json.dumps(wrapped_long)},
    }
    ads_df = ad_import(spark, Inputs(spark, ad_dump=dump(tmp_path, ID | ad)))
    expected_doc = {
        "list_id": 3 * 10**9,
        "list_time": None,
        "ad": {"prices": [3 * 10**9], "body": json.dumps(wrapped_long)},
    }
    assert_same_rows(
        ads_df.select("list_id", "doc"), [{"list_id": 3 * 10**9, "doc": expected_doc}]
    )


def test_quarantines_malformed_documents_unmodified(spark, tmp_path, out):
    expected_rejections = {
        json.dumps(LISTING)[:-1]: "bad_json",
        "[]": "bad_json",
        json.dumps(LISTING | {"_id": 7}): "bad_id",
        json.dumps(LISTING | {"no_bedroom": "3 PN"}): "bad_field",
        json.dumps(LISTING | {"no_bedroom": 2**40}): "bad_field",
        json.dumps(LISTING | {"price": [1]}): "bad_field",
        json.dumps(LISTING | {"title": None}): "missing_field",
    }
    source = dump(tmp_path, LISTING | {"price": "5"}, " ", *expected_rejections)
    workspace = Workspace(spark, out)
    listings_df = listing_import(spark, Inputs(spark, listing_dump=source), out)
    assert collect_sorted_tuples(listings_df, "price", "price_text") == [(None, "5")]
    assert (
        dict(
            collect_sorted_tuples(
                workspace.snapshot("unreadable_listing_documents").read()
            )
        )
        == expected_rejections
    )
    assert ad_import(spark, Inputs(spark, ad_dump=source), out).isEmpty()
    assert (
        workspace.snapshot("unreadable_ad_documents").read().count()
        == len(expected_rejections) + 1
    )


def test_empty_stores_and_dumps(spark):
    empty_inputs = Inputs(
        spark, listing_store=[], ad_store=[], listing_dump=[], ad_dump=[]
    )
    assert all(
        job(spark, empty_inputs).isEmpty()
        for job in (listing_export, listing_import, ad_export, ad_import)
    )
