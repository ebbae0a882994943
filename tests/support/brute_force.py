"""Brute-force, in-memory reference implementations of the jobs that cannot be expressed in SQL.

Each method named after a job returns that job's expected rows as dictionaries, which may contain extra keys.
"""

import hashlib
import json
import math
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, time, timedelta
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq

from offermill.plans.logs_sql import LOG_RECORDS
from tests.support import dom
from tests.support import page_rules as rules
from tests.support.page_rules import AD_URL, HOST, LIST_URL, MARKUP
from tests.support.tables import run_sql

CAPTURE_TABLES = {
    "pages": "result_captures",
    "listings": "detail_captures",
    "ads": "api_ad_captures",
}


def group_rows(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[
            (
                tuple(row[name] for name in key_columns)
                if len(key_columns) > 1
                else row[key_columns[0]]
            )
        ].append(row)
    return dict(groups)


def filter_valid_rows(rows):
    return [row for row in rows if row["reason"] is None]


def version(row):
    return row["url"], row["published_date"]


def ad_version(row):
    return row["list_id"], row["list_time"]


def is_finite_positive(number):
    return number is not None and 0 < number < math.inf


def publication_day(record):
    try:
        match = re.fullmatch(
            "[0-9]{2}/[0-9]{2}/[0-9]{4}", record["published_date"] or ""
        )
        return datetime.strptime(match[0], "%d/%m/%Y").date() if match else None
    except ValueError:
        return None


def phone_key(record):
    digits = re.sub("[^0-9]", "", record["phone_number"] or "")
    return digits if len(digits) == 10 else None


def find_connected_components(keys_by_node):
    """Map each node to its connected component, treating nodes that share a key as adjacent."""
    components = {node: {node} for node in keys_by_node}
    first_node_by_key = {}
    for node, keys in keys_by_node.items():
        for key in keys:
            neighbor = first_node_by_key.setdefault(key, node)
            if components[neighbor] is not components[node]:
                merged = components[neighbor] | components[node]
                components.update(dict.fromkeys(merged, merged))
    return components


def segment_cost(n_lines, n_failures):
    return -2 * sum(
        count * np.log(np.maximum(count, 1) / n_lines)
        for count in (n_failures, n_lines - n_failures)
    )


def best_cuts(failed):
    """Return the boundaries of the minimum-cost segmentation, using dynamic programming without pruning."""
    cum_failures = np.cumsum([0, *failed])
    min_cost = np.zeros(len(failed) + 1)
    best_start = {}
    for end in range(1, len(cum_failures)):
        costs = min_cost[:end] + segment_cost(
            end - np.arange(end), cum_failures[end] - cum_failures[:end]
        )
        min_cost[end] = costs.min() + 2 * math.log(len(failed))
        best_start[end] = int(np.argmax(costs <= costs.min() + 1e-7))
    cuts = [len(failed)]
    while cuts[0]:
        cuts.insert(0, best_start[cuts[0]])
    return cuts


class BruteForceOracle:
    def __init__(self, folder):
        self.folder = folder
        self._tables = {}
        self._latest = {}

    def table(self, name):
        """Load and cache a table's rows, sorting captures and stored records chronologically."""
        if name not in self._tables:
            rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
            sort_keys = ("fetched_at", "capture_id", "stored_at", "record_id")
            self._tables[name] = sorted(
                rows, key=lambda row: [row[key] for key in sort_keys if key in row]
            )
        return self._tables[name]

    def latest(self, name):
        if name not in self._latest:
            self._latest[name] = {row["url"]: row for row in self.table(name)}
        return self._latest[name]

    def _parsed(self, name):
        return {
            url: dom.parse(row["body"])
            for url, row in self.latest(name).items()
            if row["body"] is not None
        }

    @cached_property
    def results(self):
        return self._parsed("result_captures")

    @cached_property
    def details(self):
        return self._parsed("detail_captures")

    @cached_property
    def listings(self):
        return {url: rules.listing(url, page) for url, page in self.details.items()}

    @cached_property
    def stored_listings(self):
        return group_rows(self.table("listing_store"), "url", "published_date")

    @cached_property
    def stored_ads(self):
        return group_rows(self.table("ad_store"), "list_id", "list_time")

    @cached_property
    def cards_by_page(self):
        return {
            page_url: [
                {"page_url": page_url, "pos": pos, "href": href, "published_date": date}
                | {"url": None if href is None else HOST + href}
                for pos, (href, date) in enumerate(rules.cards(page))
            ]
            for page_url, page in self.results.items()
            if not page.all(*MARKUP["no_results"])
        }

    def links(self, page_url=None):
        cards = (
            self.card_explode()
            if page_url is None
            else self.cards_by_page.get(page_url, [])
        )
        return [card for card in cards if card["url"] is not None]

    def listing_reason(self, url):
        return self.listings[url]["reason"] if url in self.listings else "no_response"

    def seed_scan(self):
        seeds = Counter(
            row["line"].strip(" \n") for row in self.table("start_url_lines")
        )
        return [
            {"seed_url": seed, "lines": lines}
            for seed, lines in sorted(seeds.items())
            if seed
        ]

    def max_page(self):
        for seed in self.seed_scan():
            page = self.results.get(probe_url := seed["seed_url"] + "/p0")
            numbers = (
                [rules.parse_integer(link.text) for link in page.all(*MARKUP["pager"])]
                if page
                else []
            )
            reason = (
                "no_response"
                if not page
                else "bad_pagination" if not numbers or None in numbers else None
            )
            yield seed | {
                "probe_url": probe_url,
                "max_page": None if reason else max(numbers),
                "reason": reason,
            }

    def seed_audit(self):
        for seed in self.max_page():
            url = seed["seed_url"]
            trimmed_url = re.sub(r"^[\s/]+|[\s/]+\Z", "", url)
            on_site = trimmed_url.startswith(f"{HOST}/")
            categories = [slug for slug in rules.SLUGS if slug in url]
            checks = {
                "not_on_site": not on_site,
                "untidy": on_site and trimmed_url != url,
                "repeated": seed["lines"] > 1,
                "unknown_category": not categories,
                "several_categories": len(categories) > 1,
                seed["reason"]: seed["reason"],
            }
            if findings := ",".join(filter(checks.get, checks)):
                yield seed | {
                    "findings": findings,
                    "corrected_url": trimmed_url if checks["untidy"] else None,
                }

    def page_frontier(self):
        return [
            seed | {"page": page, "page_url": f"{seed['seed_url']}/p{page}"}
            for seed in filter_valid_rows(self.max_page())
            for page in range(seed["max_page"] + 1)
        ]

    def seed_page_producer(self):
        return [page for page in self.page_frontier() for _ in range(page["lines"])]

    def category_from_url(self):
        for url in self.latest("result_captures"):
            category = rules.category(url)
            yield {
                "page_url": url,
                "real_estate_type": category,
                "reason": None if category else "unknown_category",
            }

    def empty_page_filter(self):
        return [
            {"page_url": url, "cards": len(cards)}
            for url, cards in self.cards_by_page.items()
        ]

    def card_explode(self):
        return [card for cards in self.cards_by_page.values() for card in cards]

    def new_listings(self):
        return [
            card for card in self.links() if version(card) not in self.stored_listings
        ]

    def task_publish(self):
        category_by_version = {}
        for page in self.page_frontier():
            if category := rules.category(page["page_url"]):
                for card in self.links(page["page_url"]):
                    category_by_version.setdefault(version(card), category)
        return [
            {"body": {"url": url, "published_date": date, "real_estate_type": category}}
            for (url, date), category in category_by_version.items()
            if (url, date) not in self.stored_listings
        ]

    def html_ingest(self):
        tasks = (row["body"] for row in self.task_publish())
        return [
            self.listings[task["url"]] | task
            for task in tasks
            if not self.listing_reason(task["url"])
        ]

    def staged_crawl_restart(self):
        return [record | {"records": 1} for record in self.html_ingest()]

    def logged_crawl(self):
        line_counts, tasks = Counter(), []
        for page in self.seed_page_producer():
            url, category = page["page_url"], rules.category(page["page_url"])
            if not category or url not in self.results:
                line_counts["pages", category or "unknown", "fail"] += 1
                continue
            for card in self.cards_by_page.get(url, []):
                if card["url"] is None or version(card) in self.stored_listings:
                    line_counts[
                        "pages",
                        category,
                        "fail" if card["url"] is None else "already_exist",
                    ] += 1
                else:
                    tasks.append(
                        (
                            "listings",
                            category,
                            version(card),
                            self.listing_reason(card["url"]),
                        )
                    )
        for ad in self.api_ad_producer():
            capture = self.latest("api_ad_captures").get(AD_URL.format(ad["list_id"]))
            tasks.append(("ads", "ad", ad_version(ad), self.gate(capture)))
        stored, appended = set(self.stored_ads), Counter()
        for worker, category, key, reason in sorted(tasks, key=lambda task: task[:2]):
            status = (
                "already_exist" if key in stored else "fail" if reason else "fetch_raw"
            )
            line_counts[worker, category, status] += 1
            if status == "fetch_raw":
                stored.add(key)
                appended[worker] += 1
        for worker, category in {key[:2] for key in line_counts}:
            counts = {
                status: line_counts[worker, category, status]
                for status in ("fetch_raw", "already_exist", "fail")
            }
            totals = {"n_lines": sum(counts.values()), "appended": appended[worker]}
            yield {"worker": worker, "real_estate_type": category} | counts | totals

    def time_on_market(self):
        fetch_times = [
            row["fetched_at"] + timedelta(hours=7)
            for row in self.table("result_captures")
        ]
        active_urls = {card["url"] for card in self.links()}
        listings = []
        for url, records in group_rows(self.table("listing_store"), "url").items():
            days = list(filter(None, map(publication_day, records)))
            if (
                fetch_times
                and days
                and (age := (fetch_times[-1].date() - min(days)).days) >= 0
            ):
                listings.append(
                    records[-1] | {"age_days": age, "shown": url in active_urls}
                )
        for rows in group_rows(listings, "real_estate_type").values():
            cohorts = [rows for _, rows in sorted(group_rows(rows, "age_days").items())]
            cum_total = np.cumsum([0, *map(len, cohorts)])
            cum_shown = np.cumsum(
                [0, *(sum(row["shown"] for row in rows) for rows in cohorts)]
            )
            # Isotonic regression via the min-max formula, using the mean of every contiguous age range.
            means = (cum_shown[None, 1:] - cum_shown[:-1, None]) / np.maximum(
                cum_total[None, 1:] - cum_total[:-1, None], 1
            )
            curve = [
                means[: i + 1, i:].max(axis=1).min().item() for i in range(len(cohorts))
            ]
            median = min(
                (
                    rows[0]["age_days"]
                    for rows, share in zip(cohorts, curve)
                    if share <= 0.5
                ),
                default=None,
            )
            for rows, share in zip(cohorts, curve):
                counts = {
                    "listings": len(rows),
                    "still_shown": sum(row["shown"] for row in rows),
                }
                yield rows[0] | counts | {"on_market": share, "median_days": median}

    def repost_changes(self):
        numeric_cols = ("area", "no_bedroom", "no_toilet", "price")
        text_cols = (
            "description",
            "detail_location",
            "phone_number",
            "price_text",
            "published_by",
            "title",
        )

        def normalize(value):
            return round(value, 6) if isinstance(value, float) else value

        for new in self.html_ingest():
            if old := self.latest("listing_store").get(new["url"]):
                changed = [
                    col
                    for col in sorted(numeric_cols + text_cols)
                    if normalize(old[col]) != normalize(new[col])
                ]
                yield new | {
                    "previous_record_id": old["record_id"],
                    "old_price": old["price"],
                    "new_price": new["price"],
                    "changed_fields": ",".join(changed),
                }

    def detail_extract(self):
        return self.listings.values()

    area_rooms_normalize = area_normalize = room_counts = detail_extract
    short_info_columns = spec_columns = address_normalize = phone_normalize = (
        detail_extract
    )

    def price_slot_swap(self):
        return [listing for listing in self.listings.values() if listing["has_price"]]

    unit_price_normalize = price_slot_swap

    def price_normalize(self):
        for listing in self.price_slot_swap():
            price = rules.price(listing["price_raw"], listing["ext_raw"])
            values = dict.fromkeys(price) if price["reason"] else price
            yield values | {"url": listing["url"], "reason": price["reason"]}

    def project_from_url(self):
        return [
            {"url": url, "project": rules.project(url)}
            for url in self.latest("detail_captures")
        ]

    def labelled_facts(self):
        for url, page in self.details.items():
            for block in ("short_info", "spec"):
                items = rules.items(page, block)
                for pos, (label, value, extra) in enumerate(items):
                    is_last = label is not None and all(
                        later[0] != label for later in items[pos + 1 :]
                    )
                    fields = {"label": label, "fact_value": value, "extra": extra}
                    yield dict(url=url, block=block, pos=pos, is_last=is_last, **fields)

    def listing_validate(self):
        return [
            {"url": url, "reason": self.listing_reason(url)}
            for url in self.latest("detail_captures")
        ]

    def listing_assemble(self):
        return filter_valid_rows(self.listings.values())

    def thousands_reparse(self):
        for url, old in self.listings.items():
            price = rules.price(old["price_raw"], old["ext_raw"], dots="")["price"]
            area = rules.parse_decimal(old["area_raw"], " m²", dots="")
            if (price, area) != (old["price"], old["area"]):
                yield dict(
                    url=url,
                    old_price=old["price"],
                    price=price,
                    old_area=old["area"],
                    area=area,
                )

    def html_snapshot_scan(self):
        for kind in ("result", "detail"):
            for attempts in group_rows(self.table(f"{kind}_captures"), "url").values():
                body = attempts[-1]["body"]
                yield attempts[-1] | {
                    "page_kind": kind,
                    "body_bytes": None if body is None else len(body.encode()),
                    "body_sha256": (
                        None
                        if body is None
                        else hashlib.sha256(body.encode()).hexdigest()
                    ),
                    "attempts": len(attempts),
                }

    def selector_extract(self):
        for row in self.table("pages"):
            page = dom.parse(row["html"] or "")
            links = [link for link in page.all("a") if "href" in link.attributes]
            page_fields = row | {
                "heading": page.first("h1"),
                "ad_text": page.first("div", "ad"),
            }
            for pos, link in enumerate(links):
                yield page_fields | {
                    "pos": pos,
                    "href": link.attributes["href"],
                    "link_text": link.text,
                }
            if not links:
                yield page_fields | dict.fromkeys(("pos", "href", "link_text"))

    @cached_property
    def list_pages(self):
        pages = {}
        for url, capture in self.latest("api_list_captures").items():
            payload = rules.parse_json_object(capture["body"]) or {}
            ads = payload["ads"] if isinstance(payload.get("ads"), list) else None
            pages[url] = {
                "url": url,
                "total": (
                    payload["total"]
                    if rules.is_json_integer(payload.get("total"))
                    else None
                ),
                "n_ads": None if ads is None else len(ads),
                "reason": (
                    "no_response"
                    if capture["body"] is None
                    else "bad_json" if ads is None else None
                ),
                "entries": [
                    ad | {"page_url": url, "pos": pos}
                    for pos, ad in enumerate(ads or [])
                    if rules.ad_key(ad)
                ],
            }
        return pages

    def list_page(self, url):
        return self.list_pages.get(
            url, {"total": None, "reason": "no_response", "entries": []}
        )

    def api_page_scan(self):
        return self.list_pages.values()

    def ad_explode(self):
        return [entry for page in self.list_pages.values() for entry in page["entries"]]

    def offset_frontier(self):
        for region, cg in group_rows(self.table("api_queries"), "region_v2", "cg"):
            total = self.list_page(LIST_URL.format(region, cg, 0, 1))["total"]
            for page, offset in enumerate(
                range(0, 0 if total is None else total + 1, 20), start=1
            ):
                url = LIST_URL.format(region, cg, offset, page)
                yield dict(
                    region_v2=region,
                    cg=cg,
                    page=page,
                    page_offset=offset,
                    url=url,
                    total=total,
                )

    def api_ad_producer(self):
        return [
            entry | page
            for page in self.offset_frontier()
            for entry in self.list_page(page["url"])["entries"]
        ]

    def api_pagination_audit(self):
        tasks_by_query = group_rows(self.api_ad_producer(), "region_v2", "cg")
        for query, pages in group_rows(
            self.offset_frontier(), "region_v2", "cg"
        ).items():
            responses, tasks = [
                self.list_page(page["url"]) for page in pages
            ], tasks_by_query.get(query, [])
            totals, ads = [
                page["total"] for page in responses if page["total"] is not None
            ], group_rows(tasks, "list_id")
            yield pages[0] | {
                "pages": len(pages),
                "failed_pages": len(responses) - len(filter_valid_rows(responses)),
                "total_drift": max(totals) - min(totals),
                "tasks": len(tasks),
                "distinct_ads": len(ads),
                "overlapping_ads": sum(
                    len(group_rows(occurrences, "page")) > 1
                    for occurrences in ads.values()
                ),
                "shortfall": pages[0]["total"] - len(ads),
            }

    @staticmethod
    def gate(capture):
        if capture is None or capture["body"] is None:
            return "no_response"
        if capture["status"] != 200:
            return "http_status"
        return "bad_json" if rules.parse_json_object(capture["body"]) is None else None

    def status_gate(self):
        return [
            capture | {"reason": self.gate(capture)}
            for capture in self.latest("api_ad_captures").values()
        ]

    def documents(self, versions):
        for list_id, list_time in versions:
            capture = self.latest("api_ad_captures").get(AD_URL.format(list_id))
            if not self.gate(capture):
                key = {"list_id": list_id, "list_time": list_time}
                doc = json.loads(capture["body"]) | key
                subject = rules.get_nested_value(doc, "ad", "subject")
                yield key | {
                    "doc": doc,
                    "doc_list_id": list_id,
                    "doc_list_time": list_time,
                    "top_names": ",".join(sorted(doc)),
                    "subject": subject if isinstance(subject, str) else None,
                }

    def api_ingest(self):
        return self.documents(
            set(map(ad_version, self.api_ad_producer())) - set(self.stored_ads)
        )

    def ad_current_upsert(self):
        def recency_key(row):
            return -math.inf if row["list_time"] is None else row["list_time"]

        stored = sorted(
            self.table("ad_store"), key=lambda row: (recency_key(row), row["record_id"])
        )
        target = {
            row["list_id"]: row | {"doc": json.loads(row["doc"]), "action": "kept"}
            for row in stored
        }
        for list_id, crawled in group_rows(self.api_ingest(), "list_id").items():
            latest = max(crawled, key=recency_key)
            if list_id not in target or recency_key(latest) > recency_key(
                target[list_id]
            ):
                target[list_id] = latest | {
                    "action": "updated" if list_id in target else "inserted"
                }
        for row in target.values():
            subject, price = (
                rules.get_nested_value(row["doc"], "ad", name)
                for name in ("subject", "price")
            )
            is_integer = (
                rules.is_json_integer(price)
                or isinstance(price, str)
                and re.fullmatch("[0-9]{1,18}", price)
            )
            yield row | {
                "subject": subject if isinstance(subject, str) else None,
                "price_vnd": int(price) if is_integer else None,
            }

    def ad_schema_profile(self):
        fields = [
            record | {"path": path, "json_type": rules.json_type(value)}
            for record in self.table("ad_store")
            for path, value in rules.walk_json(
                json.loads(record["doc"]), numbered=False
            )
        ]
        for occurrences in group_rows(fields, "path", "json_type").values():
            yield occurrences[0] | {
                "occurrences": len(occurrences),
                "records": len(group_rows(occurrences, "record_id")),
                "first_stored_at": occurrences[0]["stored_at"],
                "last_stored_at": occurrences[-1]["stored_at"],
            }

    def ad_version_diff(self):
        def flatten_doc(record):
            values = rules.walk_json(json.loads(record["doc"]), numbered=True)
            return {
                path: (rules.json_type(leaf), leaf)
                for path, leaf in values
                if not isinstance(leaf, dict | list)
            }

        for records in group_rows(self.table("ad_store"), "list_id").values():
            for before, after in pairwise(records):
                old, new = flatten_doc(before), flatten_doc(after)
                for path in {*old, *new} - {"$.list_time"}:
                    if old.get(path) != new.get(path):
                        change = (
                            "added"
                            if path not in old
                            else "removed" if path not in new else "changed"
                        )
                        yield after | {
                            "path": path,
                            "previous_record_id": before["record_id"],
                            "change": change,
                        }

    @cached_property
    def messages(self):
        by_id = {row["message_id"]: row for row in self.table("queue_messages")}
        return [
            row | rules.decode(row["queue_name"], row["body"])
            for _, row in sorted(by_id.items())
        ]

    def tasks(self, queue):
        return [
            task
            for task in filter_valid_rows(self.messages)
            if task["queue_name"] == queue
        ]

    def judge(self, task):
        """Return the task with its fetch URL, whether its version is already stored, and its final failure reason."""
        if task["reason"]:
            return task | {"stored": False}
        url = task["url"]
        if task["queue_name"] == "pages":
            reason = (
                "unknown_category"
                if not rules.category(url)
                else None if url in self.results else "no_response"
            )
            return task | {"stored": False, "reason": reason}
        if task["queue_name"] == "listings":
            is_stored = version(task) in self.stored_listings
            reason = self.listing_reason(url)
        else:
            url = AD_URL.format(task["list_id"])
            is_stored = ad_version(task) in self.stored_ads
            reason = self.gate(self.latest("api_ad_captures").get(url))
        return task | {
            "url": url,
            "stored": is_stored,
            "reason": None if is_stored else reason,
        }

    def task_stream_drain(self):
        return self.messages

    def probe_urls(self):
        queries = group_rows(self.table("api_queries"), "region_v2", "cg")
        probes = [
            {"site": "listing", "url": seed["probe_url"]} for seed in self.max_page()
        ]
        return probes + [
            {"site": "ad", "url": LIST_URL.format(*query, 0, 1)} for query in queries
        ]

    def detail_urls(self):
        urls = [
            {"site": "listing", "url": url} for url in group_rows(self.links(), "url")
        ]
        return urls + [
            {"site": "ad", "url": AD_URL.format(ad)}
            for ad in group_rows(self.tasks("ads"), "list_id")
        ]

    def already_seen(self):
        sites = {
            "listing": (map(version, self.links()), self.stored_listings),
            "ad": (map(ad_version, self.tasks("ads")), self.stored_ads),
        }
        for site, (candidates, stored) in sites.items():
            for (offer_id, offer_version), count in Counter(candidates).items():
                if (offer_id, offer_version) in stored:
                    yield {
                        "site": site,
                        "offer_id": str(offer_id),
                        "offer_version": (
                            None if offer_version is None else str(offer_version)
                        ),
                        "sightings": count,
                        "first_stored_at": stored[offer_id, offer_version][0][
                            "stored_at"
                        ],
                    }

    def ad_dedup(self):
        for tasks in group_rows(self.tasks("ads"), "list_id", "list_time").values():
            yield tasks[0] | {
                "first_message_id": tasks[0]["message_id"],
                "messages": len(tasks),
            }

    def new_ads(self):
        return [
            task
            for task in self.tasks("ads")
            if ad_version(task) not in self.stored_ads
        ]

    def response_lookup(self):
        for task in self.tasks("listings"):
            capture = self.latest("detail_captures").get(
                task["url"], {"status": None, "body": None}
            )
            size = None if capture["body"] is None else len(capture["body"].encode())
            reason = "no_response" if size is None else None
            yield task | {
                "status": capture["status"],
                "body_bytes": size,
                "reason": reason,
            }

    def ad_key_stamp(self):
        return self.documents(set(map(ad_version, self.tasks("ads"))))

    def ad_detail_worker(self):
        return self.documents(set(map(ad_version, self.new_ads())))

    ad_append = ad_detail_worker

    def listing_detail_worker(self):
        for (url, date), tasks in group_rows(
            self.tasks("listings"), "url", "published_date"
        ).items():
            if (url, date) not in self.stored_listings and not self.listing_reason(url):
                category = min(
                    {task["real_estate_type"] for task in tasks} - {None}, default=None
                )
                yield self.listings[url] | {
                    "published_date": date,
                    "real_estate_type": category,
                }

    listing_append = listing_detail_worker

    def result_page_worker(self):
        return [
            task | card | {"real_estate_type": rules.category(task["url"])}
            for task in self.tasks("pages")
            for card in self.links(task["url"])
            if rules.category(task["url"]) and version(card) not in self.stored_listings
        ]

    def dead_letter_route(self):
        evaluated = map(self.judge, self.messages)
        return [
            task | {"stage": task["queue_name"], "payload": task["body"]}
            for task in evaluated
            if task["reason"]
        ]

    def outcome_log(self):
        seen = set()
        for task in (
            self.judge(task) for task in self.messages if task["queue_name"] != "pages"
        ):
            key = (*version(task), *ad_version(task))
            exists = task["stored"] or key in seen
            yield task | {
                "outcome": (
                    "Fail"
                    if task["reason"]
                    else "Already exist" if exists else "Fetch raw"
                )
            }
            seen.add(key)

    def dead_letter_replay(self):
        for (queue, body), dead_letters in group_rows(
            self.table("dead_letters"), "queue_name", "body"
        ).items():
            task = self.judge(dead_letters[0] | rules.decode(queue, body))
            yield task | {
                "rejections": len(dead_letters),
                "last_rejected_at": max(
                    message["rejected_at"] for message in dead_letters
                ),
                "outcome": (
                    "failed"
                    if task["reason"]
                    else "already_stored" if task["stored"] else "recovered"
                ),
            }

    def fetch_backlog(self):
        for queue, table in CAPTURE_TABLES.items():
            attempts = Counter(capture["url"] for capture in self.table(table))
            pending = [
                task
                for task in map(self.judge, self.tasks(queue))
                if task["reason"] == "no_response"
            ]
            rows = sorted(
                (
                    attempts[url],
                    min(task["enqueued_at"] for task in tasks),
                    url,
                    len(tasks),
                )
                for url, tasks in group_rows(pending, "url").items()
            )
            for order, row in enumerate(rows, start=1):
                yield dict(
                    zip(("attempts", "waiting_since", "url", "tasks"), row),
                    queue_name=queue,
                    fetch_order=order,
                )

    def incremental_ingest(self):
        stored = set(self.stored_ads)
        n_records = len(self.table("ad_store"))
        dated_tasks = [
            task | {"run_day": task["enqueued_at"].date()} for task in self.tasks("ads")
        ]
        for day, tasks in sorted(group_rows(dated_tasks, "run_day").items()):
            cutoff = datetime.combine(day + timedelta(days=1), time.min, UTC)
            latest_captures = {
                row["url"]: row
                for row in self.table("api_ad_captures")
                if row["fetched_at"] < cutoff
            }
            versions = set(map(ad_version, tasks))
            new_versions = versions - stored
            appended = {
                key
                for key in new_versions
                if not self.gate(latest_captures.get(AD_URL.format(key[0])))
            }
            stored = stored | appended
            n_records = n_records + len(appended)
            yield {
                "run_day": day,
                "messages": len(tasks),
                "versions": len(versions),
                "already_stored": len(versions - new_versions),
                "appended": len(appended),
                "failed": len(new_versions - appended),
                "store_records": n_records,
            }

    def stream_task_capture_join(self):
        captures = group_rows(self.table("detail_captures"), "url")
        for task in self.tasks("listings"):
            fetches = [
                task
                | capture
                | {
                    "wait_seconds": (
                        capture["fetched_at"] - task["enqueued_at"]
                    ).total_seconds()
                }
                for capture in captures.get(task["url"], [])
            ]
            matches = [fetch for fetch in fetches if 0 <= fetch["wait_seconds"] <= 3600]
            yield from matches or [
                task | dict.fromkeys(("capture_id", "status", "wait_seconds"))
            ]

    def crawl_funnel(self):
        pages_by_seed = group_rows(self.page_frontier(), "seed_url")
        for seed in self.seed_scan():
            pages = [
                page["page_url"] for page in pages_by_seed.get(seed["seed_url"], [])
            ]
            fetched = [
                url for url in pages if rules.category(url) and url in self.results
            ]
            versions = {version(card) for url in fetched for card in self.links(url)}
            new_versions = [key for key in versions if key not in self.stored_listings]
            yield seed | {
                "pages": len(pages),
                "failed_pages": len(pages) - len(fetched),
                "empty_pages": sum(url not in self.cards_by_page for url in fetched),
                "cards": sum(len(self.cards_by_page.get(url, [])) for url in fetched),
                "versions": len(versions),
                "new_versions": len(new_versions),
                "storable": sum(
                    not self.listing_reason(url) for url, _ in new_versions
                ),
            }

    def result_page_overlap(self):
        cards = [
            card | {"seed_url": match[1], "page": int(match[2])}
            for card in self.links()
            if (
                match := re.fullmatch("(.*)/p([0-9]{1,9})", card["page_url"], re.DOTALL)
            )
        ]
        cards_by_version = group_rows(cards, "url", "published_date")
        for (page_url, seed, page), page_cards in group_rows(
            cards, "page_url", "seed_url", "page"
        ).items():
            versions = set(map(version, page_cards))
            page_sets = [
                {(other["seed_url"], other["page"]) for other in cards_by_version[key]}
                for key in versions
            ]
            first_shown = sum(
                all(other != seed or number >= page for other, number in pages)
                for pages in page_sets
            )
            yield page_cards[0] | {
                "versions": len(page_sets),
                "first_shown": first_shown,
                "shared": sum(
                    any(other != seed for other, _ in pages) for pages in page_sets
                ),
                "redundant": first_shown == 0,
            }

    def selector_health(self):
        pages = [
            {"day": row["fetched_at"].date(), "page": dom.parse(row["body"])}
            for row in self.table("detail_captures")
            if row["status"] == 200 and row["body"] is not None
        ]
        for element in (
            "title",
            "address",
            "description",
            "publisher",
            "phone",
            "short_info",
            "spec",
        ):
            history = []
            for day, rows in sorted(group_rows(pages, "day").items()):
                hits = [bool(row["page"].all(*MARKUP[element])) for row in rows]
                rates = {
                    "hit_rate": np.mean(hits).item(),
                    "earlier_rate": np.mean(history).item() if history else None,
                }
                yield dict(
                    fetch_day=day,
                    element=element,
                    captures=len(hits),
                    hits=sum(hits),
                    **rates,
                )
                history += hits

    def delisting_candidates(self):
        active_urls = {card["url"] for card in self.links()}
        for url, records in group_rows(self.table("listing_store"), "url").items():
            days = sorted(filter(None, map(publication_day, records)))
            if url not in active_urls:
                yield records[-1] | {
                    "last_price": records[-1]["price"],
                    "versions": len(set(map(version, records))),
                    "first_day": days[0] if days else None,
                    "last_day": days[-1] if days else None,
                    "days_advertised": (days[-1] - days[0]).days + 1 if days else None,
                }

    def related_link_depth(self):
        frontier = {card["url"]: None for card in self.links()}
        visited = set()
        depth = 0
        while frontier:
            visited |= set(frontier)
            next_frontier = {}
            for url in sorted(frontier):
                yield {
                    "url": url,
                    "depth": depth,
                    "via_url": frontier[url],
                    "has_response": url in self.details,
                }
                for href, _ in (
                    rules.cards(self.details[url]) if url in self.details else []
                ):
                    if href is not None and HOST + href not in visited:
                        next_frontier.setdefault(HOST + href, url)
            frontier, depth = next_frontier, depth + 1

    def same_property_clusters(self):
        def get_match_keys(record):
            address, title = (
                re.sub("[ \n]", "", record[name].lower())
                for name in ("detail_location", "title")
            )
            has_ward = "".join(record["detail_location"].split(",")[-3:-2]).strip(" ")
            if has_ward and is_finite_positive(record["area"]):
                yield (
                    address,
                    *(
                        record[name]
                        for name in (
                            "real_estate_type",
                            "area",
                            "project",
                            "no_bedroom",
                        )
                    ),
                )
            if phone_key(record) and title:
                yield phone_key(record), title

        clusters = find_connected_components(
            {
                url: list(get_match_keys(record))
                for url, record in self.latest("listing_store").items()
            }
        )
        return [
            {"url": url, "cluster_url": min(urls), "cluster_size": len(urls)}
            for url, urls in clusters.items()
        ]

    def broker_networks(self):
        urls_by_phone = defaultdict(set)
        for record in filter(phone_key, self.table("listing_store")):
            urls_by_phone[phone_key(record)].add(record["url"])
        for phone, phones in find_connected_components(urls_by_phone).items():
            listings = set().union(*(urls_by_phone[member] for member in phones))
            sizes = {"network_phones": len(phones), "network_listings": len(listings)}
            yield dict(phone_key=phone, network_key=min(phones), **sizes)

    def repeat_listing_index(self):
        deduplicated = [records[0] for records in self.stored_listings.values()]
        valid_rows = sorted(
            (
                row
                for row in deduplicated
                if publication_day(row) and is_finite_positive(row["price"])
            ),
            key=publication_day,
        )
        pairs = [
            (
                *(publication_day(row).replace(day=1) for row in (old, new)),
                new["price"] / old["price"],
            )
            for records in group_rows(valid_rows, "url").values()
            for old, new in pairwise(records)
        ]
        pairs = [
            (earlier, later, ratio)
            for earlier, later, ratio in pairs
            if earlier < later and 0.5 <= ratio <= 2
        ]
        if not pairs:
            return []
        all_months = {month for pair in pairs for month in pair[:2]}
        pairs_by_month = {
            month: [pair for pair in pairs if month in pair] for month in all_months
        }
        months = sorted(find_connected_components(pairs_by_month)[min(pairs_by_month)])
        design = [
            [(month == later) - (month == earlier) for month in months[1:]]
            for earlier, later, _ in pairs
        ]
        log_levels = [
            0,
            *np.linalg.lstsq(design, [math.log(ratio) for *_, ratio in pairs])[0],
        ]
        return [
            {
                "published_month": month,
                "pairs": len(pairs_by_month[month]),
                "price_index": 100 * math.exp(log_level),
            }
            for month, log_level in zip(months, log_levels)
        ]

    def worker_totals(self):
        for queue, tasks in group_rows(self.outcome_log(), "queue_name").items():
            counts = Counter(
                task["outcome"].lower().replace(" ", "_") for task in tasks
            )
            yield {"worker": queue} | {
                name: counts[name] for name in ("fetch_raw", "already_exist", "fail")
            }

    def stream_delayed_retry(self):
        captures = group_rows(self.table("api_ad_captures"), "url")
        for task in (
            task
            for task in self.tasks("ads")
            if ad_version(task) not in self.stored_ads
        ):
            for attempt, hours in enumerate((0, 1, 3, 7, 15, 31), start=1):
                due_at = task["enqueued_at"] + timedelta(hours=hours)
                fetched = [
                    row
                    for row in captures.get(AD_URL.format(task["list_id"]), [])
                    if row["fetched_at"] <= due_at
                ]
                reason = self.gate(fetched[-1] if fetched else None)
                is_retryable = reason == "no_response" or fetched[-1]["status"] in (
                    429,
                    *range(500, 600),
                )
                if not is_retryable:
                    break
            outcome = (
                "exhausted" if is_retryable else "rejected" if reason else "fetched"
            )
            capture_id = fetched[-1]["capture_id"] if fetched else None
            yield task | dict(
                tries=attempt,
                finished_at=due_at,
                capture_id=capture_id,
                outcome=outcome,
                reason=reason,
            )

    def recrawl_schedule(self):
        def is_recent(card):
            fetched_at = self.latest("result_captures")[card["page_url"]][
                "fetched_at"
            ] + timedelta(hours=7)
            return (
                publication_day(card)
                and 0 <= (fetched_at.date() - publication_day(card)).days < 7
            )

        rows = []
        for seed, pages in group_rows(self.page_frontier(), "seed_url").items():
            recent = {
                version(card)
                for page in pages
                for card in self.links(page["page_url"])
                if is_recent(card)
            }
            rows.append(
                {"seed_url": seed, "pages": len(pages), "weekly_new": len(recent)}
            )

        def get_visits(row, scale):
            return max(1.0, scale * math.sqrt(row["weekly_new"] / row["pages"]))

        low, high = 0.0, 1e12
        for _ in range(200):
            scale = (low + high) / 2
            over_budget = (
                sum(row["pages"] * (get_visits(row, scale) - 2) for row in rows) > 0
            )
            low, high = (low, scale) if over_budget else (scale, high)
        return [
            row
            | {
                "weekly_visits": get_visits(row, low),
                "interval_hours": 168 / get_visits(row, low),
            }
            for row in rows
        ]

    def missed_ads_estimate(self):
        crawled = group_rows(self.api_ad_producer(), "list_id")
        queued = group_rows(self.tasks("ads"), "list_id")
        ads_by_kind = defaultdict(set)
        stored_ids = {ad for ad, _ in self.stored_ads}
        for ad in crawled | queued:
            list_times = {
                task["list_time"] for task in crawled.get(ad, []) + queued.get(ad, [])
            } - {None}
            is_stored = (ad, max(list_times, default=None)) in self.stored_ads
            ads_by_kind[
                "stored" if is_stored else "repost" if ad in stored_ids else "new"
            ].add(ad)
        for kind, ads in ads_by_kind.items():
            n1 = len(ads & crawled.keys())
            n2 = len(ads & queued.keys())
            m = len(ads & crawled.keys() & queued.keys())
            missed = (n1 + 1) * (n2 - m) / (m + 1)
            margin_of_error = 1.96 * math.sqrt(
                (n1 + 1) * (n2 + 1) * (n1 - m) * (n2 - m) / ((m + 1) ** 2 * (m + 2))
            )
            bounds = {
                "missed_low": float(max(missed - margin_of_error, n2 - m)),
                "missed_high": missed + margin_of_error,
            }
            yield dict(
                kind=kind,
                walked=n1,
                queued=n2,
                in_both=m,
                estimated_ads=n1 + missed,
                missed=missed,
                **bounds,
            )

    def log_change_points(self):
        records = filter_valid_rows(
            run_sql(
                self.folder,
                f"SELECT log_id, line_no, status, reason FROM ({LOG_RECORDS})",
            )[1]
        )
        for log_id, lines in group_rows(
            sorted(records, key=lambda row: row["line_no"]), "log_id"
        ).items():
            failed = [line["status"] == "Fail" for line in lines]
            for segment_no, (start, end) in enumerate(
                pairwise(best_cuts(failed)), start=1
            ):
                bounds = {
                    "first_line": lines[start]["line_no"],
                    "last_line": lines[end - 1]["line_no"],
                }
                n, f = end - start, sum(failed[start:end])
                yield dict(
                    log_id=log_id,
                    segment_no=segment_no,
                    n_lines=n,
                    failures=f,
                    fail_rate=f / n,
                    **bounds,
                )
