"""Generate a small crawl dataset with heavily skewed keys and an edge case in nearly every row.

All data is synthetic, including the phone numbers and the intentionally malformed pages, JSON and logs.
"""

import json
import math
import random
import unicodedata

from tests.support.markup import card, detail_page, element, item, result_page
from tests.support.page_rules import AD_URL, HOST, LIST_URL
from tests.support.tables import InputTables, at

HREFS = [
    f"/nha{marker}/pr{listing_id}"
    for marker in ("", "-prj-a", "-prj-a-prj-b", "-prj-prj-")
    for listing_id in range(20)
]
SEED_URLS = [
    *(f"{HOST}/ban-nha-rieng-{i}" for i in range(5)),
    f"{HOST}/dat-dat-nen-nha-mat-pho/p2",
    f"{HOST}/ban-can-ho-chung-cu/",
    f"\t{HOST}/dat-dat-nen",
    f"{HOST}/NHA-RIENG",
    "# nha-rieng",
]
DATES = [None, "", "01/07/2023", "Hôm nay"]
DAYS = [
    f"{day}/{month}"
    for day in ("01", "02", "31")
    for month in ("01/2022", "02/2022", "03/2022", "01/2023")
]
ADDRESSES = [
    "Số 1, Phường A, Quận B, Huế",
    " số1 , phường a,quận b, huế",
    "Phường A, Quận B, Huế",
    "Phường C, Quận B, Vinh",
    unicodedata.normalize("NFD", "Phường A, Quận B, Huế"),
    "Dự án X, Phường A, Quận B, Huế",
    "Dự án X",
    "Quận B, Huế,",
    " , ,Huế",
    "",
]
PHONES = [
    "0000 000 001",
    "0000.000.001",
    "0000000002",
    "0000 000 ***",
    "00000000031",
    None,
]
AREAS = [
    50.0,
    50.5,
    49.5,
    50.5000004,
    50.500002,
    51.0,
    70.1,
    69.9,
    70.0,
    1.2,
    0.0,
    None,
    math.inf,
    math.nan,
]
PRICES = [
    2.0,
    2.5,
    1.0,
    4.0,
    4.5,
    0.003,
    900.0,
    0.0,
    -1.0,
    None,
    None,
    None,
    math.inf,
    math.nan,
]
BAD_PRICES = ["15 triệu/tháng", "1.200,5 tỷ", "5d tỷ", None]
AD_TIMES = [None, 0, 1688144399999, 1688144400000, -5]
NON_OBJECT_BODIES = ["", "null", "[]", "[1, 2]", "<html>"]
MALFORMED_JSON = [
    *NON_OBJECT_BODIES,
    '{"ad": {',
    "{} x",
    "{}{}",
    "{}]",
    "{},1",
    "{'a': 1}",
    '{"a": NaN}',
]
EDGE_CASE_VALUES = [
    None,
    True,
    0,
    -3,
    7.5,
    "7",
    " 7.5 ",
    "70 m2",
    "",
    "1" * 19,
    2**63,
    [],
    [[1], None],
    {},
    {"a": {}},
]


def write_edge_case_tables(folder, seed=0):
    tables = InputTables(folder)
    generator = _EdgeCaseGenerator(seed)
    for name, rows in generator.tables().items():
        generator.shuffle(rows)
        tables.add(name, *rows[::2])
        tables.add(name, *rows[1::2])
    return tables.folder


class _EdgeCaseGenerator(random.Random):
    def often(self, default, *alternatives):
        """Return ``default`` with 80% probability, otherwise a random alternative."""
        return default if self.random() < 0.8 else self.choice(alternatives)

    def skewed(self, values):
        """Return the first value with 35% probability, otherwise sample uniformly from all values."""
        return values[0] if self.random() < 0.35 else self.choice(values)

    def instant(self):
        return at(
            days=self.randrange(3),
            minutes=self.choice([0, 0, 15, 60, 1439]),
            microseconds=self.often(0, 1, -1),
        )

    def tables(self):
        page_urls = [
            f"{seed_url}/p{page}"
            for seed_url in SEED_URLS
            for page in (0, 1, "01", 2, 3)
        ] + [f"{HOST}/nha-rieng"]
        list_urls = [
            LIST_URL.format(region, 1, 20 * page, page + 1)
            for region in range(12)
            for page in range(4)
        ]
        messages = [
            self.message(page_urls) | {"message_id": message_id}
            for message_id in range(260)
        ]
        return {
            "start_url_lines": [
                {"line": line}
                for line in (
                    *SEED_URLS,
                    "",
                    " \n",
                    f" {SEED_URLS[0]} \n",
                    SEED_URLS[0],
                    "dead",
                )
            ],
            "result_captures": self.captures(page_urls, self.result_page),
            "detail_captures": self.captures(
                [HOST + href for href in HREFS], self.detail_page
            ),
            "api_queries": [
                {"region_v2": region, "cg": 1} for region in (0, 0, *range(13))
            ],
            "api_list_captures": self.captures(list_urls, self.list_page),
            "api_ad_captures": self.captures(
                [AD_URL.format(ad_id) for ad_id in range(50)], self.ad_response
            ),
            "queue_messages": messages + [self.skewed(messages) for _ in range(60)],
            "dead_letters": [self.message(page_urls) for _ in range(120)],
            "listing_store": [self.record() for _ in range(700)],
            "ad_store": [self.ad_record() for _ in range(160)],
            "log_lines": [
                self.log_line() | {"line_no": line_no} for line_no in range(1, 400)
            ],
            "pages": [
                {
                    "html": self.often(
                        self.detail_page() + "<div class='x ad'>b<a>c", None, ""
                    )
                }
                for _ in range(20)
            ],
        }

    def captures(self, urls, make_body):
        captured_urls = [url for url in urls if self.random() < 0.95] + [
            self.skewed(urls) for _ in urls
        ]
        return [
            {
                "url": url,
                "fetched_at": self.instant(),
                "body": self.often(make_body(), make_body(), None),
            }
            | {"status": self.often(200, 200, 203, 403, 429, None)}
            for url in captured_urls
        ]

    def card(self):
        return card(
            self.often(
                self.skewed(HREFS[:50]), None, "", "/a&amp;b", "https://x.example"
            ),
            self.skewed(DATES),
        )

    def result_page(self):
        pager = self.often(
            [1, "\n 4 ", "+2"], [], [1, "..."], [-1], [0], ["1234567890"]
        )
        cards = [
            self.often(self.card(), f"<!-- {self.card()} -->", self.card()[:-4])
            for _ in range(self.randrange(9))
        ]
        return result_page(*cards, pager=pager, no_results=self.random() < 0.1)

    def detail_page(self):
        price = self.choice(
            [
                "2,5 tỷ",
                "850 triệu",
                "40 triệu/m²",
                "Thỏa thuận",
                "1.200 tỷ",
                "\t2,\ttỷ",
                "",
                "0 triệu",
            ]
        )
        secondary_price = self.choice(
            ["~35,71 triệu/m²", "~2 tỷ~", "~850 nghìn/m²", "", None]
        )
        elements = [
            item(
                "short_info",
                "Mức giá",
                self.often(price, price, *BAD_PRICES),
                secondary_price,
            ),
            item(
                "short_info", self.often("Mức giá ", "Mức giá", "Mức giá", None), "4 tỷ"
            ),
            item(
                "short_info",
                "Diện tích",
                self.often("50 m²", "1.200 m²", ",5m²", "1.200,5 m²", "1e3", None),
            ),
            item(
                "short_info",
                "Phòng ngủ",
                self.often("3 PN", "+2\nPN", "5+ PN", "٣", None, None),
            ),
            item(
                "spec",
                self.often("Số toilet", "Hướng", "Hướng", None),
                self.often("2 phòng", "1", "1.0", None),
            ),
            element(
                "description",
                self.choice(
                    ["A<br><div>B</i></div>C &lt; 🏠", "", "x<script>'</div>'</script>"]
                ),
            ),
            element("publisher", title=self.often("An &amp; Em", "", None)),
            element(
                "phone",
                "\n 0000 000 *** "
                + unicodedata.normalize(self.choice(["NFC", "NFD"]), "· Hiện số"),
            ),
            *(
                card(self.often(self.choice(HREFS), None, HREFS[-1], "/gone"))
                for _ in range(2)
            ),
        ]
        sampled_elements = self.sample(elements, self.randint(5, len(elements)))
        return detail_page(
            *sampled_elements,
            title=self.often("Nhà", "", None),
            address=self.choice([*ADDRESSES, None]),
        )

    def ad_key(self):
        key = {"list_id": self.skewed(range(55)), "list_time": self.skewed(AD_TIMES)}
        edge_case = self.choice([*EDGE_CASE_VALUES, 1.0])
        return self.often(
            key,
            key | {"list_id": edge_case},
            key | {"list_time": edge_case},
            {"list_id": 1},
            {"List_id": 1},
            edge_case,
        )

    def list_page(self):
        page = {
            "total": self.choice([0, 19, 20, 41, 85]),
            "ads": [self.ad_key() for _ in range(self.randrange(9))],
        }
        edge_cases = [
            page | {"total": "41"},
            page | {"total": -1},
            page | {"total": 20.0},
            {"total": 41, "ads": {}},
        ]
        return self.often(
            json.dumps(page),
            self.choice(MALFORMED_JSON),
            json.dumps(page)[:-1],
            *map(json.dumps, edge_cases),
        )

    def document(self):
        base_ad = {
            "subject": ' Bán "nhà" 🏠\n',
            "price": self.choice([2_000_000_000, "2500000000"]),
            "size": self.choice([50, 50.0, 50.3, 70, "50.5"]),
            "rooms": self.choice([2, 3, None]),
            "province": "Huế",
            "district": "Quận B",
            "ward": "Phường A",
            "seller": {
                "id": self.choice(EDGE_CASE_VALUES),
                "phone": self.skewed(PHONES),
            },
            "images": ["a.jpg"] * self.randrange(3),
        }
        ad = base_ad | {self.choice(list(base_ad)): self.choice(EDGE_CASE_VALUES)}
        params = [
            {
                "id": self.choice(["direction", "floor"]),
                "value": self.often("Nam", 3, None),
            }
            for _ in range(2)
        ]
        extra_fields = {
            "params": self.often([None, *params], *EDGE_CASE_VALUES),
            "list_time": self.choice(EDGE_CASE_VALUES),
        }
        return json.dumps(
            {"ad": self.often(ad, ad, "x")} | extra_fields,
            ensure_ascii=self.random() < 0.5,
        )

    def ad_response(self):
        edge_cases = [
            '{"list_id": 9}',
            " {}\n",
            '{"ad": 1, "ad": {"subject": "last", "subject": "wins"}}',
        ]
        return self.often(self.document(), *MALFORMED_JSON, *edge_cases * 4)

    def ad_record(self):
        key = {
            "list_id": self.skewed(range(0, 140, 2)),
            "list_time": self.often(self.choice(AD_TIMES), 2**62, 5),
        }
        return key | {"stored_at": self.instant(), "doc": self.document()}

    def message(self, page_urls):
        task = {
            "url": HOST + self.skewed([*HREFS, "/gone", "/gone - too\n"]),
            "published_date": self.skewed(DATES),
            "real_estate_type": self.choice(["nha_rieng", "dat_dat_nen", None]),
        }
        listing = self.often(
            task,
            {"url": task["url"]},
            task | {self.choice(list(task)): self.choice(EDGE_CASE_VALUES)},
        )
        bodies = {
            "pages": self.skewed(page_urls),
            "listings": json.dumps(listing),
            "ads": json.dumps(self.ad_key()),
        }
        queue = self.choice(list(bodies))
        timestamp = self.instant()
        body = self.often(
            bodies[queue],
            self.choice(MALFORMED_JSON),
            bodies[queue] + " ",
            bodies[queue] + "]",
        )
        return {
            "queue_name": queue,
            "body": body,
            "enqueued_at": timestamp,
            "rejected_at": timestamp,
        }

    def record(self):
        return {
            "stored_at": self.choice([self.instant(), at(days=-self.randrange(90))]),
            "url": HOST + self.skewed([*HREFS[:30], *(f"/old{i}" for i in range(250))]),
            "published_date": self.choice(
                [*DATES, *DATES, *DAYS, "1/7/2023", "01/01/0000", "01/07/2023\n"]
            ),
            "real_estate_type": self.often("nha_rieng", "dat_dat_nen", "a/b=c", ""),
            "published_by": self.choice(["An", " An ", "AN", "Em", " ", None]),
            "phone_number": self.often(
                self.skewed(PHONES), *(f"00000001{suffix}" for suffix in range(10, 50))
            ),
            "no_bedroom": self.choice([2, 3, None]),
            "price": self.skewed(PRICES),
            "price_per_m2": self.choice(
                ["40", " 2. ", "2.08", "0", "-1", "1e3", "850 nghìn", "", None]
            ),
            "area": self.often(
                self.choice(AREAS), *(50 + step * 3e-8 for step in range(12)), 1e30
            ),
            "detail_location": self.skewed(ADDRESSES),
            "title": self.often(f"Nhà {self.randrange(60)}", " NHÀ\n1", " \n"),
            "project": self.choice([None, None, "a", "A", "", *"bcdefghijk"]),
        }

    def log_line(self):
        base_time = f"05-Mar-23 {self.randrange(8, 11)}:{self.choice([0, 10, 20, 45]):02d}:0{self.randrange(2)}"
        edge_case_times = [
            "5-mAR-69 8:0:5",
            "31-Dec-68 23:59:59",
            "29-Feb-00 00:00:00",
            "29-Feb-23 08:00:00",
            "",
        ]
        invalid_times = [
            "05-Mar-23 24:00:00",
            "05-Mar-23 08:00:60",
            "05-March-23 08:00:00",
            f" {base_time}",
            f"{base_time}\n",
        ]
        timestamp = self.often(base_time, *edge_case_times, *invalid_times)
        status = self.skewed(
            ["Fail", "Fail", "Fetch raw", " Already exist\t", "fail", ""]
        )
        detail = self.choice(
            [f": {HOST}{self.skewed(HREFS[::-1])} ", ": a - b", ":", ""]
        )
        line = (
            f"{timestamp} - {self.often('nha_rieng', ' x', '', '-')} - {status}{detail}"
        )
        log_id = self.skewed("abcdefghijklmnopqrst")
        return {
            "log_id": log_id,
            "line": self.often(line, "", timestamp, f"{timestamp} - Start", " - - - "),
        }
