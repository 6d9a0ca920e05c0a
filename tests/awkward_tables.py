"""Small edge-case source tables with nulls, ties, duplicates, skewed keys and adversarial text.

All names, contact details and malformed lines are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shopweave import schemas
from tests.records import RETAIL_SCHEMA

EDGE_CASE_STRINGS = [
    "",
    " ",
    ' "quoted", ',
    "back\\slash",
    "Zoë",
    "タコ",
    "🌿",
    "～",
    "a\nb",
    "a\r\nb",
    "null",
]
PARTITION_VALUES = ["", "east", "a/b=c", "50%", "O'Ké, Upper", " padded ", "007"]
BAD_DATES = ["", "2025-02-30", "31/01/2025", "2025-1-5", " 2025-01-05", "2025-01-05\n"]
BAD_JSON = [
    '{"customer_id": "C1", "sessions": [{"session_id": ',
    '{"customer_id": "C1"} trailing',
    '{"customer_id": "C1"}{"customer_id": "C2"}',
    '{"customer_id": "C1"}, {"customer_id": "C2"}',
    "{'customer_id': 'C1'}",
    '{"customer_id": true}',
    '{"customer_id": {"id": 1}}',
    '{"customer_id": 12, "extra": {"a": [[{"b": {"c": {"d": {"e": [1.5, null]}}}}]]}}',
    '{"contact": "none", "loyalty": "none"}',
    '{"transactions": [{"amount": "12"}], "sessions": [{"duration_sec": "12"}]}',
    '{"transactions": {}, "sessions": [{"duration_sec": 1.5}]}',
    '{"preferences": {"channels": [["app"]]}, "sessions": [{"pages_viewed": [false]}]}',
    '[{"customer_id": "C1"}, null]',
    '[{"customer_id": "C1", "transactions": [{}]}, {"customer_id": false}, {"customer_id": "[1]"}]',
    '[{"customer_id": "C1"}]]',
    *["[1]", "[[]]", "[]", "{}", "null", "42", '"text"', "<html>", "", " \t"],
]
BAD_CSV = [
    "",
    " ",
    ",".join(schemas.RETAIL_HEADER),
    "1,P1,short",
    "1,P1,long,1,2025-01-01 10:00:00,1.5,7,Home,extra",
    "1,P1,word,two,2025-01-01 10:00:00,1.5,7,Home",
    "1,P1,fraction,2.5,2025-01-01 10:00:00,1.5,7,Home",
    "1,P1,padded, 2,2025-01-01 10:00:00,1.5,7,Home",
    "1,P1,wide,2147483648,2025-01-01 10:00:00,1.5,7,Home",
    '1,P1,comma,2,2025-01-01 10:00:00,"1,5",7,Home',
    "1,P1,not a number,2,2025-01-01 10:00:00,NaN,7,Home",
    '1,P1,"never closed,2,2025-01-01 10:00:00,1.5,7,Home',
    '#1,P1,9" nail,2,2025-01-01 10:00:00,1.5,7,Home',
    ",,,,,,,",
]


class _DataGenerator(random.Random):
    def maybe(self, value, edge_cases=()):
        """Return ``value``, or with 15% probability either null or one of ``edge_cases``."""
        return self.choice([None, *edge_cases]) if self.random() < 0.15 else value

    def several(self, factory, max_count):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.randint(0, max_count))]
        )

    def customer(self):
        customer_id = "HOT" if self.random() < 0.3 else f"C{self.randrange(60)}"
        return self.maybe(
            customer_id,
            ["", "c1", " C2 ", "É", "é", "🌿", "～", f"c{self.randrange(99)}"],
        )

    def day(self):
        return f"2025-{self.randint(1, 12):02}-{self.choice([1, 2, 8, 28]):02}"

    def delivery(self):
        return datetime(2025, 10, 1) + timedelta(
            self.randint(-3, 2), 0, self.randint(0, 1)
        )

    def transaction(self):
        time_of_day = self.choice(["00:00:00", "23:59:59"])
        statuses = ["completed", "refunded", "pending"]
        return {
            "txn_id": self.maybe(f"T{self.randrange(25)}", [""]),
            "amount": self.maybe(
                self.choice([0.0, -3.5, 0.005, 19.99, 5000.0, 5000.01, 1e9])
            ),
            "currency": self.maybe(self.choice(["AAA", "BBB"]), ["", "aaa"]),
            "category": self.maybe(self.choice(["toys", "pets"]), EDGE_CASE_STRINGS),
            "timestamp": self.maybe(
                f"{self.day()}T{time_of_day}Z", [*BAD_DATES, "2025-01-01T24:00:00Z"]
            ),
            "status": self.maybe(self.choice(statuses), ["", "Refunded"]),
        }

    def web_record(self):
        address = {
            name: self.maybe(self.choice(EDGE_CASE_STRINGS))
            for name in ("city", "state", "country", "zip")
        }
        edge_case_emails = ["none", "", "u1@X.example"]
        contact = {
            "email": self.maybe(
                f" U{self.randrange(1500)}@x.example", edge_case_emails
            ),
            "phone": self.maybe(f"+9-{self.randrange(1500)}", ["n/a", "(9) 1"]),
            "address": self.maybe(address),
        }
        preferences = {
            "newsletter": self.maybe(self.random() < 0.8),
            "channels": self.several(
                lambda: self.choice(["mail", "app", *PARTITION_VALUES]), 4
            ),
        }
        return {
            "customer_id": self.customer(),
            "name": self.maybe(self.choice(EDGE_CASE_STRINGS), ["long " * 900]),
            "region": self.maybe(
                self.choice(["EAST", "SOUTH", "NORTH"]), PARTITION_VALUES
            ),
            "signup_date": self.maybe(self.day(), BAD_DATES),
            "contact": self.maybe(contact),
            "transactions": self.several(self.transaction, 6),
            "preferences": self.maybe(preferences),
        }

    def session(self):
        pages = ["home", "product/1", "product/", "cart", "checkout", "Cart", "", "🌿"]
        device = {
            "type": self.maybe("web", [""]),
            "os": self.maybe("x", ["X"]),
            "app_version": None,
        }
        return {
            "session_id": self.maybe(f"S{self.randrange(25)}", [""]),
            "device": self.maybe(device),
            "duration_sec": self.maybe(self.choice([0, -9, 3, 15, 465, 2**33])),
            "pages_viewed": self.several(lambda: self.choice(pages), 9),
            "date": self.maybe(self.day(), BAD_DATES),
        }

    def engagement_record(self):
        loyalty = {
            "tier": self.maybe(self.choice(["bronze", "silver", "gold"]), ["", "Gold"]),
            "points": self.maybe(
                self.choice([10, 20]), [-1, 2**31 - 1, 2**31, -(2**31) - 1]
            ),
            "last_updated": self.maybe(self.day(), BAD_DATES),
        }
        return {
            "customer_id": self.customer(),
            "sessions": self.several(self.session, 5),
            "loyalty": self.maybe(loyalty),
        }

    def retail_line(self):
        day = self.day().replace("2025", self.choice(["2024", "2025"]))
        edge_case_prices = [0.0, -0.0, -1.0, 0.145, 1.005, 1e-7, 12345678.9]
        edge_case_ids = ["", "1", "x.0", "1.0\n", "UNKNOWN"]
        return {
            "invoice": self.maybe(f"{self.randrange(30)}", [""]),
            "stockcode": self.maybe(f"0{self.randrange(8)}", ["", "p", "🌿", "～"]),
            "description": self.maybe(
                self.choice([*EDGE_CASE_STRINGS, '"', '""', "end\\", "cr\r"])
            ),
            "quantity": self.maybe(
                self.choice([1, 1, 3, 12, -1, -3]), [0, 2**31 - 1, -(2**31)]
            ),
            "invoicedate": self.maybe(
                f"{day} {self.choice(['00:00:00', '23:59:59'])}", BAD_DATES
            ),
            "price": self.maybe(self.choice([0.5, 2.55, 4.0]), edge_case_prices),
            "customer_id": self.maybe(f"{self.randrange(9)}.0", edge_case_ids),
            "country": self.maybe("Home", PARTITION_VALUES),
        }

    def json_line(self, factory):
        if self.random() < 0.3:
            return self.choice(BAD_JSON)
        return json.dumps(factory(), ensure_ascii=self.random() < 0.5)

    def body(self):
        if self.random() < 0.3:
            records = [self.web_record() for _ in range(self.randint(0, 3))]
            return "\n " + json.dumps(records, indent=self.choice([None, 2]))
        lines = [self.json_line(self.web_record) for _ in range(self.randint(0, 4))]
        return self.choice(["\n", "\r\n"]).join(lines)

    def csv_line(self):
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(self.retail_line().values())
        return buffer.getvalue().replace("\r", "").replace("\n", "")

    def with_repeats(self, rows):
        return rows + self.choices(rows, k=len(rows) // 8)

    def archive(self, lines):
        file_names = ["a.txt", "_b.txt", "c d+%20é.txt", "x/y=z", "", "007"]
        return [
            {
                "line_id": line_id,
                "file_name": self.choice(file_names),
                "line_text": line,
            }
            for line_id, line in enumerate(self.with_repeats(lines))
        ]


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    generator = _DataGenerator(seed)
    web_records = [
        generator.web_record() | {"record_id": n, "pulled_at": generator.delivery()}
        for n in range(200)
    ]
    engagement_records = [
        generator.engagement_record()
        | {"record_id": n, "landed_at": generator.delivery()}
        for n in range(160)
    ]
    retail_lines = [
        line | {"extract_name": generator.choice(["year 1", "Year/2", ""])}
        for line in generator.with_repeats(
            [generator.retail_line() for _ in range(700)]
        )
    ]
    payloads = [
        {
            "payload_id": payload_id,
            "pulled_at": generator.delivery(),
            "http_status": generator.maybe(200, [503]),
            "body": generator.maybe(generator.body()),
        }
        for payload_id in range(150)
    ]
    json_lines = [
        *BAD_JSON,
        *(generator.json_line(generator.engagement_record) for _ in range(120)),
    ]
    csv_lines = [*BAD_CSV, *(generator.csv_line() for _ in range(300))]
    ids_to_erase = [record["customer_id"] or "" for record in web_records[:4]]
    ids_to_erase += [
        f" {ids_to_erase.pop().swapcase()} ",
        ids_to_erase[0],
        None,
        "",
        " ",
        "nobody",
        "(.*",
        "?",
    ]
    erasure_requests = [
        {
            "request_id": request_id,
            "customer_id": customer_id,
            "requested_at": generator.delivery(),
        }
        for request_id, customer_id in enumerate(ids_to_erase)
    ]
    for name, schema, rows in (
        ("erasure_requests", schemas.ERASURE_REQUEST, erasure_requests),
        ("web_customers", schemas.WEB_DELIVERY, generator.with_repeats(web_records)),
        (
            "engagement_logs",
            schemas.ENGAGEMENT_DELIVERY,
            generator.with_repeats(engagement_records),
        ),
        ("retail_extracts", RETAIL_SCHEMA, retail_lines),
        ("web_payloads", schemas.PAYLOAD, payloads),
        ("engagement_lines", schemas.ARCHIVED_LINE, generator.archive(json_lines)),
        ("retail_csv_lines", schemas.ARCHIVED_LINE, generator.archive(csv_lines)),
    ):
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
