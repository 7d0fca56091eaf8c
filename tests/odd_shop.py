"""Generate a small shop dataset with many ties, duplicates, nulls and boundary values.

All data is synthetic, including the corrupted payloads.
"""

import json
import random
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.helpers import DAY, HOUR, MINUTE, T0, make_arrow_table, utc_from_millis
from tillhouse.schemas import MESSAGE, ORDER, ORDER_EVENT, WEB_EVENT

_ORDER_ROW_TYPE = (
    "struct<user_id:string,total_amount:double,status:string,payment_method:string,"
    "shipping_address:string,created_at:bigint,updated_at:bigint>"
)
_ITEM_ROW_TYPE = (
    "struct<order_id:string,product_id:string,quantity:bigint,unit_price:double>"
)

COMMIT_SCHEMA = "commit_id bigint, consumer_group string, committed_at timestamp, committed_offset bigint"

SCHEMAS = {
    "raw_orders": ORDER,
    "order_log": MESSAGE,
    "web_event_log": MESSAGE,
    "order_events": ORDER_EVENT,
    "raw_web_events": (
        "event_id string, session_id string, user_id string, event_type string, product_id string, "
        "category string, timestamp_ms bigint, ip_address string, device_type string"
    ),
    "order_changes": (
        f"lsn bigint, order_id string, op string, ts_ms bigint, row_before {_ORDER_ROW_TYPE}, row_after {_ORDER_ROW_TYPE}"
    ),
    "order_item_changes": (
        f"lsn bigint, item_id bigint, op string, ts_ms bigint, row_before {_ITEM_ROW_TYPE}, row_after {_ITEM_ROW_TYPE}"
    ),
    "raw_payments": (
        "payment_id string, order_id string, amount double, currency string, status string, created_at bigint"
    ),
    "raw_refunds": (
        "refund_id string, payment_id string, amount double, currency string, reason string, created_at bigint"
    ),
    "crm_records": "record_id string, stream_name string, system_modstamp timestamp, payload string",
    "rec_requests": (
        "request_id bigint, user_id string, num_recommendations int, session_id string, requested_at timestamp"
    ),
    "product_stock": "product_id string, category string, opening_quantity bigint",
    "order_commits": COMMIT_SCHEMA,
    "web_event_commits": COMMIT_SCHEMA,
}

FEBRUARY = T0 + 22 * DAY
BASE_TIMESTAMPS_MS = [
    T0 - 2 * DAY,
    T0,
    FEBRUARY - 7 * DAY,
    FEBRUARY - DAY,
    FEBRUARY,
    FEBRUARY + 7 * DAY,
    FEBRUARY + 14 * DAY,
]
TIME_OFFSETS_MS = [
    -1,
    0,
    0,
    1,
    10 * MINUTE,
    15 * MINUTE,
    30 * MINUTE,
    HOUR,
    HOUR + 1,
    2 * HOUR,
    27 * HOUR,
]

UNICODE_EQUIVALENTS = [
    "\N{LATIN SMALL LETTER E WITH ACUTE}",
    "e\N{COMBINING ACUTE ACCENT}",
]
USERS = [
    "ann",
    "ann",
    "ann",
    " ann",
    "Ann",
    "bo\t",
    "",
    *UNICODE_EQUIVALENTS,
    "\N{FULLWIDTH TILDE}",
    "😀",
    None,
]
PRODUCTS = [*"aaabcdefg", "A", "", " a", "\N{FULLWIDTH TILDE}", "😀", None]
ORDERS = [*(f"o{i}" for i in range(40)), " o1", "o2 ", "O3", "o4\t", "", "  ", None]
AMOUNTS = [
    None,
    -0.01,
    0.0,
    10.1,
    10.1,
    19.99,
    500.0,
    500.01,
    1200.0,
    1200.01,
    100000.0,
    100000.01,
]
STATUSES = [
    "completed",
    "completed",
    "completed",
    "Completed",
    "cancelled",
    "created",
    None,
]
EVENT_TYPES = [
    "view_item",
    "view_item",
    "add_to_cart",
    "add_to_cart",
    "checkout",
    "search",
    "ADD_TO_CART",
]
DEVICES = ["mobile", "mobile", "mobile", "Mobile", ""]

MALFORMED_PAYLOADS = [None, "", "  ", "\t", "null", "0", '"x"', "true", "[]", "<error>"]
JSON_CORRUPTIONS: list[Callable[[str], str]] = [
    lambda text: text[:-1],
    lambda text: text.replace('"', "'"),
    lambda text: f"[{text}]",
    lambda text: f"{text} x",
    lambda text: f"{text},{text}",
    lambda text: f"{text}]",
    lambda text: text[:-1] + ",}",
    lambda text: text[:-1] + ', "extra": NaN}',
    lambda text: text[:-1] + ', "extra": 01}',
]
JSON_REWRITES: list[Callable[[str], str]] = [
    lambda text: f" \t{text}\r ",
    lambda text: text.replace("add_to", "add\\u005fto").replace(
        "user_id", "user\\u005fid"
    ),
    lambda text: '{"user_id": "first", "total_amount": 9999, "event_type": "checkout", '
    + text[1:],
    lambda text: text[:-1] + ', "user_id": null, "timestamp": 1.0, "created_at": 1e3}',
    lambda text: text[:-1]
    + ', "nested": {"order_id": "x", "event_type": "add_to_cart", "a": 1, "a": 2}}',
    lambda text: text[:-1]
    + ', "Order_Id": "x", "gift": true, "tags": [], "note": "\\":{", "void": null}',
    lambda text: "{}",
]


class EdgeCaseShopGenerator:
    """Generate each table by sampling the small value pools above, so duplicate keys and ties are common."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[tuple]]:
        return {
            "raw_orders": self.repeated(
                lambda n: (self.pick(ORDERS), *self.order_row()), 120
            ),
            "order_log": self.log(self.order_payload),
            "web_event_log": self.log(self.web_payload),
            "order_events": self.repeated(self.order_event, 150),
            "raw_web_events": self.repeated(self.web_event, 700),
            "order_changes": self.repeated(self.order_change, 500),
            "order_item_changes": self.repeated(self.item_change, 120),
            "raw_payments": self.repeated(self.payment, 80),
            "raw_refunds": self.repeated(self.refund, 40),
            "crm_records": self.repeated(self.crm_record, 120),
            "rec_requests": [self.request(i) for i in range(120)],
            "product_stock": [
                (product_id, "toys", self.pick([None, 0, 1, 3, 500]))
                for product_id in [*"abcdez", ""]
            ],
            "order_commits": [self.commit(i) for i in range(30)],
            "web_event_commits": [self.commit(i) for i in range(30)],
        }

    def repeated(self, make_row: Callable[[int], tuple], count: int) -> list[tuple]:
        rows = [make_row(i) for i in range(count)]
        rows += self.random.choices(rows, k=count // 4)
        self.random.shuffle(rows)
        return rows

    def time(self) -> int:
        return self.pick(BASE_TIMESTAMPS_MS) + self.pick(TIME_OFFSETS_MS)

    def loose_time(self) -> int | None:
        return (
            self.pick([None, T0 // 1000])
            if self.random.random() < 0.12
            else self.time()
        )

    def order_row(self) -> tuple:
        address = self.pick([None, "", '1 "Main"\nStreet'])
        details = (
            self.pick(USERS),
            self.pick(AMOUNTS),
            self.pick(STATUSES),
            self.pick(["card", None]),
            address,
        )
        return *details, self.loose_time(), self.loose_time()

    def web_event(self, index: int) -> tuple:
        timestamp_ms = self.time()
        user_id = self.pick(USERS + ["new", "newer"] * (timestamp_ms >= FEBRUARY))
        product_id = self.pick(PRODUCTS + ["novel"] * (timestamp_ms >= FEBRUARY))
        details = (
            self.pick(EVENT_TYPES),
            product_id,
            self.pick(["toys", "Toys", "", None]),
        )
        return (
            f"e{index}",
            self.session(),
            user_id,
            *details,
            timestamp_ms,
            "192.0.2.1",
            self.pick(DEVICES),
        )

    def session(self) -> str:
        return self.pick(["", "s0", "s1", f"s{self.random.randrange(60)}"])

    def order_payload(self, index: int) -> dict:
        order = dict(zip(ORDER.names, (self.pick(ORDERS + [7]), *self.order_row())))
        if self.random.random() < 0.3:
            order["total_amount"] = self.pick(
                [1500, "1500", "-12.50", "n/a", "1e3", " 5", "5.", "5\n", True, [5]]
            )
        if self.random.random() < 0.1:
            order["updated_at"] = self.pick([str(T0), float(T0)])
        return order

    def web_payload(self, index: int) -> dict:
        event = dict(zip(WEB_EVENT.names, self.web_event(index)))
        if self.random.random() < 0.3:
            event[self.pick(WEB_EVENT.names)] = self.pick(
                [None, 12, True, "12", {"a": [1]}]
            )
        return event

    def log(self, make_payload: Callable[[int], dict]) -> list[tuple]:
        rows = []
        for offset in self.random.sample(range(10_000), 500):
            fields = {
                name: value
                for name, value in make_payload(offset).items()
                if self.random.random() > 0.04
            }
            text = json.dumps(fields, ensure_ascii=self.pick([True, False]))
            random_value = self.random.random()
            if random_value < 0.3:
                text = (
                    self.pick(MALFORMED_PAYLOADS)
                    if random_value < 0.08
                    else self.pick(JSON_CORRUPTIONS + JSON_REWRITES)(text)
                )
            event_time_ms = fields.get("timestamp")
            arrival_ms = (
                event_time_ms + self.pick(TIME_OFFSETS_MS)
                if type(event_time_ms) is int
                else self.time()
            )
            received_at = utc_from_millis(arrival_ms) + timedelta(
                microseconds=self.pick([-1, 0, 0, 1])
            )
            rows.append((offset, received_at, self.pick(ORDERS), text))
        return rows

    def order_change(self, lsn: int) -> tuple:
        op, row = self.pick("rccccud"), self.order_row()
        if self.random.random() < 0.5:
            row = ("ann", self.pick([10.1] * 20 + [19.99, 600.0]), *row[2:])
        row_after = None if op == "d" or self.random.random() < 0.05 else row
        return lsn, self.pick(ORDERS[:-1]), op, self.time(), None, row_after

    def commit(self, commit_id: int) -> tuple:
        committed_offset = self.pick(
            [None, 0, 5_000, 20_000, self.random.randrange(10_000)]
        )
        return (
            commit_id,
            self.pick(["archive", "Archive"]),
            utc_from_millis(self.time()),
            committed_offset,
        )

    def item_change(self, lsn: int) -> tuple:
        op = self.pick("rccud")
        order_id = self.pick(ORDERS + [None, "gone"])
        quantity = self.pick([None, 0, 1, 1, 2])
        row = order_id, self.pick(PRODUCTS), quantity, self.pick([None, 10.1, 10.1])
        return (
            lsn,
            self.random.randrange(70),
            op,
            self.time(),
            None,
            None if op == "d" or lsn % 17 == 0 else row,
        )

    def order_event(self, index: int) -> tuple:
        item = (
            self.pick(PRODUCTS),
            self.pick([None, -1, 0, 1, 1, 2, 9]),
            self.pick([None, 0.1, 19.99]),
        )
        other_item = (self.pick(PRODUCTS), self.pick([1, 3]), 5.0)
        timestamps = [
            "2026-01-10T10:00:00Z",
            "2026-02-01T00:00:00Z",
            "2026-02-01T05:29:59.999+05:30",
            "2026-02-09T19:00:00.5-05:00",
            "2026-01-10T10:00:00",
            "2026-02-30T10:00:00Z",
            "unknown",
            None,
        ]
        event_type = self.pick(["order.created"] * 4 + ["order.cancelled", None])
        items = self.pick(
            [None, [], [None], [item], [other_item], [item, None, other_item, item]]
        )
        return (
            f"v{index}",
            event_type,
            self.pick(timestamps),
            self.pick(USERS),
            self.pick(ORDERS),
            "eur",
            items,
            "web",
        )

    def payment(self, index: int) -> tuple:
        status = self.pick(["succeeded"] * 4 + ["Succeeded", "failed", None])
        order_id = self.pick(ORDERS + [None, "gone"])
        return (
            f"p{self.random.randrange(60)}",
            order_id,
            self.pick(AMOUNTS),
            None,
            status,
            self.time(),
        )

    def refund(self, index: int) -> tuple:
        payment_id = self.pick(
            [None, *(f"p{self.random.randrange(70)}" for _ in range(5))]
        )
        return f"r{index}", payment_id, self.pick(AMOUNTS[1:]), "EUR", None, self.time()

    def crm_record(self, index: int) -> tuple:
        modified_at = utc_from_millis(self.pick([FEBRUARY, self.time()])) + timedelta(
            microseconds=self.pick([-1, 0, 0])
        )
        stream = self.pick(["accounts", "opportunities", "sales/leads"])
        return (
            self.pick(["c1", "c2", "cx", "c1\n", "c٣"]),
            stream,
            modified_at,
            self.pick([None, "", "{}"]),
        )

    def request(self, request_id: int) -> tuple:
        user_id = self.pick(USERS[:-1] + ["stranger"] * 3)
        count = self.pick([None, -1, 0, 1, 3, 2**31 - 1])
        return (
            request_id,
            user_id,
            count,
            self.pick([None, self.session()]),
            utc_from_millis(self.time()),
        )


def write_edge_case_shop(output_dir: Path, seed: int = 0) -> str:
    for name, rows in EdgeCaseShopGenerator(seed).tables().items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
