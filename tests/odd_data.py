"""Generate a small test dataset of deliberately corrupted rows. All names and values are synthetic.

Values are sampled from short lists so that ties, duplicates, nulls and unparseable text occur in
every combination. ``hot`` simulates skew by picking a list's first entry for about a third of rows.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tierhouse.schemas import ORDER_LINES

IDS = [
    "7",
    " 007",
    "+8",
    "9",
    "10",
    "11",
    "12",
    "-3",
    "",
    "x",
    "1.0",
    "5000000000",
    "9" * 20,
    None,
]
INTEGERS = ["1", "2", " 3 ", "+4", "-1", "", " ", "2147483648", "\t5", "5\n", "٣", None]
AMOUNTS = [
    "19.9900055",
    "20",
    "1.005",
    "-1.005",
    "2,5",
    " .5 ",
    "5.",
    "1,234.56",
    "1e2",
    "",
    None,
]
FLAGS = ["1", "0", "2", " TRUE ", "false", "yes", "", "99999999999", None]
INVALID_TIMESTAMPS = [
    "2/30/2018 1:00",
    "13/1/2018",
    "3/1/2018 24:00",
    "3/1/1752",
    "2018-03-01",
    "",
    None,
]
EDGE_CASE_TIMESTAMPS = [
    "1/1/1753",
    " 12/31/2018 23:59:59 ",
    "1/1/2019 0:05",
    "03/04/2018",
    "1/1/1900 5:59",
]
FIRST_NAMES = ["Ann", " ann ", "ANN", "Zoë", "Éva", "Bo\t", "", None]
LAST_NAMES = ["Roe", "roe ", "Doe", "", None]
EMAILS = [
    "no@x.example",
    "a@x.example",
    " A@X.example ",
    "b@x.example",
    "@x",
    "a@b@c",
    "",
    None,
]
OVERLONG_TEXT = "x" * 501
SOLD_PRODUCTS = [
    "Slim Kettle",
    " slim kettle ",
    "Café Mug™",
    "Twin Lamp",
    "Twin Lamb",
    "Rope",
    "",
    OVERLONG_TEXT,
]
VIEW_ONLY_PRODUCTS = [
    "Slim Ketle",
    "Twin Lam",
    "cafe mug",
    "Ghost Pan",
    "GHOST PAN ",
    "Rpoe",
    "ab",
    None,
]
MARKETS = ["Europe", "LATAM", "europe", " Europe", "", None]
ORDER_STATUSES = [
    "COMPLETE",
    "complete",
    " PENDING ",
    "CANCELED",
    "SUSPECTED_FRAUD",
    "LOST",
    None,
]
DELIVERY_STATUSES = [
    "Late delivery",
    "Shipping canceled",
    "shipping canceled",
    "Teleported",
    None,
]
SHIPPING_MODES = ["Standard Class", "Same Day", None]
SEGMENTS = ["Consumer", "Corporate", "consumer ", None]
PLACES = ["Aville", "aville", "Bton", None]
VALID_IPS = ["10.0.0.1", "10.0.0.2", "255.255.255.255", "010.0.0.3"]
EDGE_CASE_IPS = [
    " 10.0.0.2",
    "10.x.3.4",
    "10..3.4",
    "-1.2.3.4",
    ".2.3.4",
    " .2.3.4",
    "1.2.3",
]
INVALID_IPS = [
    "1.2.3.4.5",
    "256.0.0.1",
    "1.2.3.99999999999",
    "1.2.3.4\n",
    "",
    "9" * 101,
    None,
]
IPS = [*VALID_IPS * 3, *EDGE_CASE_IPS, *INVALID_IPS]
URLS = ["/p", "/p", "/p/cart", " /p/cart ", "/p/CART", "/p/cart\t", " ", None]
DATE_KEYS = [
    20170105,
    20170106,
    20170112,
    20170203,
    20160229,
    20150101,
    20181231,
    20180311,
]
INVALID_DATE_KEYS = [
    20170229,
    20171301,
    20170100,
    20141231,
    20190101,
    19000101,
    0,
    -5,
    None,
]
MONEY = [
    *map(Decimal, ["10.00", "10.01", "10.02", "20.00", "-10.00", "0.00", "999999.99"]),
    None,
]
RATES = [*map(Decimal, ["0", "0.05", "0.0501", "0.15", "1", "1.0001", "-0.1"]), None]
PRODUCT_KEYS = [1, 2, 3, 4, 5, 6, 7, 99, None]

# Around a daylight-saving gap in New York, and around the end of a month.
PEAK_TIMES = [datetime(2018, 3, 11, 0, 30), datetime(2018, 3, 31, 22, 0)]
LOADED_AT = datetime(2018, 4, 1, 6, 0)


class RandomValueGenerator(random.Random):
    """Seeded random generator for skewed and edge-case values."""

    def hot(self, values):
        return values[0] if self.random() < 0.33 else self.choice(values)

    def moment(self) -> datetime:
        offset = timedelta(
            minutes=15 * self.randrange(20), seconds=self.choice([0, 0, 0, 1])
        )
        return self.choice(PEAK_TIMES) + offset

    def time_text(self) -> str | None:
        if self.random() < 0.15:
            return self.choice(INVALID_TIMESTAMPS + EDGE_CASE_TIMESTAMPS)
        ts = self.moment()
        return f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts:%M}" + (
            ":01" if ts.second else ""
        )


def order_line(dice: RandomValueGenerator) -> dict:
    pick = dice.choice
    product_name = dice.hot(SOLD_PRODUCTS)
    is_consistent = dice.random() < 0.97
    row = dict.fromkeys(ORDER_LINES.columns, "v")
    row.update(
        order_id=dice.hot(IDS + [str(n) for n in range(20, 50)]),
        order_item_id=dice.hot(["1", "2", "03", "x"]),
        customer_id=dice.hot(IDS + [str(n) for n in range(100, 160)]),
        customer_fname=pick(FIRST_NAMES),
        customer_lname=pick(LAST_NAMES),
        customer_email=dice.hot(EMAILS + [f"c{n}@x.example" for n in range(150)]),
        customer_segment=pick(SEGMENTS),
        customer_city=pick(PLACES),
        customer_state=pick(["QM", "Q" * 51, None]),
        customer_country=pick(["EE.UU.", " Puerto Rico", None]),
        customer_zipcode=pick(["00123", "", None, str(dice.randrange(9))]),
        latitude=pick(["18,2514534", "1000.5", None]),
        longitude=pick(["-66.0370565", "x"]),
        order_date=dice.time_text(),
        shipping_date=dice.time_text(),
        late_delivery_risk=pick(FLAGS),
        market=dice.hot(MARKETS),
        order_status=dice.hot(ORDER_STATUSES),
        delivery_status=pick(DELIVERY_STATUSES),
        shipping_mode=dice.hot(SHIPPING_MODES),
        order_city=pick(PLACES),
        product_name=product_name,
        product_card_id=(
            str(len(product_name.strip())) if is_consistent else pick([None, "x"])
        ),
        item_price="19.9900055" if is_consistent else pick(AMOUNTS),
        product_description=None,
        category_name=pick(["Pots", "pots ", "POTS"]),
        department_id=(
            str(len(product_name.strip()) % 4) if is_consistent else pick(["1", "x"])
        ),
        department_name=(
            pick(["Home", " home"]) if is_consistent else pick(["Garden", None])
        ),
    )
    if product_name == "Rope":
        row["item_price"] = pick(["5", "6", "x"])
    for column in ("quantity", "days_for_shipping_real", "days_for_shipping_scheduled"):
        row[column] = pick(INTEGERS)
    for column in ("sales_amount", "item_total", "profit_per_order", "discount_rate"):
        row[column] = pick(AMOUNTS)
    row["discount_amount"] = pick(["9" * 16, "9" * 17, "9" * 16 + ".999"])
    return row


def page_event(dice: RandomValueGenerator) -> dict:
    return {
        "product": dice.hot(SOLD_PRODUCTS + VIEW_ONLY_PRODUCTS),
        "category": dice.hot(["pots", "Pots", "pans", None]),
        "event_date": dice.time_text(),
        "event_month": "Mar",
        "event_hour": dice.choice(["2", "255", "256", "-1", "", "x", None]),
        "department": "home",
        "ip": dice.hot(IPS),
        "url": dice.choice(URLS),
    }


def stored_sale(dice: RandomValueGenerator) -> dict:
    pick = dice.choice
    row = {
        "order_id": dice.hot([7, 8, 9, None, *range(20, 80)]),
        "order_item_id": pick([1, 2, 3, 4, 5, None]),
        "customer_id": dice.hot([7, 8, 9, 10, 999, None, *range(100, 125)]),
        "product_key": dice.hot(PRODUCT_KEYS),
        "order_date_key": pick(DATE_KEYS * 4 + INVALID_DATE_KEYS),
        "shipping_date_key": pick(DATE_KEYS * 2 + INVALID_DATE_KEYS),
        "days_for_shipping_real": pick([0, 1, 2, 5, 40, -1, None]),
        "days_for_shipping_scheduled": pick([0, 2, 4, None]),
        "late_delivery_risk": pick([True, False, None]),
        "quantity": pick([1, 2, 12, -3, 0, None]),
        "delivery_status": dice.hot(DELIVERY_STATUSES),
        "order_status": dice.hot(ORDER_STATUSES),
        "shipping_mode": dice.hot(SHIPPING_MODES),
        "market": dice.hot(MARKETS),
        "discount_rate": pick(RATES),
        "dwh_create_date": LOADED_AT,
    }
    for column in ("order_region", "order_country", "order_state", "order_city"):
        row[column] = pick(PLACES)
    for column in ("product_price", "discount_amount", "sales_amount", "item_total"):
        row[column] = pick(MONEY)
    return row | {"profit_per_order": pick(MONEY)}


def stored_view(dice: RandomValueGenerator) -> dict:
    subsecond_timestamp = dice.moment() + timedelta(microseconds=1)
    edge_case_timestamps = [subsecond_timestamp, datetime(1900, 1, 1), None]
    return {
        "product_key": dice.hot(PRODUCT_KEYS),
        "event_timestamp": dice.choice([dice.moment()] * 12 + edge_case_timestamps),
        "date_key": dice.choice(DATE_KEYS * 2 + INVALID_DATE_KEYS),
        "event_hour": dice.choice([0, 2, 99, None]),
        "ip": dice.hot(IPS),
        "url": dice.choice(URLS),
        "dwh_create_date": LOADED_AT,
    }


def make_stored_customer(dice: RandomValueGenerator, customer_id: int) -> dict:
    return {
        "customer_id": customer_id,
        "first_name": dice.choice(FIRST_NAMES),
        "last_name": dice.choice(LAST_NAMES),
        "customer_segment": dice.hot(SEGMENTS),
        "customer_country": dice.hot(["EE.UU.", "Atlantis", None]),
        "dwh_create_date": LOADED_AT,
    }


def stored_products() -> list[dict]:
    base_columns = (
        "product_key",
        "product_card_id",
        "product_name",
        "category_name",
        "department_id",
    )
    rows = [
        (1, 11, "Slim Kettle", "Pots", 1, "Home", True),
        (2, 11, "slim kettle ", "pots ", 1, "Home", True),
        (3, None, "Twin Lamp", "Lamps", 2, " Light", True),
        (4, None, "Rope", "ropes", None, "yard", False),
        (5, None, "Ghost Pan", None, None, None, False),
        (6, 16, None, "Pans", 77, "Home", True),
        (7, 17, None, "Pots", 2, None, True),
        (8, None, " ROPE", "cords", None, "yard", False),
        (40, 18, "Never Sold", "Pots", 3, "Home", True),
    ]
    columns = (*base_columns, "department_name", "is_in_catalog")
    return [dict(zip(columns, row), dwh_create_date=LOADED_AT) for row in rows]


def make_file_lines(name: str, header: bytes, lines: list[bytes]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line_bytes": line}
        for line_no, line in enumerate([header, *lines], start=1)
    ]


def make_delivery_files(
    dice: RandomValueGenerator, prefix: str, rows: list[dict]
) -> list[dict]:
    header = ",".join(rows[0]).encode()
    csv_rows = (
        ",".join(value or "" for value in row.values()).replace("\n", "")
        for row in rows
    )
    lines = [
        csv_row.encode("cp1252", "replace") + dice.choice([b"", b"\r"])
        for csv_row in csv_rows
    ]
    delimiters = b"," * (len(rows[0]) - 1)
    malformed_lines = [
        b"",
        b"\r",
        header,
        b'"cut,line',
        delimiters,
        b"\x80\x81\xe9" + delimiters + b"\r\r",
    ]
    return [
        *make_file_lines(f"{prefix}_1.csv", header, lines[::2] + malformed_lines),
        *make_file_lines(f"{prefix}_2.csv", b"not a header", lines[1::2] + lines[:3]),
        *make_file_lines(f"{prefix}_3.csv", header, []),
    ]


def source_specs() -> list[dict]:
    required_fields = {
        "source_name": "feed",
        "source_file_name": "*.csv",
        "file_extension": ".csv",
        "destination_schema": "bronze",
        "field_terminator": ",",
        "row_terminator": "\\n",
    }
    optional_fields = {"first_row": 5, "load_type": "DELTA", "is_header_present": False}
    tables = ["order_lines", "order_lines", "access_logs", "Order_Lines"]
    specs = [required_fields | {"destination_table": table} for table in tables]
    return [
        *specs,
        required_fields | optional_fields | {"destination_table": "field_dictionary"},
    ]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every extract, keyed by extract name."""
    dice = RandomValueGenerator(seed)

    def make_rows_with_duplicates(row_factory, count: int) -> list[dict]:
        rows = [row_factory(dice) for _ in range(count)]
        return rows + rows[:10] + [rows[10]] * (count // 3)

    def add_surrogate_keys(rows: list[dict], key_column: str) -> list[dict]:
        return [
            row | {key_column: n}
            for row, n in zip(rows, dice.sample(range(-5, 5000), len(rows)))
        ]

    orders = make_rows_with_duplicates(order_line, 240)
    events = make_rows_with_duplicates(page_event, 300)
    for order_id in range(90, 99):
        orders.append(
            order_line(dice) | {"order_id": str(order_id), "order_date": "11/5/2018"}
        )
    dictionary_lines = [
        b' Market ,"a, b"\r',
        b"market,again",
        b"quantity,",
        b",nameless",
        b"no comma",
        b"",
    ]
    overlong_lines = [
        b"n" * 401 + b",x",
        b"x," + b"d" * 1001,
        b"\xe9" * 400 + b"," + b"\x80" * 1000,
    ]
    return {
        "order_feed": orders,
        "access_feed": events,
        "stored_sales": add_surrogate_keys(
            make_rows_with_duplicates(stored_sale, 400), "sales_id"
        ),
        "stored_views": add_surrogate_keys(
            make_rows_with_duplicates(stored_view, 400), "log_id"
        ),
        "stored_customers": [
            make_stored_customer(dice, n) for n in [7, 8, 9, 50, *range(100, 120)]
        ],
        "stored_products": stored_products(),
        "stored_departments": [
            {"department_id": department_id, "department_name": name}
            for department_id, name in [(1, "Home "), (2, None), (9, "Closed")]
        ],
        "order_file_lines": make_delivery_files(dice, "orders", orders[:200]),
        "access_file_lines": make_delivery_files(dice, "access", events[:120]),
        "dictionary_file_lines": make_file_lines(
            "fields.csv", b"field,meaning", dictionary_lines + overlong_lines
        ),
        "source_specs": source_specs(),
        "next_order_file_lines": make_delivery_files(dice, "orders", orders[150:]),
        "next_access_file_lines": make_delivery_files(dice, "access", events[80:]),
    }
