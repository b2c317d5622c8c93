"""Small tables of edge-case rows that the jobs must handle.

All data is synthetic, including the names, addresses and deliberately malformed text.
"""

import datetime
import json
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import utc

EDGE_CASE_TEXTS = [
    "\ufeffmarked",
    None,
    "",
    " ",
    "  padded ",
    'say "hi", twice',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "dos\r\nlines",
    "ends\r",
    "\nstarts",
    "tab\tbed",
    "#hash",
    "crème",
    "cre\u0300me",
    "\U0001f600",
    "\uffee",
    "\u00a0no-break",
    "null",
    "x" * 40_000,
    'a,\0"b',
    '\0\0"\0',
]

INVALID_JSON_OBJECTS = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "ping",
    '{"cut": ',
    "{} {}",
    "{'a': 1}",
]


def write_tables(output_dir: Path, like: str, empty: bool) -> str:
    """Write each table as Parquet using its schema from ``like``, and return the output directory."""
    tables = {
        "fx_snapshots": _make_snapshots(),
        "bank_txns": _make_transactions(),
        "wiki_edits": _make_edits(),
        "flights": _make_flights(),
        "topic_messages": _make_messages(),
        "employees": _make_employees(),
        "department_budgets": _make_budgets(),
        "iot_readings": _make_readings(),
        "shop_customers": _make_customers(),
        "shop_products": _make_products(),
        "shop_stores": _make_stores(),
        "shop_shipments": _make_shipments(),
        "shop_inventory": _make_inventory(),
        "business_lines": _make_business_lines(),
        "reviews": _make_reviews(),
        "documents": list(enumerate([*EDGE_CASE_TEXTS, "a  b a\r\r\nA a "])),
        "orders": _make_orders(),
        "lineitem": _make_line_items(),
    }
    for name, rows in tables.items():
        schema = pq.read_schema(f"{like}/{name}.parquet").remove_metadata()
        records = [] if empty else [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _make_snapshots() -> list[tuple]:
    valid_body = '{"base": "USD", "rates": {"USD": 1, "SGD": 1.25, "EUR": 0.8, "XTS": 4.5e-05, "NIL": 0}}'
    error_body = (
        '{"error": true, "status": 429, "message": "slow", "description": "Too many"}'
    )
    bodies = [
        valid_body,
        '{"rates": {"SGD": 0, "SGD": 2, "EUR": 1, "EUR": null, "USD": "1", "USD": 3, "": 5}}',
        '{"rates": {"SGD": 1}, "rates": {"SGD": 4, "usd": 2, " USD": 7, "EUR": -1, "X": true}}',
        '{\n  "rates": {\n    "SGD": 2E0, "USD": 1, "EUR": [1], "GBP": "NaN"\n  }, "error": true}',
        '{"rates": {"SGD": "1.3", "USD": 1}}',
        '{"rates": {"SGD": -1}, "error": "true", "status": "500", "message": 5}',
        '{"rates": {"sgd": 1}, "error": false, "status": 4.5, "description": ""}',
        '{"Rates": {"SGD": 1}, "status": 99999999999}',
        '{"rates": [{"SGD": 1}]}',
        '{"rates": "{\\"SGD\\": 1}"}',
        f"[{valid_body}]",
        f"{valid_body} trailing",
        error_body,
        None,
        *INVALID_JSON_OBJECTS,
        '{"rates": {"SGD": 2, "X": {"a": 1, "a": 2}}}',
    ]
    start_date = datetime.date(2015, 1, 1)
    rows = [
        (start_date + datetime.timedelta(days), utc("2015-12-31T23:59:59.999999"), body)
        for days, body in enumerate(bodies)
    ]
    leap_day = datetime.date(2016, 2, 29)
    return [
        *rows,
        (start_date, utc("2016-11-01"), error_body),
        (leap_day, utc("2016-01-01"), valid_body),
        (
            leap_day,
            utc("2016-10-01T00:00:00.000001"),
            '{"rates": {"SGD": 1.5, "USD": 1}}',
        ),
        (leap_day, utc("2016-10-01"), valid_body),
        (leap_day, utc("2016-03-01"), "<html>"),
        (leap_day, utc("2016-03-02"), error_body),
    ]


def _make_transactions() -> list[tuple]:
    dates = [
        "1-Jan-15",
        " 02-JAN-15 ",
        "3-jan-15",
        "04-Jan-15",
        "13-Jan-15",
        "29-Feb-16",
    ]
    dates += [
        "1-Mar-99",
        "31-Dec-14",
        "29-Feb-15",
        "0-Jan-15",
        "1-Jan-2015",
        "1-Jan-15\n",
    ]
    dates += ["", None]
    currencies = ["USD", " EUR ", "usd", "NIL", "\tUSD", "  ", "", None]
    amounts = [
        "10",
        " -1,000.50 ",
        "1.234",
        "1.",
        ".5",
        "+1",
        "1e3",
        "NaN",
        "5\n",
        " ",
        None,
    ]
    amounts += ["9" * 15 + ".99", "9" * 16, "\u0663"]
    rows = [
        ("t", "007", "x", date, currency, "3", other_currency, "2.5")
        for date, currency, other_currency in product(
            dates, currencies, ["SGD", " ", None]
        )
    ]
    rows += [
        ("t", None, "x", "1-Jan-15", "EUR", a, "USD", b)
        for a, b in product(amounts, amounts)
    ]
    rows += [
        (text, text, text, "1-Jan-15", None, None, "USD", text)
        for text in EDGE_CASE_TEXTS
    ]
    return [*rows, rows[0], (), ()]


def _make_edits() -> list[tuple]:
    times = [
        "2022-05-14T09:30:00.250Z",
        "2022-05-15T23:59:59.9999999Z",
        "2022-05-14T09:00:00Z",
    ]
    times += ["1969-12-31T23:59:59Z", "2022-02-30T00:00:00Z", "2022-05-14T24:00:00Z"]
    times += [
        " 2022-05-14T09:00:00Z",
        "2022-05-14T09:00:00",
        "2022-05-14T09:00:00Z\n",
        "",
        None,
    ]
    countries = ["United States", "united states", "United States ", None]
    rows = [
        (
            time,
            "#a",
            "Ann",
            "P",
            None,
            None,
            5,
            None,
            -1,
            None,
            True,
            False,
            is_robot,
            None,
            country,
        )
        for time, is_robot, country in product(times, [True, False, None], countries)
    ]
    flags = (True, None, None, False, None)
    rows += [
        (times[0], *[text] * 5, -(2**40), 0, 0, *flags, "United States", text)
        for text in EDGE_CASE_TEXTS
    ]
    return [*rows, rows[4], ()]


def _make_flights() -> list[tuple]:
    years = [
        "2015",
        " 2015",
        "2015 ",
        "02015",
        "2004",
        "2005",
        "NA",
        "15",
        "9" * 10,
        "",
        None,
    ]
    carriers = [
        "Q1A",
        "q1a",
        "A/B",
        "Z (1)",
        " ",
        "a=b%41",
        "*[{",
        'é"\\',
        "..",
        "_x",
        "",
        None,
    ]
    years += [" " * 300 + "2015", "9" * 300, "~2015"]
    carriers += ["__HIVE_DEFAULT_PARTITION__", "/" * 64, "x" * 65, "\0\n"]
    delays = ["-5", " 0 ", "7", "7", "120", "+3", "1.5", "9" * 10, "NA", None]
    rows = [
        (str(flight_id), year, "1", "2", "Q1A") for flight_id, year in enumerate(years)
    ]
    rows += [(" 007 ", "2015", "1", "2", carrier, *"abcdefg") for carrier in carriers]
    rows += [(text, "2016", text, None, "Q1A", *[text] * 7) for text in EDGE_CASE_TEXTS]
    rows += [
        ("8", "2005", *[None] * 7, delay, None, cancelled)
        for delay, cancelled in product(delays, ["0", " 1 ", "01", None])
    ]
    header = ("", "Year", "flight_month", "day_of_month", "Reporting_Airline")
    return [*rows, rows[0], rows[1], rows[1], ("9" * 19, "2015"), header, ()]


def _make_messages() -> list[tuple]:
    flight_json = b'{"id": 1, "Year": 2015, "Reporting_Airline": "Q1A"}'
    flight_messages = [
        (b"1", flight_json),
        (b"1", None),
        (b"2", None),
        (
            b"2",
            b'{"id": "2", "Year": " 2016 ", "Reporting_Airline": "\\u00e9\\"\\n/", "x": [{}]}',
        ),
        (b"2", flight_json[:20]),
        (
            b"3",
            b'{"id": 2, "Year": 2015.0, "Reporting_Airline": {"z": 1, "a": [true, null]}}',
        ),
        (b"4", b'{"id": null, "Year": "2015", "Reporting_Airline": ""}'),
        (b"5", b'{"ID": 5, "year": 2015, "reporting_airline": "Q1A"}'),
        (b"6", b'{"id": [1, 2.5], "Year": 9999999999, "Reporting_Airline": 7}'),
        (b"7", b'{"id": 7, "Year": 2015, "Reporting_Airline": "\xff"}'),
        (b"8", flight_json + b" trailing"),
        (b"9", b"[" + flight_json + b"]"),
        (b"", b'{"id": "", "Year": 2014}'),
        (b"\xff", flight_json),
        (None, b'{"id": 3, "Year": -2015}'),
        *((b"10", text.encode()) for text in INVALID_JSON_OBJECTS),
    ]
    payloads = [None, b"", b"Bank", b"bank", b"bank", b"a \xff bank \xe2\x82"]
    payloads += [b"\xf0\x9f\x98bank\xc0\x80"]
    payloads = [
        f"{text}bank{text}".encode() for text in EDGE_CASE_TEXTS if text is not None
    ] + payloads
    time, base_offset = utc("2024-03-11"), 2**33
    return [
        *(
            (*message, "airline-topic", 0, base_offset + n, time, 0)
            for n, message in enumerate(flight_messages)
        ),
        (b"tie", flight_json, "airline-topic", 2, 5, time, 0),
        (b"tie", None, "airline-topic", 1, 5, time, 0),
        *(
            (None, payload, "stream-events", n % 2, base_offset + n // 2, time, 0)
            for n, payload in enumerate(payloads)
        ),
        (b"1", b"bank", "Stream-Events", 0, 0, time, 0),
    ]


def _make_employees() -> list[tuple]:
    times = [
        "1965-03-01T08:00",
        "1970-01-01",
        "2024-04-06T14:45:00.000001",
        "2024-04-06T15:15",
    ]
    times += [
        "2024-06-01T11:50:00.123",
        "2024-06-01T11:50:00.123001",
        "2024-06-01T11:49:59",
    ]
    rows = [
        (n, 1, "Ops", "Ann", "Lee", 18, utc(time)) for n, time in product([1, 2], times)
    ]
    rows += [
        (2**40, 2, text, text, text, 40, utc(times[2])) for text in EDGE_CASE_TEXTS * 2
    ]
    rows += [
        (n, n, "Ops", "Bo", None, age)
        for n, age in product([3, 4, 99, None], [17, 18, None])
    ]
    return [
        *rows,
        (None, 1, "Ops", None, None, 30, utc("2024-06-01T12:00:00.123999")),
        (),
    ]


def _make_budgets() -> list[tuple]:
    def make_office(name, status="approved"):
        return {"cost_center": {"office": name, "budget_status": status}}

    offices = [
        make_office("a"),
        None,
        {"cost_center": None},
        make_office("a"),
        make_office("b", "Approved"),
    ]
    ctos = [{"cto": {"name": None, "last_name": "Vey"}}, {"cto": {"name": "Ida"}}, None]
    return [
        (1, "Ops", 100, "year", offices, ctos),
        (1, "Ops", 100, "year", offices, ctos),
        (1, "Ops", 100, "year", offices[:1], ctos),
        (1, "ops", 7, "Year", [], []),
        (2, "", None, "year", [make_office(text) for text in EDGE_CASE_TEXTS], [None]),
        (3, None, 5, "year", None, [{"cto": None}]),
        (5, "Nobody", 9, "year", [], None),
        (None, "Lost", 1, "year", offices, None),
        (),
    ]


def _make_readings() -> list[tuple]:
    start_time = utc("2024-04-06T14:59:00")

    def make_reading(device, offset_seconds, temperature, batch_id, area="hall"):
        event_time = (
            None
            if offset_seconds is None
            else start_time + datetime.timedelta(seconds=offset_seconds)
        )
        return (
            device,
            None,
            area,
            temperature and Decimal(temperature),
            event_time,
            batch_id,
        )

    return [
        make_reading("device_1", None, "1.00", -3),
        ("reset", "m", None, Decimal("2.50"), utc("1969-12-31T23:59:58.5"), 1),
        ("reset", "m", None, Decimal("-2.50"), utc("1970-01-01"), 1),
        *(make_reading(text, 1, "0.01", 1, area=text) for text in EDGE_CASE_TEXTS),
        make_reading("device_3", 0, "1.00", 1),
        make_reading("device_3", 0, "1.00", 1),
        make_reading("device_3", 4.999999, "0.01", 1),
        make_reading("device_3", 5, None, 1),
        make_reading("device_1", 15, "99999999.99", 1),
        make_reading("device_3", 0, "1.00", 2),
        make_reading("device_3", 9.999999, "85.00", 2),
        make_reading("device_3", 10, "-127.00", 2),
        make_reading("device_1", 135, "3.00", 2),
        make_reading("device_2", 3, "1.00", 9),
        make_reading("device_1", 75, "4.00", 10),
        make_reading(None, 131, "4.00", 10),
        make_reading("device_1", 195.000001, None, 10),
        make_reading("device_2", 199.9, "1.50", 10),
        make_reading("device_2", 200, "1.00", 10),
        make_reading("device_2", 205.0004, "1.00", 10),
    ]


def _make_customers() -> list[tuple]:
    names = [
        "Ana de Sousa",
        "Cher",
        " Lead",
        "Trail ",
        "Two  Gaps",
        "a\nb c\nd",
        " ",
        "",
        None,
    ]
    emails = [
        "a.b@x.com",
        "a.b.c@x.COMpany",
        "a@x.org",
        ".b@x",
        "a.@x",
        "a.b",
        "@a.b@c",
        "",
    ]
    numbers = [
        "1234567890.9",
        "999999999.9",
        "0.5",
        "-0.5",
        "0",
        "-123456789",
        "-12345678.5",
    ]
    numbers += ["1000000000", "9999999999999.9", "10", None]
    existing_names = [(None, None), ("Old", ""), ("Old", "Name")]
    return [
        (
            350 + n,
            email,
            name,
            *existing_names[n % 3],
            numbers[n % 11] and Decimal(numbers[n % 11]),
        )
        for n, (name, email) in enumerate(product(names, emails))
    ]


def _make_products() -> list[tuple]:
    reviews = [
        {"rating": 7.5, "review": " fine\n"},
        {"rating": "8", "review": 5},
        {},
        None,
        3,
    ]
    reviews += [
        {"Rating": 1},
        {"rating": None, "review": {"a": [1]}},
        "text",
        [{"rating": 1}],
    ]
    reviews += [
        {"review": 5.0},
        {"review": {"z": 1, "a": 2}},
        {"review": None},
        '{"rating": 9}',
    ]
    documents = [
        {
            "colour": "red",
            "gender": None,
            "brand": "B",
            "sizes": [36, 38.0, "40 Tall", None, [1]],
        },
        {"brand": "B", "sizes": [], "reviews": reviews * 2},
        {"brand": "b", "sizes": "[1]", "reviews": '[{"rating": 1}]'},
        {
            "brand": 7,
            "colour": {"z": 1, "a": True},
            "sizes": {"a": 1},
            "reviews": {"rating": 1},
        },
        {
            "Brand": "B",
            "description": "[new]",
            "sizes": ["é"],
            "reviews": [{"rating": "n/a"}],
        },
        *(
            {"brand": text, "reviews": [{"rating": 2, "review": text}]}
            for text in EDGE_CASE_TEXTS
        ),
    ]
    payloads = [
        json.dumps(document, indent=n % 2 or None)
        for n, document in enumerate(documents)
    ]
    payloads += [payloads[1][:-2], payloads[0] + "}", None, *INVALID_JSON_OBJECTS]
    payloads += [
        '{"brand":"B","reviews":[{"rating":3,"review":"x","review":"x"},{"rating":5}]}'
    ]
    prices = [None, Decimal("99999999.99")]
    return [
        (n, ["", " ", "Hat"][n % 3], prices[n % 2], payload)
        for n, payload in enumerate(payloads)
    ]


def _make_stores() -> list[tuple]:
    stores = [
        (1, "b"),
        (1, "B"),
        (None, "New"),
        (None, "New"),
        (7, ""),
        (None, None),
        (-2, " "),
    ]
    return [(100 - 3 * n, store_id, name) for n, (store_id, name) in enumerate(stores)]


def _make_shipments() -> list[tuple]:
    statuses = ["CREATED", "IN-TRANSIT", "DELIVERED", "shipped", ""]
    rows = product([-4, None], [1, 7, 8, None], [350, 1, None], [" ", ""], statuses)
    return [(7 * n % 241, *row) for n, row in enumerate(rows)]


def _make_inventory() -> list[tuple]:
    rows = [*product([1, 9, 99, None], [0, 1, 999, None], [999_999_999] * 3 + [None])]
    rows += [(8, 1, 5), (8, 1, -5), (8, 2, 0), (8, 3, -1)]
    return [(-n, *row) for n, row in enumerate(rows)]


def _make_business_lines() -> list[tuple]:
    def make_line(business_id, categories, dump_no=1, **fields):
        business = {"business_id": business_id, "categories": categories, **fields}
        return json.dumps(business, ensure_ascii=False), dump_no

    return [
        make_line(
            "a", "Bars, Food,Food , ,", name="Old", latitude=1, hours={}, only_null=None
        ),
        make_line("a", "Bars", 7, name=5, latitude="1.5", hours={"Mon": "9"}, tags=[1]),
        make_line(
            "b",
            "Food,Bars",
            name="B1",
            longitude=-2.5,
            mixed={"deep": 1},
            tags=[{"x": 1}],
        ),
        make_line(
            "b", "Food,Bars", name="B2", mixed="", huge=2**63, whole=1.0, none={}
        ),
        make_line(
            "c", "food,\tFood,\U0001f600,\uffee,Z,é", 3, case={"a": 1}, flag=True
        ),
        make_line(
            "",
            "Z,é",
            -1,
            case={"A": True},
            flag=1,
            **{"odd `name`: OBJECT<": {"x y": 2}},
        ),
        make_line(None, "Nameless", 3),
        make_line(5, "Numbered"),
        make_line("d", ["Listed"], city=""),
        make_line("e", 5, 7),
        make_line("5", "[Bracketed]", name="true", city={"a": 1}),
        ('{"business_id": "f", "business_id": "f",\n"categories": "Aardvarks"}', 7),
        ('{"business_id": "g", "categories": "Raw\nbreak"}', 1),
        (make_line("h", "Trailing", after_end=1)[0] + ",", 1),
        *((text, 2) for text in INVALID_JSON_OBJECTS),
    ]


def _make_reviews() -> list[tuple]:
    dates = [
        "2021-01-03 10:00:00",
        "2018-12-31",
        "2020-02-29T",
        "2019-02-29",
        "2019-13-01",
    ]
    dates += [
        "1582-10-10",
        "0000-01-01",
        " 2019-01-01",
        "2019-1-1",
        "07/03/2018",
        "",
        None,
    ]
    stars = [1.0, 5.0, 3.5, 0.0, 6.0, float("nan"), None]
    businesses = ["a", "b", "c", "", "unknown", None]
    users = ["u", "v", "w", "", None]
    return [
        (
            f"r{n}",
            users[n % 5],
            business,
            stars[n % 7],
            EDGE_CASE_TEXTS[n % 22],
            date,
            -1,
            None,
            2**40,
        )
        for n, (date, business) in enumerate(product(dates, businesses))
    ]


def _make_orders() -> list[tuple]:
    times = [
        datetime.datetime(1997, 3, 4, 5, 6, 7, 999999),
        datetime.datetime(2024, 10, 6, 2, 15),
    ]
    combinations = product(
        [1, None], ["O", "F", "PAID", "o", " ", "", None], [*times, None]
    )
    return [
        (n - 3, customer, status, 1.0, time)
        for n, (customer, status, time) in enumerate(combinations)
    ]


def _make_line_items() -> list[tuple]:
    quantities = [1.0, 1.5, float("nan"), None]
    flags = ["A", "N", "n", "SHIPPED", None]
    ship_date = datetime.datetime(2024, 10, 6, 2, 15)
    return [
        (
            1,
            2,
            supplier,
            line_number,
            quantity,
            1e300,
            None,
            None,
            flag,
            None,
            ship_date,
        )
        for supplier, line_number, quantity, flag in product(
            [4, None], [2, 3, None], quantities, flags
        )
    ] * 2
