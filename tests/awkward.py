"""Generate small raw tables that cover the edge cases the schemas allow.

All data is synthetic, including the personal details and the malformed text. Values are drawn from
short lists, so ties, duplicates and boundary values are common. The data is also skewed: a single
customer, flight, booking, airport and file each account for a large share of their table.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from aeromart import schemas
from aeromart.sources.tables import RAW_SCHEMAS
from tests.support import create_arrow_table

LARGEST, SMALLEST = 2**63 - 1, -(2**63)

AIRPORT_CODES = ["HUB"] * 6 + [
    "AAA",
    "BBB",
    "CCC",
    "DDD",
    "aaa",
    " AAA",
    "NA",
    "Ｚ",
    "𐀀",
    " ",
    "",
    None,
]
COUNTRY_CODES = ["TH", "TH", "NA", "01", "1d", "th", "ZZ", "T", "", None]
TEXTS = [
    *[
        "Ann",
        "ann",
        " Ann ",
        "NA",
        "null",
        "\\N",
        "",
        " ",
        None,
        "#1",
        "Zoë",
        "สมชาย",
        "𠂋𠀋",
    ],
    *[
        'say "hi"',
        '"',
        "a,b",
        "a;b",
        "back\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf",
        "x" * 3000,
    ],
]
PLACE_IDS = [
    "101",
    "201.0",
    "-7.000",
    " 44 ",
    "\\N",
    "7.5",
    "1e3",
    "+5",
    "๒",
    "9" * 19,
    "",
    None,
]
COORDINATES = [
    *["13.7, 100.7", "-22.5,17.5", " 90 , -180 ", "0, 0", "-13.7, -79.3"],
    *["91, 0", "0, 181", "1e1, 5", "12.5", "1, 2, 3", "unknown", "", None],
]
FARES = {
    "Economy": [999, 1000, 5000, 5000, 5100, 5200, 5300, 5400, 30000, 30001],
    "Business": [9999, 10000, 40000, 40001, 40002, 100000, 100001],
    "First": [29999, 30000, 90000, 90000, 200000, 200001, LARGEST, -1, None],
}

# Timestamps near both New York DST transitions, a leap day and three year boundaries.
ANCHOR_TIMESTAMPS = [
    datetime(2009, 12, 31, 12),
    datetime(2021, 3, 13, 18),
    datetime(2021, 11, 6, 18),
    datetime(2022, 3, 12, 18),
    datetime(2022, 12, 31, 12),
    datetime(2023, 12, 31, 12),
    datetime(2024, 2, 28, 12),
]
LEAD_TIMES = [
    timedelta(minutes=m) for m in (-60, 0, 1, 30, 60, 1440, 2880, 43200, 600000)
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> Path:
    """Write every raw table to ``output_dir`` as Parquet; those not in ``tables`` are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in RAW_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every raw table, keyed by table name."""
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.flight_ids = [SMALLEST, -1, LARGEST, *range(0, 1200, 3)]
        self.customer_ids = [SMALLEST, LARGEST, *range(40)]

    def tables(self) -> dict[str, list[tuple]]:
        flights = [(flight_id, *self.flight()) for flight_id in self.flight_ids]
        flights[3] = (0, "HUB", "AAA", ANCHOR_TIMESTAMPS[1], 3, 5000, "Economy")
        bookings = self.bookings(flights)
        airports = [self.airport(code) for code in AIRPORT_CODES[4:] + ["AAA", "BBB"]]
        valid_fields = ("Port", "City", "Land", "TH", None, "1", "2", "1, 2")
        airports += [(code, *valid_fields) for code in AIRPORT_CODES[5:9]]
        iso_codes = [
            "TH / THA",
            "TH",
            "NA / NAM",
            "01",
            "1d/x",
            "th",
            " ZZ",
            "ÉZ",
            "?",
            "",
            None,
        ]
        return {
            "flights": flights,
            "bookings": bookings,
            "airline_customers": [
                (customer_id, *self.customer()) for customer_id in self.customer_ids
            ],
            "airports": airports + airports[:2],
            "countries": [
                (i, self.pick(TEXTS), "66", code, "1,000")
                for i, code in enumerate(iso_codes)
            ],
            "airport_export": list(enumerate(self.export(airports), start=1)),
            "country_pages": [
                (
                    page_id,
                    self.maybe(self.pick(ANCHOR_TIMESTAMPS)),
                    "https://pages.example",
                    self.page(),
                )
                for page_id in range(40)
            ],
            "booking_csv": self.booking_lines(bookings),
            "customer_csv": self.customer_lines(),
            "flight_updates": self.updates(self.flight_update),
            "customer_updates": self.updates(self.customer_update),
            "flight_capacity": [
                (flight_id, self.pick([None, -1, 0, 1, 2, 4, 30, LARGEST]))
                for flight_id in [1, *self.flight_ids[:300]]
            ],
        }

    def maybe(self, value, null_rate: float = 0.05):
        return None if self.random.random() < null_rate else value

    def instant(self) -> datetime:
        offset = timedelta(minutes=30 * self.random.randrange(40))
        return self.pick(ANCHOR_TIMESTAMPS) + offset + self.jitter()

    def jitter(self) -> timedelta:
        return timedelta(microseconds=self.pick([0] * 6 + [-1, 1]))

    def flight(self) -> tuple:
        flight_class = self.pick(["Economy", "Economy", *FARES])
        route = self.pick([("HUB", "AAA"), ("AAA", "HUB")] + [None] * 3)
        return (
            *(route or (self.pick(AIRPORT_CODES), self.pick(AIRPORT_CODES))),
            self.maybe(self.instant()),
            self.pick([1, 1, 2, 2, 3, 6, 14, 14, 0, 15, LARGEST, None]),
            self.pick(FARES[flight_class]),
            self.pick([flight_class] * 20 + ["economy", " First", "", None]),
        )

    def bookings(self, flights: list[tuple]) -> list[tuple]:
        rows = []
        for booking_id in [SMALLEST, *range(-20, 6000, 4), LARGEST]:
            flight = self.pick([flights[3], *self.random.sample(flights, 4)])
            booked_at = (
                (flight[3] or self.instant()) - self.pick(LEAD_TIMES) + self.jitter()
            )
            flight_id = self.pick([flight[0]] * 20 + [1, None])
            customer_id = self.pick(
                [7, *self.random.sample([*self.customer_ids, 99, None], 2)]
            )
            quantity = self.pick([1, 1, 2, 4, 0, -1, 40, None])
            rows.append(
                (booking_id, self.maybe(booked_at), flight_id, customer_id, quantity)
            )
        rows.append((1, ANCHOR_TIMESTAMPS[1] - LEAD_TIMES[4], 0, 7, 1))
        rows += [rows[-1]] * 500 + self.random.sample(rows, 60)
        self.random.shuffle(rows)
        return rows

    def customer(self) -> tuple:
        suffix = self.random.randrange(60)
        emails = [
            f"p{suffix}@mail.example",
            f" P{suffix}@MAIL.example ",
            "É@x.example",
            "é@x.example",
        ]
        phones = [f"00{suffix}", f"0-0{suffix}", f"{suffix}", "0000", "n/a", "๒"]
        return (
            self.pick(TEXTS),
            self.pick(TEXTS),
            self.pick(emails[:2] * 5 + emails + [" ", "", None]),
            self.pick(phones + ["", None]),
            self.pick(COUNTRY_CODES),
        )

    def airport(self, code: str | None) -> tuple:
        names = [self.pick(TEXTS) for _ in range(3)]
        place_ids = [self.pick(PLACE_IDS) for _ in range(2)]
        return (
            code,
            *names,
            self.pick(COUNTRY_CODES),
            "UTC+7",
            *place_ids,
            self.pick(COORDINATES),
        )

    def line(self, values: tuple, separator: str) -> str:
        """Format ``values`` as a delimited line, occasionally returning a malformed one."""

        def format_field(value) -> str:
            text = (
                "" if value is None else str(value).replace("\r", "").replace("\n", " ")
            )
            needs_quoting = '"' in text or separator in text
            return (
                '"' + text.replace('"', '""') + '"'
                if needs_quoting or self.pick([0, 0, 1])
                else text
            )

        line = separator.join(map(format_field, values))
        malformed_lines = [
            "",
            line + separator,
            line + '"',
            '"' + line,
            line[: len(line) // 2],
        ]
        return self.pick([line] * 15 + malformed_lines)

    def export(self, airports: list[tuple]) -> list[str]:
        rows = airports[3:] + [
            self.airport(code) for code in ["NEW", "NEW", "DDD", "", None] * 4
        ]
        return [
            ";".join(schemas.AIRPORT_HEADERS),
            *[self.line(row, ";") for row in rows],
        ]

    def page(self) -> str | None:
        cell_values = {
            "Country": [
                "Siam",
                " <a href='/x'>Siam</a>\n",
                "A &amp;lt; B",
                "O&#39;Land",
                "NA",
                "",
            ],
            "ISO CODES": [
                "TH / THA",
                "<B>th</B> / x",
                "&nbsp;NA",
                "?",
                "&quot;Q",
                "&nbsp;",
            ],
            "dial prefix": ["66", "1 < 2", "&lt;b&gt;7", "4\n4"],
            "POPULATION": ["1,000", ""],
            "Visits": ["3"],
        }
        headers = self.random.sample(list(cell_values), self.pick([3, 4, 5, 5, 5]))
        rows = [f"<tr>{''.join(f'<th>{header}</th>' for header in headers)}</tr>"]
        for _ in range(self.random.randrange(6)):
            row_headers = headers[: self.pick([0, 2, 5, 5, 5, 5])]
            row = "".join(
                f'<TD class="c">{self.pick(cell_values[header])}</TD >'
                for header in row_headers
            )
            rows.append(f"<TR id=r>{row}</TR>\n")
        table = f'<Table border="1"><thead>{rows[0]}</thead>{"".join(rows[1:])}</table>'
        other_table = "<table><tr><th>COUNTRY</th></tr><tr><td>Other</td></tr></table>"
        return self.pick(
            [table] * 4
            + [table + other_table, other_table + table, "<p>none</p>", "", None]
        )

    def booking_lines(self, bookings: list[tuple]) -> list[tuple]:
        integers = [
            "",
            "-0",
            "007",
            str(LARGEST),
            str(LARGEST + 1),
            "1.5",
            "+1",
            " 1",
            "๒",
            "two",
        ]
        timestamps = [
            *[
                "",
                "2021-03-14 02:30:00",
                "2024-02-29 23:59:59.5",
                "0001-01-01 00:00:00.000001",
            ],
            *[
                "2023-02-29 00:00:00",
                "2021-01-01 24:00:00",
                "2021-01-01 00:00:60",
                "2021-01-01",
            ],
            *[
                "2021-01-01T00:00:00",
                "2021-01-01 00:00:00.",
                "2021-01-01 00:00:00.1234567",
            ],
        ]
        header = ",".join(schemas.BOOKING.names)

        def generate_line(error_rate: float) -> str:
            existing_booking = self.pick(bookings)
            booking = self.pick(
                [
                    existing_booking,
                    (self.random.randrange(7000, 7060), *bookings[0][1:]),
                ]
            )
            fields = ["" if value is None else str(value) for value in booking]
            if self.random.random() < error_rate:
                field_index = self.random.randrange(5)
                fields[field_index] = self.pick(
                    timestamps if field_index == 1 else integers
                )
            line = ",".join(fields)
            return self.pick(
                [line] * 20 + ["", header, line + ",", ",".join(fields[:3]), ",,,,"]
            )

        file_specs = {
            "b.csv": (400, 0.5),
            "a.csv": (20, 0),
            "Z.csv": (4, 0.5),
            "é.csv": (3, 1),
        }
        files = {
            name: [generate_line(error_rate) for _ in range(size)]
            for name, (size, error_rate) in file_specs.items()
        }
        files["b.csv"].insert(0, header)
        files |= {"header.csv": [header], "blank.csv": [",,,,"]}
        files["drifted.csv"] = ["1,2,1.5,x,", "2,3,4,5,"]
        return _to_numbered_lines(files)

    def customer_lines(self) -> list[tuple]:
        header = ",".join(schemas.CUSTOMER.names)

        def generate_lines(count: int) -> list[str]:
            ids = [1, 2, -3, None, LARGEST, LARGEST + 1, "x", "1.0", " 1"]
            return [
                self.line((self.pick(ids), *self.customer()), ",") for _ in range(count)
            ]

        return _to_numbered_lines(
            {
                "good.csv": [header, *generate_lines(200), header],
                "late.csv": ["", header, *generate_lines(3)],
                "none.csv": generate_lines(4),
                "swapped.csv": [
                    header.replace("email,phone", "phone,email"),
                    *generate_lines(4),
                ],
                "empty.csv": [header],
            }
        )

    def flight_update(self) -> tuple:
        flight_id = self.pick(
            [3, *self.random.sample([*self.flight_ids[:80], 1, 2, None], 2)]
        )
        is_deleted = self.pick([False, False, None, True])
        return (is_deleted, flight_id, *([None] * 6 if is_deleted else self.flight()))

    def customer_update(self) -> tuple:
        customer_id = self.pick(
            [7, *self.random.sample([*self.customer_ids[:20], 99, 98, None], 2)]
        )
        return (
            customer_id,
            *self.pick([self.customer(), (None,) * 5, ("Ann", None, "", "0", "NA")]),
        )

    def updates(self, generate_update) -> list[tuple]:
        rows = [
            (i * 5 - 100, self.maybe(self.instant()), *generate_update())
            for i in range(300)
        ]
        rows += self.random.sample(rows, 30)
        self.random.shuffle(rows)
        return rows


def _to_numbered_lines(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]
