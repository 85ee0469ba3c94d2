"""Small synthetic input tables that cover edge cases."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tallyhouse.functions.lines import INVOICE_FIELDS
from tests.support import make_invoice_line

# Names that differ only in case, whitespace or Unicode normalization form, plus two whose sort
# order depends on the encoding.
PRODUCT_NAMES = [
    "MUG",
    "mug",
    "MUG ",
    "",
    " ",
    "CAFÉ",
    "CAFÉ",
    "Ａ TIN",
    "\U0001f375 POT",
]
CO_PURCHASED_ITEMSETS = [
    ("CUP", "SAUCER", 'PLATE, 7"'),
    ("HOOK L\\R", "RAIL"),
    ("CUP", "\U0001f375 POT"),
]
COUNTRIES = (
    ["United Kingdom"] * 9 + ["France"] * 5 + ["united kingdom", "France ", "", None]
)
PRICES = [
    Decimal(units) / 10**4 for units in (1, 0, -25_000, *range(4_211, 90_000, 4_999))
]
# The first falls in New York's DST gap and the second in its DST overlap. The others sit on and
# just before the three-month cutoff, which falls on a leap day.
EDGE_CASE_TIMESTAMPS = [
    "2024-03-10 02:30",
    "2023-11-05 01:30",
    "2024-02-29 17:42",
    "2024-02-29 17:41:59.5",
]
LAST_SALE = datetime(2024, 5, 31, 17, 42)


def _generate_invoices(
    rng: random.Random, count: int, end_time: datetime, days: int
) -> list[dict]:
    rows = []
    for _ in range(count):
        invoice_header = {
            "invoice_no": rng.choice(["", "", "", "", "", "", "", "C", "c", " C"])
            + str(rng.randrange(400)),
            "invoice_date": end_time - timedelta(minutes=rng.randrange(days * 24 * 60)),
            "customer_id": rng.choice([0, rng.randrange(-3, 70), rng.randrange(70)]),
            "country": rng.choice(COUNTRIES),
        }
        co_purchased = [
            name
            for name in rng.choice([*CO_PURCHASED_ITEMSETS, ()])
            if rng.random() < 0.85
        ]
        for name in [*co_purchased, *rng.sample(PRODUCT_NAMES, rng.randrange(3))]:
            row = make_invoice_line(
                **invoice_header,
                stock_code=rng.choice([f"S{name.strip()}", f"0{len(name)}"]),
                description=name,
                quantity=rng.choice([1, 1, 2, 2, 3, 6, 12, 24, 48, 0, -1]),
                unit_price=rng.choice(PRICES),
            )
            rows.append(
                row | {field: None for field in INVOICE_FIELDS if rng.random() < 0.02}
            )
    return rows


def _generate_invoice_lines(rng: random.Random) -> list[dict]:
    rows = _generate_invoices(rng, 260, LAST_SALE, days=380)
    rows = [
        row for row in rows if not row["invoice_date"] or row["invoice_date"].month != 8
    ]
    rows += [
        make_invoice_line(invoice_date=timestamp, customer_id=80 + i)
        for i, timestamp in enumerate(EDGE_CASE_TIMESTAMPS)
    ]
    rows += [
        make_invoice_line(invoice_date=LAST_SALE),
        make_invoice_line(invoice_date="2030-01-01", quantity=0),
        make_invoice_line(
            customer_id=90,
            invoice_no=None,
            stock_code=None,
            description=None,
            country=None,
        ),
        make_invoice_line(customer_id=91, invoice_no="twin"),
        make_invoice_line(customer_id=92, invoice_no="twin"),
        make_invoice_line(
            customer_id=2**62,
            quantity=9_000,
            description="LONG " * 700,
            stock_code="long",
        ),
        *[make_invoice_line(**dict.fromkeys(INVOICE_FIELDS))] * 2,
    ]
    rows += rng.choices(rows, k=30) + [make_invoice_line(invoice_no="resent")] * 300
    line_ids = rng.sample(range(-50, 10 * len(rows)), len(rows))
    return [
        row | {"line_id": line_id} for row, line_id in zip(rows, line_ids, strict=True)
    ]


def _generate_invoice_feed(rng: random.Random, history: list[dict]) -> list[dict]:
    start = datetime(2024, 6, 1)
    rows = _generate_invoices(rng, 70, start + timedelta(days=20), days=24)
    rows += [
        make_invoice_line(
            customer_id=95, stock_code="new", description=name, invoice_date=start
        )
        for name in ("NEW", "NEWER", "NEWEST")
    ]
    rows += rng.choices(rows, k=60) + rng.choices(history, k=30)
    rows += [make_invoice_line(**dict.fromkeys(INVOICE_FIELDS))] * 3
    delays = [
        timedelta(minutes=minutes) for minutes in (0, 5, 5, 90, 4320, 4321, -1, 20_000)
    ]
    feed = []
    for row, line_id in zip(
        rows, rng.sample(range(10 * len(rows)), len(rows)), strict=True
    ):
        received_at = max(row["invoice_date"] or start, start) + rng.choice(delays)
        batch_no = (received_at - start).days // 7 * 2 - 1
        feed.append(
            row | {"line_id": line_id, "received_at": received_at, "batch_no": batch_no}
        )
    return feed


def to_csv_record(row: dict) -> str:
    """Serialize an invoice line in the source system's CSV export format."""
    values = ("" if row[field] is None else str(row[field]) for field in INVOICE_FIELDS)
    return ",".join(
        '"' + value.replace('"', '""') + '"' if "," in value else value
        for value in values
    )
