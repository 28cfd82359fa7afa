"""A small synthetic shop dataset with frequent data quality issues and duplicate keys.

Keys are skewed: one order, customer and product each account for about a third of referencing rows.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from tallyloom.sources.catalog import SOURCES, VALID_STATUSES

MISSING_VALUES = [None, "", " ", "NA", "null", " NA", "#N/A N/A", "\u3000"]
PADDING = [" ", "\t", "\u00a0", "\u2003 ", "\x1c"]
STATUSES = [*VALID_STATUSES, "canceled", "delivered", "Delivered", "returned"]
NOTES = [
    None,
    None,
    None,
    'say "hi", ok',
    "two\nlines",
    "back\\slash",
    "día ✓ 😀",
    "x" * 3000,
]
CITIES = [
    "São Vau",
    "sao  vau",
    "São-Vau",
    "SAO VAU",
    "Velodrim",
    "velodrm",
    "-velodrim",
]
STATES = ["VK", "vk", "LQ", "NA", "na", *(f"S{letter}" for letter in "ABCDEFGHIJ")]
CATEGORIES = [
    "lumera",
    "LUMERA",
    "dosal",
    "é.x`y",
    "customer_state",
    "unknown",
    "😀",
    "～",
]
PAYMENT_TYPES = ["card", "CARD", "wallet", "bank_slip"]
EDGE_CASE_AMOUNTS = (
    "0 -7 10.0 10.00 1e1 .5 5. 2.345 -0.004 +3 12,50 $5 1e17 1.2.3 2500.00 0.25".split()
)
EDGE_CASE_TIMESTAMPS = [
    "2024-02-30 10:00:00",
    "2024-03-10 02:30:00",
    "10/03/2024 02:30:00",
    "04/13/2024 10:00:00",
    "2024/04/01 23:59:59",
    "05.04.2024",
    "2024-01-05",
    "2024-01-05T10:00:00.123456",
    "2024-1-5",
    "2024-01-05 24:00:00",
    "2024-01-05 10:00:00Z",
    "soon",
]
START = datetime(2024, 1, 1)


class _ShopDataGenerator(random.Random):
    def dirty(self, value):
        draw = self.random()
        if draw < 0.06:
            return self.choice(MISSING_VALUES)
        if draw < 0.14 and value is not None:
            return self.choice(["", *PADDING]) + value + self.choice(PADDING)
        return value

    def pick(self, values):
        return self.dirty(self.choice(values))

    def key(self, prefix, cardinality, hot_share=0.3):
        key_index = 0 if self.random() < hot_share else self.randrange(cardinality)
        return self.dirty(f"{prefix}{key_index}")

    def number(self, limit=3):
        return self.choice([None, *range(limit)])

    def amount(self):
        return self.pick(
            EDGE_CASE_AMOUNTS if self.random() < 0.4 else ["10.00", "19.90", "25.00"]
        )

    def time(self):
        days = self.choice([3, 4, 20, 75, 101])
        minutes = self.choice([0, 5, 10, 21])
        valid_timestamp = str(START + timedelta(days=days, minutes=minutes))
        return self.pick(
            EDGE_CASE_TIMESTAMPS if self.random() < 0.2 else [valid_timestamp]
        )

    def moment(self):
        return START + timedelta(
            days=10 * self.randrange(12), microseconds=self.choice([0, 0, 1])
        )

    def orders(self):
        ids = self.key("o", 130, hot_share=0.15), self.key("c", 45)
        return *ids, self.pick(STATUSES), self.time(), self.time(), self.pick(NOTES)

    def order_items(self):
        return (
            self.key("o", 140),
            self.number(),
            self.key("p", 22),
            self.amount(),
            self.amount(),
        )

    def payments(self):
        order_id = self.key(self.choice("ooooooooO"), 150)
        return (
            order_id,
            self.number(),
            self.pick(PAYMENT_TYPES),
            self.number(2),
            self.amount(),
        )

    def customers(self):
        tokens = self.key("t", 90, hot_share=0), self.key("t", 90, hot_share=0.7)
        location = self.key("0", 12), self.pick(CITIES), self.pick(STATES)
        return self.key("c", 40, hot_share=0.05), *tokens, *location, self.pick(NOTES)

    def products(self):
        dimensions = (self.number(40) for _ in range(4))
        return self.key("p", 20, hot_share=0.15), self.pick(CATEGORIES), *dimensions

    def update(self, update_id):
        changed_at = self.moment()
        delay = timedelta(seconds=self.choice([-1.5, 60, 86_400, 86_400.5, 1_500_000]))
        return update_id, *self.orders(), changed_at, changed_at + delay

    def with_copies(self, rows):
        rows = [*rows, *self.choices(rows, k=len(rows) // 8), *[rows[0]] * 5]
        self.shuffle(rows)
        return rows

    def csv_line(self, values, quoting):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
        return buffer.getvalue().replace("\n", " ")

    def file(self, spec, header, quoting=csv.QUOTE_MINIMAL):
        """Generate CSV lines, matching columns to `header` regardless of case and padding."""
        lines = [self.csv_line(header, quoting)]
        for _ in range(25):
            row = dict(zip(spec.layout.names, getattr(self, spec.name)()))
            line = self.csv_line(
                [row.get(name.strip().lower(), "7") for name in header], quoting
            )
            malformed_lines = [
                "",
                lines[0],
                line + ",x",
                '"' + line,
                line.replace(",", ";"),
                line + 'a"b',
            ]
            lines.append(self.choice(malformed_lines) if self.random() < 0.15 else line)
        return lines

    def files(self, spec):
        columns = spec.layout.names
        base_lines = self.file(spec, columns)
        return {
            "usual": base_lines,
            "again": ["\ufeff" + base_lines[0], *base_lines[1:9]],
            "NA": self.file(spec, ["storefront", *reversed(columns)], csv.QUOTE_ALL),
            "narrow": self.file(spec, [*spec.required, spec.key]),
            "upper": self.file(spec, [f" {name.upper()}" for name in columns]),
            "aliases": self.file(
                spec, ["Order No", "SKU", "Unit Price", "shipping", "price"]
            ),
            "lacking": self.file(spec, columns[1:]),
            "header only": base_lines[:1],
            "empty header": ["", *base_lines[1:4]],
            "broken header": ['"' + base_lines[0], *base_lines[1:4]],
        }

    def export_lines(self):
        yield from [("stray", "refunds", 1, "order_id"), ("stray", "refunds", 2, "o1")]
        yield "headless", "orders", 2, "o1,c1,delivered,2024-01-05,,"
        for spec in SOURCES:
            for name, lines in self.files(spec).items():
                yield from (
                    (name, spec.name, line_no, line)
                    for line_no, line in enumerate(lines, 1)
                )


def generate_messy_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate deterministic rows for all input tables."""
    generator = _ShopDataGenerator(seed)
    row_counts = {
        "orders": 220,
        "order_items": 330,
        "payments": 260,
        "customers": 70,
        "products": 32,
    }
    tables = {
        f"raw_{name}": generator.with_copies(
            [getattr(generator, name)() for _ in range(row_count)]
        )
        for name, row_count in row_counts.items()
    }
    resubmissions = [
        (f"again{n}", f"2024-02-01 10:{minute}:00")
        for n, minute in enumerate([10, 20, 31])
    ]
    tables["raw_orders"] += [
        (order_id, "c0", "shipped", time) for order_id, time in resubmissions
    ]
    tables["raw_order_items"] += [
        (order_id, 1, "p1", "5", "1") for order_id, _ in resubmissions
    ]
    late_payments = [generator.payments() for _ in range(70)] + tables["raw_payments"][
        :10
    ]
    translations = ["lamps", "tents", "lamps ", "alpha"]
    return tables | {
        "category_translations": [
            (generator.pick(CATEGORIES[:5]), generator.pick(translations))
            for _ in range(9)
        ],
        "order_updates": generator.with_copies(
            [generator.update(update_id) for update_id in range(120)]
        ),
        "late_payments": generator.with_copies(
            [(*row, generator.moment()) for row in late_payments + late_payments[:8]]
        ),
        "export_lines": list(generator.export_lines()),
    }
