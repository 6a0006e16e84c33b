"""Generate small input tables covering every data quality issue, at much higher rates than in production.

All data is synthetic, including the names and the deliberately corrupted CSV lines.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from storeflow.model import (
    CUSTOMERS,
    INVENTORY,
    PRODUCTS,
    SALES,
    STORES,
    TABLES,
    Field,
    Table,
)

CUSTOMER_IDS = [*range(1, 41), 0, -1, -65, 2**32 + 1, 2**63 - 1, -(2**63)]
PRODUCT_IDS = [*range(1, 13), -7, 2**40]
STORE_IDS = [*range(1, 8), -3, 2**35]
# The first ID appears in each dimension's pending delivery; the second never matches a dimension row.
UNKNOWN_IDS = [900, 901]
WORDS = ["North", "north", " North ", "South", "", 'Zoë, "Z"', "東京", "😀"]
PAYMENT_METHODS = [
    "cash",
    " Cash",
    "CARD ",
    "card",
    "Überweisung",
    "",
    "  ",
    "unknown",
    "\tcash",
    "é" * 50,
    "é" * 51,
]
BAD_CELLS = [
    "n/a",
    "$5",
    " 7",
    "+7",
    "1e3",
    "1.",
    ".5",
    "7.005",
    "-0",
    "9" * 25,
    "999.995",
    "2147483648",
    '"',
    'a"b',
]
BAD_CELLS += [
    "2023-02-29",
    "2024-2-3",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "٣",
    '""',
    "x" * 151,
]


def generate_messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _DataGenerator(seed)
    dimensions = {CUSTOMERS: CUSTOMER_IDS, PRODUCTS: PRODUCT_IDS, STORES: STORE_IDS}
    tables = {
        table.name: [generator.member(table, id) for id in ids]
        for table, ids in dimensions.items()
    }
    for table, ids in dimensions.items():
        updates = [
            generator.member(table, id, overlong=True)
            for id in [*ids[1::2], UNKNOWN_IDS[0], None, None]
        ]
        tables[table.delivery] = generator.with_repeats(
            tables[table.name][::4] + updates, table
        )
    tables[SALES.name] = generator.with_repeats(
        [generator.sale(id) for id in range(-50, 900)], SALES
    )
    tables[SALES.name] += [
        generator.sale(5000) | {"transaction_date": date(1999, 12, 31)}
    ] + [generator.sale(5001)] * 300
    inventory_rows = [
        generator.stock(id, day)
        for id in PRODUCT_IDS + UNKNOWN_IDS
        for day in range(45)
        if generator.chance(0.9)
    ]
    tables[INVENTORY.name] = generator.with_repeats(inventory_rows, INVENTORY)
    sales = [
        generator.sale(
            generator.random.randrange(820, 980), first_day=date(2024, 11, 1), days=92
        )
        for _ in range(240)
    ]
    tables["transaction_feed"] = generator.stamped(generator.with_repeats(sales, SALES))
    customer_versions = [
        generator.member(CUSTOMERS, generator.reference(CUSTOMER_IDS), overlong=True)
        for _ in range(120)
    ]
    tables["customer_feed"] = generator.stamped(
        generator.with_repeats(customer_versions, CUSTOMERS)
    )
    tables["csv_lines"] = [
        line
        for table in TABLES
        for line in generator.csv_lines(table, tables[table.delivery])
    ]
    return tables


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def money(self, low: int, high: int) -> Decimal:
        return Decimal(self.random.randint(low * 100, high * 100)).scaleb(-2)

    def reference(self, ids: list[int]) -> int | None:
        """Sample a foreign key, skewed so that the first ID gets about a third of the rows."""
        return (
            ids[0]
            if self.chance(1 / 3)
            else self.random.choice([*ids, *ids, *UNKNOWN_IDS, None])
        )

    def with_nulls(self, row: dict, null_rate: float) -> dict:
        return {
            name: None if self.chance(null_rate) else value
            for name, value in row.items()
        }

    def member(self, table: Table, id: int | None, overlong: bool = False) -> dict:
        def generate_value(field: Field) -> object:
            if field.type == "string" and overlong and self.chance(0.05):
                return "😀" * (field.limit + self.random.randrange(2))
            if field.type == "string":
                return self.random.choice(WORDS)[: field.limit]
            if field.type == "date":
                return date(2022, 1, 1) + timedelta(self.random.randrange(500))
            return (
                self.random.randint(-5, 130)
                if field.type == "int"
                else max(self.money(-3, 40), Decimal(0))
            )

        return self.with_nulls(
            {field.name: generate_value(field) for field in table.fields}, 0.12
        ) | {table.key[0]: id}

    def sale(
        self, id: int, first_day: date = date(2022, 7, 1), days: int = 915
    ) -> dict:
        values = [
            id,
            first_day + timedelta(self.random.randrange(days)),
            *map(self.reference, (CUSTOMER_IDS, STORE_IDS, PRODUCT_IDS)),
            self.random.choice([1, 1, 1, 1, 2, 2, 3, 5, 0, -1, 5000]),
            Decimal(
                self.random.choice(
                    ["0", "0", "0.05", "0.15", "0.25", "0.50", "0.90", "0.91", "-0.01"]
                )
            ),
            self.random.choice(PAYMENT_METHODS),
            self.random.choice([Decimal(10), self.money(-20, 90), self.money(0, 900)]),
        ]
        return self.with_nulls(dict(zip(SALES.columns, values)), 0.04)

    def stock(self, product_id: int, day_offset: int) -> dict:
        opening, purchased, sold = (self.random.randint(-2, 14) for _ in range(3))
        closing = (
            opening + purchased - sold
            if self.chance(0.9)
            else self.random.choice([10, 2**31 - 1, -(2**31)])
        )
        values = [
            product_id,
            date(2024, 11, 17) + timedelta(day_offset),
            opening,
            purchased,
            sold,
            closing,
        ]
        return self.with_nulls(dict(zip(INVENTORY.columns, values)), 0.03)

    def with_repeats(self, rows: list[dict], table: Table) -> list[dict]:
        """Add exact duplicates and duplicates with one attribute set to null, then randomize the row order."""
        duplicates = self.random.choices(rows, k=len(rows) // 8 + 1)
        rows_to_modify = self.random.choices(rows, k=len(rows) // 16 + 1)
        all_rows = (
            rows
            + duplicates
            + [
                row | {self.random.choice(table.attributes): None}
                for row in rows_to_modify
            ]
        )
        return self.random.sample(all_rows, len(all_rows))

    def stamped(self, rows: list[dict]) -> list[dict]:
        """Add arrival IDs and `received_at` timestamps, which often tie and are independent of ID order."""
        timestamps = [
            datetime(2024, 12, 31, 23, 30) + timedelta(days=3 * step)
            for step in range(12)
        ]
        return [
            {"arrival_id": id, "received_at": self.random.choice(timestamps), **row}
            for id, row in enumerate(rows)
        ]

    def csv_lines(self, table: Table, rows: list[dict]) -> list[dict]:
        """Distribute rows round-robin across files with each header variant; the last file is missing its header."""
        columns = table.columns
        headers = [
            columns,
            columns,
            columns,
            columns[::-1],
            [*columns, "note"],
            columns[1:],
            [*columns, columns[0]],
            columns,
        ]
        archive_rows = []
        for file_index, header in enumerate(headers):
            data_lines = [
                self.csv_line([row.get(name) for name in header])
                for row in rows[file_index :: len(headers)]
            ]
            lines = [",".join(header), *data_lines, "", ",".join(header)]
            if file_index == 1:
                lines = [line + "\r" for line in ["\ufeff" + lines[0], *lines[1:]]]
            file_metadata = {
                "file_name": f"{table.feed} {file_index}+%.csv",
                "feed": table.feed,
            }
            line_records = [
                file_metadata | {"line_no": line_no, "line": line}
                for line_no, line in enumerate(lines, 1)
            ]
            archive_rows += (
                line_records[2:] if file_index == len(headers) - 1 else line_records
            )
        return archive_rows

    def csv_line(self, values: list) -> str:
        texts = ["" if value is None else str(value) for value in values]
        cells = [
            '"' + text.replace('"', '""') + '"' if {",", '"'} & set(text) else text
            for text in texts
        ]
        if self.chance(0.2):
            cells[self.random.randrange(len(cells))] = self.random.choice(BAD_CELLS)
        return ",".join(
            self.random.choice([cells[:-1], [*cells, ""]])
            if self.chance(0.04)
            else cells
        )
