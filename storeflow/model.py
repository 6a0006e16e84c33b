"""Star schema definitions for the warehouse: columns, types, primary keys, length limits and foreign keys.

This is the single source of truth for reader schemas, load validation and data quality rules.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition. `limit` is the max length in Unicode code points; `parent` is the referenced dimension."""

    name: str
    type: str
    limit: int | None = None
    required: bool = False
    parent: Table | None = None


@dataclass(frozen=True)
class Table:
    """A warehouse table definition, including the names of its input sources.

    `delivery` names the typed delivery and `feed` the raw CSV files. Only fact tables have a `date`.
    """

    name: str
    delivery: str
    feed: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    date: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """The non-key columns."""
        return [name for name in self.columns if name not in self.key]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def arrival_schema(self) -> str:
        """The change feed schema: full rows plus an arrival id and a received timestamp."""
        return f"arrival_id bigint, received_at timestamp_ntz, {self.schema}"

    @property
    def required(self) -> list[Field]:
        return [
            field for field in self.fields if field.required or field.name in self.key
        ]

    @property
    def limited(self) -> list[Field]:
        return [field for field in self.fields if field.limit is not None]

    @property
    def references(self) -> list[Field]:
        return [field for field in self.fields if field.parent is not None]


CUSTOMERS = Table(
    name="customers",
    delivery="customers_staging",
    feed="customers",
    key=("customer_id",),
    fields=(
        Field("customer_id", "bigint"),
        Field("customer_name", "string", limit=100),
        Field("gender", "string", limit=1),
        Field("age", "int"),
        Field("city", "string", limit=100),
        Field("state", "string", limit=100),
        Field("region", "string", limit=50),
        Field("signup_date", "date"),
        Field("segment", "string", limit=20),
    ),
)

PRODUCTS = Table(
    name="products",
    delivery="products_staging",
    feed="products",
    key=("product_id",),
    fields=(
        Field("product_id", "bigint"),
        Field("category", "string", limit=100),
        Field("subcategory", "string", limit=100),
        Field("product_name", "string", limit=150),
        Field("cost", "decimal(10,2)"),
        Field("price", "decimal(10,2)"),
    ),
)

STORES = Table(
    name="stores",
    delivery="stores_staging",
    feed="stores",
    key=("store_id",),
    fields=(
        Field("store_id", "bigint"),
        Field("store_name", "string", limit=100),
        Field("city", "string", limit=100),
        Field("state", "string", limit=100),
        Field("region", "string", limit=50),
    ),
)

SALES = Table(
    name="pos_transactions",
    delivery="pos_transactions",
    feed="transactions",
    key=("transaction_id",),
    date="transaction_date",
    fields=(
        Field("transaction_id", "bigint"),
        Field("transaction_date", "date", required=True),
        Field("customer_id", "bigint", required=True, parent=CUSTOMERS),
        Field("store_id", "bigint", required=True, parent=STORES),
        Field("product_id", "bigint", required=True, parent=PRODUCTS),
        Field("quantity", "int"),
        Field("discount_pct", "decimal(5,2)"),
        Field("payment_method", "string", limit=50),
        Field("gross_amount", "decimal(12,2)"),
    ),
)

INVENTORY = Table(
    name="inventory",
    delivery="inventory",
    feed="inventory",
    key=("product_id", "date"),
    date="date",
    fields=(
        Field("product_id", "bigint", parent=PRODUCTS),
        Field("date", "date"),
        Field("opening_stock", "int"),
        Field("purchased", "int"),
        Field("sold", "int"),
        Field("closing_stock", "int"),
    ),
)

DIMENSIONS = (CUSTOMERS, PRODUCTS, STORES)
FACTS = (SALES, INVENTORY)
TABLES = DIMENSIONS + FACTS
