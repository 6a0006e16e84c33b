"""Clean sales and reprice them at the current list price.

There are two revenue measures, and they are never mixed. Charged revenue sums gross_amount, the
point-of-sale amount, over all rows. Repriced revenue sums price * quantity * (1 - discount) over valid rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.errors import DuplicateProductError
from storeflow.functions.dates import month_start
from storeflow.functions.money import (
    MONEY_TYPE,
    charged_cents,
    sum_charged_amount,
    from_cents,
    line_total_cents,
    coalesce_to_zero,
    to_cents,
    sum_cents_as_money,
)
from storeflow.toolkit.distinct import find_duplicate_keys
from storeflow.toolkit.lookup import join_dimension

MAX_DISCOUNT = Decimal("0.90")
# Well above any real price change, and well below the 10x error from a misplaced decimal point.
MISTYPED_FACTOR = 5


def get_price_list(products: DataFrame, *extra_columns: str) -> DataFrame:
    """Select product_id, price and `extra_columns`, after checking that product_id is unique."""
    if duplicate := find_duplicate_keys(products, ["product_id"]).first():
        raise DuplicateProductError(
            f"The price list has product_id {duplicate.product_id} more than once"
        )
    return products.select("product_id", "price", *extra_columns)


def is_valid_sale() -> Column:
    """Check that a sale has a positive quantity and a discount from 0 to 90%. Null inputs can yield null."""
    return (F.col("quantity") > 0) & F.col("discount_pct").between(
        Decimal("0.00"), MAX_DISCOUNT
    )


def filter_valid_sales(sales: DataFrame) -> DataFrame:
    return sales.filter(is_valid_sale())


def filter_dated_valid_sales(sales: DataFrame) -> DataFrame:
    return filter_valid_sales(sales).filter(F.col("transaction_date").isNotNull())


def clean_sales(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Return valid sales with unit_price, computed_amount and amount. Sales without a price are kept, with nulls."""
    # Casting a high-precision decimal is slow, so cast once per product rather than once per sale.
    prices = prices.select("product_id", F.col("price").cast("double").alias("price"))
    priced_sales = join_dimension(
        filter_valid_sales(sales), prices, "product_id", spread_by=["transaction_id"]
    )
    amount = line_total_cents("price") / 100
    return priced_sales.select(
        *sales.columns,
        F.col("price").alias("unit_price"),
        amount.alias("computed_amount"),
        amount.alias("amount"),
    )


def prepare_dated_sales(cleaned_sales: DataFrame) -> DataFrame:
    """Prepare cleaned sales for analysis: drop rows with a null date, and add `month` and the amount in `cents`."""
    return cleaned_sales.filter(F.col("transaction_date").isNotNull()).withColumns(
        {"month": month_start("transaction_date"), "cents": to_cents("amount")}
    )


def build_priced_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Clean the delivered sales, price them from the product dimension and apply `prepare_dated_sales`."""
    dated_sales = sales.filter(F.col("transaction_date").isNotNull())
    return prepare_dated_sales(clean_sales(dated_sales, get_price_list(products)))


def cleaning_outcomes(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Return monthly row counts and charged revenue for the sales kept and those dropped by each cleaning rule."""
    outcome = (
        F.when(F.col("quantity").isNull(), "null_quantity")
        .when(F.col("quantity") <= 0, "quantity_not_positive")
        .when(F.col("discount_pct").isNull(), "null_discount")
        .when(~is_valid_sale(), "discount_out_of_range")
        .when(F.col("price").isNull(), "kept_unpriced")
        .otherwise("kept")
    )
    return (
        join_dimension(sales, prices, "product_id")
        .groupBy(
            month_start("transaction_date").alias("month"), outcome.alias("outcome")
        )
        .agg(
            F.count("*").alias("row_count"),
            coalesce_to_zero(sum_charged_amount()).alias("gross_amount"),
        )
    )


def revenue_bridge(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Reconcile charged revenue to repriced revenue for each month.

    repriced = charged - dropped - unpriced + price_gap
    """
    is_valid = F.coalesce(is_valid_sale(), F.lit(False))
    amounts = join_dimension(
        sales.filter(F.col("transaction_date").isNotNull()), prices, "product_id"
    ).select(
        month_start("transaction_date").alias("month"),
        is_valid.alias("valid"),
        charged_cents().alias("charged"),
        F.when(is_valid, line_total_cents("price").cast("bigint")).alias("repriced"),
    )
    charged = F.col("charged")
    repriced = F.col("repriced")
    monthly_totals = amounts.groupBy("month").agg(
        sum_cents_as_money(charged).alias("charged"),
        sum_cents_as_money(F.when(~F.col("valid"), charged)).alias("dropped"),
        sum_cents_as_money(F.when(F.col("valid") & repriced.isNull(), charged)).alias(
            "unpriced"
        ),
        sum_cents_as_money(repriced).alias("repriced"),
        F.count_if(repriced != charged).alias("differing_rows"),
    )
    price_gap = (
        (repriced - (charged - F.col("dropped") - F.col("unpriced")))
        .cast(MONEY_TYPE)
        .alias("price_gap")
    )
    return monthly_totals.select(
        "month",
        "charged",
        "dropped",
        "unpriced",
        "repriced",
        price_gap,
        "differing_rows",
    )


def find_mistyped_amounts(
    cleaned_sales: DataFrame, factor: int = MISTYPED_FACTOR
) -> DataFrame:
    """Return cleaned sales charged at least `factor` times their list amount, or at most 1/`factor` of it."""
    charged = charged_cents()
    list_cents = to_cents("amount")
    outliers = cleaned_sales.filter(
        (list_cents > 0)
        & ((charged >= list_cents * factor) | (charged * factor <= list_cents))
    )
    return outliers.select(
        "transaction_id",
        "transaction_date",
        "store_id",
        "product_id",
        "gross_amount",
        from_cents(list_cents).alias("list_amount"),
        from_cents(charged - list_cents).alias("overcharge"),
    )
