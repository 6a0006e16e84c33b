"""Test edge cases in the sales and inventory reports using worked examples."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import DataFrame

from storeflow.model import INVENTORY, PRODUCTS, SALES, STORES
from storeflow.operators import inventory, product_reports, store_reports
from storeflow.operators.cleaning import clean_sales, find_mistyped_amounts
from tests.support import sale, to_tuples, to_multiset


@pytest.fixture
def products(frame):
    return frame(
        PRODUCTS.schema,
        [{"product_id": id, "cost": "1.50", "price": 10} for id in range(1, 5)],
    )


@pytest.fixture
def stock_days(frame):
    """Return a builder of deduplicated inventory for product 1 from (day of January, opening, purchased, sold, closing)."""

    def build_inventory(*rows: tuple) -> DataFrame:
        records = [(1, date(2024, 1, day), *quantities) for day, *quantities in rows]
        return inventory.deduplicate_inventory(frame(INVENTORY.schema, records))

    return build_inventory


def test_top_products_break_ties_by_id_and_sort_null_revenue_last(frame, products):
    amounts = {3: 5, 2: 5, 1: None, 4: -1, 99: 100}
    sales_df = frame(
        SALES.schema,
        [
            sale(id, product_id=id, gross_amount=amount)
            for id, amount in amounts.items()
        ],
    )
    assert to_tuples(
        product_reports.top_products(sales_df, products).select("product_id")
    ) == [(2,), (3,), (4,), (1,)]


def test_abc_class_ends_at_exact_cumulative_share_threshold(frame, products):
    amounts = {1: 80, 2: 15, 3: 5, 4: 0}
    sales_df = frame(
        SALES.schema,
        [
            sale(id, product_id=id, gross_amount=amount)
            for id, amount in amounts.items()
        ],
    )
    classes_df = product_reports.abc_classes(sales_df, products).select(
        "position", "cumulative_share", "abc_class"
    )
    assert sorted(to_tuples(classes_df)) == [
        (1, 0.8, "A"),
        (2, 0.95, "B"),
        (3, 1.0, "C"),
    ]


def test_kpi_rollup_counts_distinct_customers_across_stores_with_null_region(frame):
    stores_df = frame(STORES.schema, [{"store_id": 1, "state": "AY"}, {"store_id": 2}])
    sales_df = frame(SALES.schema, [sale(1, store_id=1), sale(2, store_id=2)])
    assert to_multiset(
        store_reports.kpi_rollup(sales_df, stores_df).drop("month", "region")
    ) == to_multiset(
        [
            ("chain", None, None, 2, 1, 20),
            ("region", None, None, 2, 1, 20),
            ("state", "AY", None, 1, 1, 10),
            ("state", None, None, 1, 1, 10),
            ("store", "AY", 1, 1, 1, 10),
            ("store", None, 2, 1, 1, 10),
        ]
    )


def test_growth_is_null_after_missing_month_and_year_to_date_resets(frame):
    amounts = {"2023-01-05": 10, "2023-02-05": 15, "2023-04-05": 30, "2024-01-05": 40}
    sales_df = frame(
        SALES.schema,
        [
            sale(1, sale_date, gross_amount=amount)
            for sale_date, amount in amounts.items()
        ],
    )
    growth_df = (
        store_reports.revenue_growth(sales_df)
        .orderBy("month")
        .select("month_growth", "year_growth", "year_to_date")
    )
    assert to_tuples(growth_df) == [
        (None, None, 10),
        (0.5, None, 25),
        (None, None, 55),
        (None, 3.0, 40),
    ]


def test_payment_method_mix_normalizes_method_names(frame):
    sales_df = frame(
        SALES.schema,
        [sale(1, payment_method=method) for method in (" Card", "CARD ", "  ", None)],
    )
    mix_df = store_reports.payment_method_mix(sales_df, frame(STORES.schema, [(1,)]))
    assert sorted(to_tuples(mix_df)) == [
        (1, "card", 2, 1, 20, 0.5),
        (1, "unknown", 2, 1, 20, 0.5),
    ]


def test_flags_amounts_differing_from_list_value_by_factor_of_five_or_more(
    frame, products
):
    amounts = ["2.00", "2.01", "49.99", "50.00", None]
    clean_df = clean_sales(
        frame(SALES.schema, [sale(1, gross_amount=amount) for amount in amounts]),
        products,
    )
    assert sorted(to_tuples(find_mistyped_amounts(clean_df).select("overcharge"))) == [
        (-8,),
        (40,),
    ]


def test_inventory_deduplicates_identical_rows_and_treats_null_mismatch_as_conflict(
    stock_days,
):
    inventory_df = stock_days(
        (1, None, 0, 0, 5), (1, None, 0, 0, 5), (2, None, 0, 0, 5), (2, 5, 0, 0, 5)
    )
    assert to_tuples(inventory_df) == [(1, date(2024, 1, 1), None, 0, 0, 5)]


def test_book_stock_is_clamped_at_zero_without_carrying_shortfall_forward(stock_days):
    inventory_df = stock_days(
        (1, 5, 0, 8, -3), (2, 99, 4, None, 4), (5, 99, 0, 6, None)
    )
    book_stock_df = (
        inventory.roll_forward(inventory_df)
        .orderBy("date")
        .select("book_stock", "shortfall", "drift")
    )
    assert to_tuples(book_stock_df) == [(0, 3, -3), (4, 0, 0), (0, 2, None)]


def test_stockout_episode_ends_at_ten_units_or_missing_day(stock_days, products):
    inventory_df = stock_days(
        *(
            (day, 0, 0, 0, closing)
            for day, closing in {1: 9, 2: -1, 3: 10, 4: 2, 6: 3}.items()
        )
    )
    episodes_df = inventory.find_stockout_episodes(inventory_df, products).orderBy(
        "start_date"
    )
    assert to_tuples(episodes_df.select("days", "lowest_stock", "ongoing")) == [
        (2, -1, False),
        (1, 2, False),
        (1, 3, True),
    ]


def test_days_of_cover_and_reorders_use_28_day_window_ending_at_last_known_stock(
    stock_days, products
):
    inventory_df = stock_days(
        (1, 0, 0, 500, 0), (2, 0, 0, 1, 0), (29, 0, 0, 2, 12), (30, 0, 0, 500, None)
    )
    cover_df = inventory.days_of_cover(inventory_df, products)
    assert to_tuples(cover_df) == [(1, date(2024, 1, 29), 12, 18, 1.5, 8.0)]
    assert to_tuples(
        inventory.reorder_list(cover_df, days=3).select("order_units")
    ) == [(3,)]
    assert inventory.reorder_list(cover_df, days=1).isEmpty()
