"""Tests for filtering invalid sales and computing amounts from list prices."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np
import pytest
from storeflow.functions.money import from_cents, to_cents
from storeflow.model import SALES
from storeflow.operators.cleaning import clean_sales
from tests.support import assert_tables_equal, data_dir, sale, to_tuples

PRICE_SCHEMA = "product_id bigint, price decimal(10,2)"


def test_keeps_only_positive_quantities_with_discount_up_to_90_percent(frame):
    cases = [
        (1, "0"),
        (1, "0.90"),
        (0, "0"),
        (-1, "0"),
        (None, "0"),
        (1, "0.91"),
        (1, "-0.01"),
        (1, None),
    ]
    sales = [
        sale(id, quantity=quantity, discount_pct=discount)
        for id, (quantity, discount) in enumerate(cases)
    ]
    cleaned_df = clean_sales(
        frame(SALES.schema, sales), frame(PRICE_SCHEMA, [(1, "2.00")])
    )
    assert sorted(to_tuples(cleaned_df.select("transaction_id", "amount"))) == [
        (0, 2.0),
        (1, 0.2),
    ]


def test_missing_price_yields_null_amounts(frame):
    sales_df = frame(SALES.schema, [sale(1, product_id=id) for id in (1, 2, None)])
    cleaned_df = clean_sales(sales_df, frame(PRICE_SCHEMA, [(1, None)]))
    assert (
        to_tuples(cleaned_df.select("unit_price", "computed_amount", "amount"))
        == [(None, None, None)] * 3
    )


def test_amounts_round_half_to_even(frame):
    sales_df = frame(
        SALES.schema, [sale(id, product_id=id, discount_pct="0.50") for id in (1, 2)]
    )
    cleaned_df = clean_sales(sales_df, frame(PRICE_SCHEMA, [(1, "0.25"), (2, "0.75")]))
    assert sorted(to_tuples(cleaned_df.select("amount"))) == [(0.12,), (0.38,)]


def test_cents_conversion_is_exact_over_full_decimal_range(frame):
    rng = random.Random(1)
    cents = [
        10**12 - 1,
        1 - 10**12,
        1,
        -1,
        0,
        *(rng.randrange(-(10**12) + 1, 10**12) for _ in range(5000)),
    ]
    amounts_df = frame(
        "amount decimal(12,2)", [(Decimal(value).scaleb(-2),) for value in cents]
    )
    assert to_tuples(amounts_df.select(to_cents("amount"))) == [
        (value,) for value in cents
    ]
    assert_tables_equal(
        amounts_df.select(from_cents(to_cents("amount")).alias("amount")), amounts_df
    )
