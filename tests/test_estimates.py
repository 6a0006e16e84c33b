"""Check that approximate results stay within their stated error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from datetime import date

import pytest
from pyspark.sql import functions as F

from storeflow.operators import estimates as operators
from storeflow.plans import estimates
from storeflow.plans.statements import load_sql
from tests.support import (
    assert_tables_equal,
    data_dir,
    query_duckdb,
    sale,
    to_tuples,
    write_tables,
)

ACTIVE_CUSTOMERS_SQL = """
    WITH kept AS (
        SELECT [region] AS place, transaction_date, customer_id FROM pos_transactions JOIN stores USING (store_id)
        WHERE quantity > 0 AND discount_pct BETWEEN 0 AND 0.9 AND customer_id IS NOT NULL
    ), counted_on AS (SELECT place, customer_id, transaction_date + unnest(range(30))::INT AS date FROM kept)
    SELECT place[1], date, count(DISTINCT customer_id), count(*)
    FROM counted_on SEMI JOIN (SELECT place, transaction_date AS date FROM kept) USING (place, date) GROUP BY ALL
"""
STORE_AMOUNTS_SQL = """
    SELECT store_id, list(gross_amount::DOUBLE ORDER BY gross_amount)
    FROM pos_transactions SEMI JOIN stores USING (store_id) WHERE gross_amount IS NOT NULL GROUP BY store_id
"""


@pytest.fixture(params=["large", "small", "messy", "empty"])
def folder(request, messy_dir, empty_dir):
    """Return an input directory. Sketches are exact on small inputs, so the large dataset exceeds their capacity."""
    input_dirs = {
        "large": data_dir("sf0.1"),
        "small": data_dir("sf0.001"),
        "messy": messy_dir,
        "empty": empty_dir,
    }
    return input_dirs[request.param]


def quantile_bounds(
    sorted_values: Sequence, quantile: float, rank_error: float
) -> tuple:
    """Return the values `rank_error` below and above a quantile between 0 and 1."""
    last_index = len(sorted_values) - 1
    return (
        sorted_values[math.floor((quantile - rank_error) * last_index)],
        sorted_values[math.ceil((quantile + rank_error) * last_index)],
    )


def test_monthly_kpis_are_zero_when_all_ids_are_null(spark, tmp_path):
    input_dir = write_tables(tmp_path, pos_transactions=[sale(None, customer_id=None)])
    assert to_tuples(estimates.approx_kpis_monthly(spark, input_dir)) == [
        (date(2024, 1, 1), 0, 0.0, 0.0, 0)
    ]


def test_active_customers_are_within_five_percent(spark, folder):
    exact = to_tuples(query_duckdb(folder, ACTIVE_CUSTOMERS_SQL))
    expected = {
        (region, day): (pytest.approx(customers, rel=0.05, abs=3), count)
        for region, day, customers, count in exact
    }
    assert {
        row[:2]: row[2:]
        for row in to_tuples(estimates.approx_active_customers(spark, folder))
    } == expected


def test_heavy_hitters_include_frequent_keys_and_exclude_rare_keys(spark, folder):
    sales = query_duckdb(
        folder, "SELECT customer_id, store_id, product_id FROM pos_transactions"
    )
    exact = Counter(
        (name, id)
        for name in sales.column_names
        for id in sales[name].drop_null().to_pylist()
    )
    actual = {
        (name, id): count
        for name, id, count in to_tuples(estimates.approx_heavy_hitters(spark, folder))
    }
    assert {
        key for key, count in exact.items() if count >= 0.01 * sales.num_rows
    } <= set(actual)
    for key, count in actual.items():
        assert exact[key] >= 0.005 * sales.num_rows
        assert count == pytest.approx(exact[key], abs=0.0025 * sales.num_rows)


def test_finds_heavy_hitters_in_high_cardinality_column(spark):
    key = (
        F.when(F.col("id") % 100 == 0, -1)
        .when(F.col("id") % 201 == 1, -2)
        .otherwise(F.col("id"))
    )
    actual_df = operators.find_heavy_hitters(
        spark.range(2_000_000, numPartitions=40).select(key.alias("key")), ["key"]
    )
    assert to_tuples(actual_df) == [("key", -1, pytest.approx(20_000, abs=5_000))]


def test_sale_percentiles_are_within_half_percent_rank_error(spark, folder):
    amounts = dict(to_tuples(query_duckdb(folder, STORE_AMOUNTS_SQL)))
    actual = to_tuples(estimates.approx_sale_percentiles(spark, folder))
    assert {row[:2] for row in actual} == {
        (store, len(values)) for store, values in amounts.items()
    }
    for store, _, *percentiles in actual:
        assert percentiles == sorted(percentiles)
        for value, quantile in zip(percentiles, (0.5, 0.9, 0.99)):
            lower, upper = quantile_bounds(amounts[store], quantile, 0.005)
            assert lower <= value <= upper


def test_segments_use_thresholds_within_one_percent_rank_error(spark, folder):
    actual = estimates.approx_customer_segments(spark, folder).toArrow()
    exact_cols = ["customer_id", "total_spend"]
    assert_tables_equal(
        actual.select(exact_cols),
        query_duckdb(folder, load_sql("customer_segments")).select(exact_cols),
    )
    assert len(set(to_tuples(actual.select(["p33", "p66"])))) <= 1
    spends = sorted(actual["total_spend"].drop_null().to_pylist())
    for _, spend, p33, p66, segment in to_tuples(actual):
        for threshold, quantile in ((p33, 0.33), (p66, 0.66)):
            lower, upper = quantile_bounds(spends, quantile, 0.01)
            assert lower <= threshold <= upper
        assert segment == (
            "Low"
            if spend is None or spend < p33
            else "Medium" if spend < p66 else "High"
        )


def test_rfm_scores_use_quintiles_within_one_percent_rank_error(spark, folder):
    actual = estimates.approx_rfm_scores(spark, folder).toArrow()
    exact_cols = ["customer_id", "recency", "frequency", "monetary"]
    assert_tables_equal(
        actual.select(exact_cols),
        query_duckdb(folder, load_sql("rfm_scores")).select(exact_cols),
    )
    binned = defaultdict(list)
    for id, recency, frequency, monetary, r, f, m, score in to_tuples(actual):
        assert score == 100 * r + 10 * f + m
        binned["recency"].append((recency, 6 - r))
        binned["frequency"].append(((frequency, id), f))
        binned["monetary"].append((monetary, m))
    for pairs in map(sorted, binned.values()):
        values, bins = zip(*pairs)
        assert list(bins) == sorted(bins) and len(set(pairs)) == len(set(values))
        for quintile in range(1, 5):
            lower, upper = quantile_bounds(values, quintile / 5, 0.01)
            assert all(bin <= quintile for value, bin in pairs if value <= lower)
            assert all(bin > quintile for value, bin in pairs if value > upper)
