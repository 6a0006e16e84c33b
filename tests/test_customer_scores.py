"""Tests for RFM quintiles and spend segments: ties, small inputs, and agreement with pandas."""

from __future__ import annotations

import warnings

import pandas as pd
import pytest

from storeflow.errors import InvalidInputError, RepeatedEdgesWarning
from storeflow.model import CUSTOMERS, SALES
from storeflow.operators import rfm, segments
from storeflow.plans import customers
from tests.support import data_dir, sale, to_tuples, write_tables

MEASURE_SCHEMA = "customer_id bigint, recency int, frequency bigint, cents bigint"

pytestmark = pytest.mark.filterwarnings("ignore::storeflow.errors.RepeatedEdgesWarning")


@pytest.mark.parametrize("bins", [[1], [1, 5], [1, 2, 3, 4, 5], [1, 1, 2, 3, 4, 5, 5]])
def test_quintiles_with_few_distinct_values(frame, bins):
    scores_df = rfm.score(
        frame(MEASURE_SCHEMA, [(id, id, id, id) for id in range(len(bins))])
    )
    assert to_tuples(scores_df.orderBy("customer_id").select("r", "f", "m")) == [
        (6 - bin, bin, bin) for bin in bins
    ]


def test_scores_agree_with_pandas_quantile_bins(either_scale):
    scores_pdf = (
        customers.rfm_scores(either_scale, data_dir("sf0.001"))
        .orderBy("customer_id")
        .toArrow()
        .to_pandas()
    )
    frequency_ranks = scores_pdf["frequency"].argsort(kind="stable").argsort()
    score_inputs = {
        "r": scores_pdf["recency"],
        "f": frequency_ranks,
        "m": scores_pdf["monetary"],
    }
    for name, values in score_inputs.items():
        expected = pd.qcut(values, 5, labels=False) + 1
        assert list(scores_pdf[name]) == list(6 - expected if name == "r" else expected)


@pytest.mark.parametrize(
    "days",
    [
        [7],
        [0, 9],
        [0, 0, 0, 0, 0, 3, 3, 730_000],
        [5, 1, 1, 8, 8, 8, 2, 40, 40, 0, 13, 2],
    ],
)
def test_recency_edges_from_histogram_match_interpolated_quantiles(frame, days):
    edges = rfm.Quintiles.of(
        frame(
            MEASURE_SCHEMA,
            [(id, recency, 1, recency) for id, recency in enumerate(days)],
        )
    ).edges()
    assert edges["recency"] == [100 * edge for edge in edges["monetary"]]
    assert edges["recency"] == pytest.approx(
        list(pd.Series(days).quantile([0, 0.2, 0.4, 0.6, 0.8, 1]))
    )


def test_ties_warn_and_share_a_bin_except_for_frequency(frame):
    with pytest.warns(RepeatedEdgesWarning, match="recency"):
        scores_df = rfm.score(
            frame(MEASURE_SCHEMA, [(id, 3, 1, 500) for id in (50, 10, 40, 20, 30)])
        )
    assert to_tuples(scores_df.orderBy("customer_id").select("rfm_score")) == [
        (511,),
        (521,),
        (531,),
        (541,),
        (551,),
    ]


def test_repeated_edges_warning_can_be_raised_as_error(frame):
    with warnings.catch_warnings():
        warnings.simplefilter("error", RepeatedEdgesWarning)
        rfm.score(frame(MEASURE_SCHEMA, [(id, id, id, id) for id in range(6)]))
        with pytest.raises(RepeatedEdgesWarning):
            rfm.score(
                frame(
                    MEASURE_SCHEMA,
                    [
                        (id, recency, id, id)
                        for id, recency in enumerate([1, 1, 1, 1, 2, 3])
                    ],
                )
            )


def test_recency_is_relative_to_latest_valid_sale_including_anonymous_sales(
    spark, tmp_path
):
    sales = [
        sale(1, "2024-01-01"),
        sale(1, "2024-01-01"),
        sale(None, "2024-01-05", customer_id=2, product_id=99),
        sale(3, "2024-01-11", customer_id=None),
        sale(4, "2024-06-01", quantity=0),
    ]
    input_dir = write_tables(
        tmp_path, pos_transactions=sales, products=[{"product_id": 1, "price": "2.50"}]
    )
    measures_df = customers.rfm_scores(spark, input_dir).select(
        "customer_id", "recency", "frequency", "monetary"
    )
    assert sorted(to_tuples(measures_df)) == [(1, 10, 1, 5.0), (2, 6, 0, 0.0)]


def test_segment_thresholds_are_inclusive_and_null_spend_is_low(frame):
    sales = [
        sale(id, customer_id=id, gross_amount=id if id <= 100 else None)
        for id in range(102)
    ]
    customers_df = frame(CUSTOMERS.schema, [{"customer_id": id} for id in range(103)])
    actual = to_tuples(
        segments.customer_segments(frame(SALES.schema, sales), customers_df).select(
            "customer_id", "segment"
        )
    )
    assert actual == list(
        zip([*range(100, -1, -1), 101], ["High"] * 35 + ["Medium"] * 33 + ["Low"] * 34)
    )


def test_rejects_out_of_order_percentiles(spark, messy_dir):
    with pytest.raises(InvalidInputError):
        customers.customer_segments(spark, messy_dir, medium=70, high=30)


def test_top_customers_break_ties_by_numeric_id_not_label(frame):
    spend_df = frame(
        "customer_id bigint, monetary decimal(38,2)",
        [(10, 5), (9, 5), (100, 7), (11, 5)],
    )
    assert to_tuples(
        rfm.top_customers(spend_df, 3).select("position", "customer_label")
    ) == [(1, "100"), (2, "9"), (3, "10")]
