"""Compute the additions and retractions that each incoming version of a sale makes to the daily totals."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from storeflow.functions.money import charged_cents

# POS terminals assign sale ids sequentially, so adjacent ids share a state key: at most 256 sales (14 kB) per key.
_KEY_SHIFT = 8
# Each version is a row of integers. The first three form the sort key; `placed` flags a non-null store and date.
_VERSION_COLUMNS = ["sale", "received", "arrival", "placed", "store_id", "day", "cents"]
_DELTA_SCHEMA = "store_id bigint, day bigint, orders bigint, cents bigint"

# Pickle the state function by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_sale_deltas(arrivals: DataFrame) -> DataFrame:
    """Return a stream of deltas (store_id, transaction_date, orders, cents), negated for superseded versions.

    A sale's current version is the one received last, with ties broken by the highest arrival_id.
    """
    epoch_minutes = F.expr(
        "unix_date(date(received_at)) * 1440L + hour(received_at) * 60 + minute(received_at)"
    )
    exprs = (
        F.col("transaction_id"),
        epoch_minutes * 60_000_000
        + F.expr("bigint(extract(SECOND FROM received_at) * 1000000)"),
        F.col("arrival_id"),
        F.col("store_id").isNotNull() & F.col("transaction_date").isNotNull(),
        F.col("store_id"),
        F.unix_date("transaction_date"),
        charged_cents(),
    )
    valid_df = arrivals.where(F.col("transaction_id").isNotNull())
    versions = valid_df.select(
        [
            F.zeroifnull(expr.cast("bigint")).alias(name)
            for name, expr in zip(_VERSION_COLUMNS, exprs)
        ]
    )
    # Deduplicate within each task before the shuffle, so a repeatedly resent sale doesn't create a hot key.
    keyed_df = versions.mapInPandas(_deduplicate_locally, versions.schema).withColumn(
        "key", F.shiftright("sale", _KEY_SHIFT)
    )
    deltas = keyed_df.groupBy("key").applyInPandasWithState(
        _update_state,
        _DELTA_SCHEMA,
        "versions binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    transaction_date = F.date_from_unix_date(F.col("day").cast("int"))
    return deltas.select(
        "store_id", transaction_date.alias("transaction_date"), "orders", "cents"
    )


def _latest_version_mask(versions: np.ndarray) -> np.ndarray:
    """Return a boolean mask that selects the latest version of each sale."""
    sort_order = np.lexsort(versions[:, 2::-1].T)
    sale_ids = versions[sort_order, 0]
    is_latest = np.ones(len(versions), bool)
    is_latest[sort_order[:-1]] = sale_ids[:-1] != sale_ids[1:]
    return is_latest


def _deduplicate_locally(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (frame[_latest_version_mask(frame.to_numpy())] for frame in frames)


def _update_state(
    key: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    versions = np.frombuffer(state.get[0] if state.exists else b"", "<i8").reshape(
        -1, len(_VERSION_COLUMNS)
    )
    for frame in frames:
        already_counted = np.arange(len(versions) + len(frame)) < len(versions)
        candidates = np.concatenate([versions, frame[_VERSION_COLUMNS].to_numpy("<i8")])
        is_latest = _latest_version_mask(candidates)
        versions = candidates[is_latest]
        *_, has_store_and_date, store_id, day, cents = candidates.T
        order_delta = (
            has_store_and_date * is_latest - has_store_and_date * already_counted
        )
        deltas = {
            "store_id": store_id,
            "day": day,
            "orders": order_delta,
            "cents": order_delta * cents,
        }
        state.update((versions.tobytes(),))
        yield pd.DataFrame(
            {name: values[order_delta != 0] for name, values in deltas.items()}
        )
