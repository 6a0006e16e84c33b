"""Exact Hamming distance search over 64-bit fingerprints.

The search uses several hash tables, each of which buckets the fingerprints by one bit mask. The masks
guarantee that any two fingerprints within the radius collide in at least one table. Small buckets use an
equi-join with a distance filter. Skewed buckets are split into tiles of bounded size that run as separate
groups. Each tile reduces its matches locally, so a dense cluster doesn't have to emit all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.llm.batches import concat_ranges
from storeflow.toolkit.lookup import join_dimension
from storeflow.toolkit.scratch import materialize

# Bucket sizes are estimated from a 1-in-N sample. The estimates affect performance, not the result.
_SAMPLE_ONE_IN = 8
_COMPARISONS_PER_BATCH = 1 << 20
# Sort-based search is worthwhile if it leaves at most 1 in N of a tile's pairs to compare.
_SORTED_ONE_IN = 32
_PAIR_SCHEMA = "low bigint, high bigint"

_Matches = Iterator[tuple[np.ndarray, np.ndarray]]


def build_block_masks(n_blocks: int) -> list[int]:
    """Return masks that split 64 bits into `n_blocks` contiguous blocks of nearly equal size."""
    return [
        (1 << high) - (1 << low)
        for low, high in pairwise(
            64 * block // n_blocks for block in range(n_blocks + 1)
        )
    ]


class HammingSearch:
    """Radius search over `fingerprints`, which has one row per distinct `fingerprint` and is read several times.

    Buckets with an estimated size of at least `crowded` are split into partitions of about `tile_rows` rows.
    """

    def __init__(
        self,
        fingerprints: DataFrame,
        masks: Sequence[int],
        radius: int,
        crowded: int = 48,
        tile_rows: int = 8192,
    ):
        self._radius = radius
        self._masks = np.array(masks, np.uint64).view(np.int64)
        sample = fingerprints.filter(
            F.pmod(F.hash("fingerprint"), F.lit(_SAMPLE_ONE_IN)) == 0
        )
        bucket_sizes = (
            self._entries(sample)
            .groupBy("table", "bucket")
            .agg((F.count("*") * _SAMPLE_ONE_IN).alias("size"))
        )
        n_parts = F.ceil(F.col("size") / tile_rows).cast("int").alias("parts")
        skewed_buckets = materialize(
            bucket_sizes.filter(F.col("size") >= crowded).select(
                "table", "bucket", n_parts
            )
        )
        entries = join_dimension(
            self._entries(fingerprints),
            skewed_buckets,
            ["table", "bucket"],
            spread_by=["fingerprint"],
        )
        self._ordinary = entries.filter(F.col("parts").isNull()).drop("parts")
        self._crowded = entries.filter(F.col("parts").isNotNull())

    def pairs(self) -> DataFrame:
        """Return each pair within the radius exactly once, with `low` < `high` as signed integers."""
        return (
            self._joined()
            .select("low", "high")
            .unionByName(self._from_tiles(_collect_pairs, _PAIR_SCHEMA))
        )

    def links(self) -> DataFrame:
        """Return edges with the same connected components as `pairs`, using far fewer edges in dense clusters."""
        return (
            self._joined()
            .select("low", "high")
            .unionByName(self._from_tiles(_build_spanning_forest, _PAIR_SCHEMA))
        )

    def neighbours(self) -> DataFrame:
        """Return each `fingerprint` that has others within the radius, with the sum of their `copies` as `neighbours`."""
        both_directions = F.array(
            F.struct(
                F.col("low").alias("fingerprint"),
                F.col("high_copies").alias("neighbours"),
            ),
            F.struct(
                F.col("high").alias("fingerprint"),
                F.col("low_copies").alias("neighbours"),
            ),
        )
        tile_counts = self._from_tiles(
            _count_neighbours, "fingerprint bigint, neighbours bigint", "copies"
        )
        counts = (
            self._joined().select(F.inline(both_directions)).unionByName(tile_counts)
        )
        return counts.groupBy("fingerprint").agg(
            F.sum("neighbours").alias("neighbours")
        )

    def _entries(self, fingerprints: DataFrame) -> DataFrame:
        mask_literals = ", ".join(f"{mask}L" for mask in self._masks)
        exploded = fingerprints.selectExpr(
            "*", f"posexplode(array({mask_literals})) AS (table, mask)"
        )
        return exploded.withColumn("bucket", F.expr("fingerprint & mask")).drop("mask")

    def _first_meeting(self) -> str:
        """Return a SQL predicate that deduplicates pairs by keeping only the first table in which they collide."""
        cases = " ".join(
            f"WHEN (low ^ high) & {mask}L = 0 THEN {table}"
            for table, mask in enumerate(self._masks)
        )
        return f"table = CASE {cases} END"

    def _joined(self) -> DataFrame:
        low, high = (
            self._ordinary.withColumnsRenamed(
                {"fingerprint": side, "copies": f"{side}_copies"}
            )
            for side in ("low", "high")
        )
        within_radius = f"low < high AND bit_count(low ^ high) <= {self._radius}"
        return low.join(high, ["table", "bucket"]).filter(
            f"{within_radius} AND {self._first_meeting()}"
        )

    def _from_tiles(
        self, reducer: Callable[[pa.Table, _Matches], dict], schema: str, *columns: str
    ) -> DataFrame:
        """Compare all partition pairs of a skewed bucket, including self-pairs, and apply `reducer` to each tile's matches."""
        radius, masks = self._radius, self._masks

        def search_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
            table, _, *parts = (value.as_py() for value in key)
            tile = tile.sort_by("fingerprint")
            left_rows, right_rows = (
                np.flatnonzero(tile["part"].to_numpy() == part) for part in parts
            )
            return pa.table(
                reducer(
                    tile,
                    _find_new_matches(
                        tile["fingerprint"].to_numpy(),
                        left_rows,
                        right_rows,
                        radius,
                        masks[:table],
                    ),
                )
            )

        replicated = self._crowded.select(
            *("table", "bucket", "fingerprint", *columns),
            F.pmod(F.xxhash64("fingerprint"), "parts").alias("part"),
            F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"),
        ).withColumns(
            {"first": F.least("part", "other"), "second": F.greatest("part", "other")}
        )
        return replicated.groupBy("table", "bucket", "first", "second").applyInArrow(
            search_tile, schema
        )


def _find_new_matches(
    fingerprints: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    radius: int,
    earlier_masks: np.ndarray,
) -> _Matches:
    """Yield the matches between `left_rows` and `right_rows` that don't collide under any of `earlier_masks`.

    Index pairs are yielded in batches. Each pair appears once, with the lower index first.
    """
    bits = fingerprints.view(np.uint64)
    same_part = np.array_equal(left_rows, right_rows)
    for left, right in _find_within_radius(bits[left_rows], bits[right_rows], radius):
        left, right = left_rows[left], right_rows[right]
        diff_bits = fingerprints[left] ^ fingerprints[right]
        new_indices = np.flatnonzero((left < right) | (not same_part))
        for mask in earlier_masks:
            new_indices = new_indices[diff_bits[new_indices] & mask != 0]
        yield np.minimum(left, right)[new_indices], np.maximum(left, right)[new_indices]


def _find_within_radius(
    bits: np.ndarray, other_bits: np.ndarray, radius: int
) -> _Matches:
    """Return the indices into both arrays of each pair within the radius, in one or more batches.

    If the varying bits are split into `radius + 1` blocks, a matching pair is equal in at least one. This prunes
    most other pairs in a bucket that is large only because the corpus is. Dense clusters fall back to brute force.
    """
    n_pairs = len(bits) * len(other_bits)
    if n_pairs > _COMPARISONS_PER_BATCH:
        varying_bits = int(np.bitwise_or.reduce(np.append(bits, other_bits) ^ bits[0]))
        bit_masks = [
            1 << position for position in range(64) if varying_bits >> position & 1
        ]
        block_masks = np.array(
            [sum(bit_masks[block :: radius + 1]) for block in range(radius + 1)],
            np.uint64,
        )
        key_ranges = [
            _find_equal_key_ranges(bits & mask, other_bits & mask)
            for mask in block_masks
        ]
        if sum(lengths.sum() for *_, lengths in key_ranges) * _SORTED_ONE_IN <= n_pairs:
            return _compare_block_candidates(
                bits, other_bits, radius, block_masks, key_ranges
            )
    return _compare_brute_force(bits, other_bits, radius)


def _find_equal_key_ranges(
    keys: np.ndarray, other_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the argsort of `other_keys`, and the start and length of each key's matching range in that order."""
    order = np.argsort(other_keys)
    starts, ends = (
        np.searchsorted(other_keys[order], keys, side) for side in ("left", "right")
    )
    return order, starts, ends - starts


def _compare_block_candidates(
    bits: np.ndarray,
    other_bits: np.ndarray,
    radius: int,
    block_masks: np.ndarray,
    key_ranges: list,
) -> _Matches:
    """Verify each block's candidates from `_find_equal_key_ranges`, yielding a pair only for its first equal block."""
    for block, (order, starts, lengths) in enumerate(key_ranges):
        left = np.repeat(np.arange(len(bits)), lengths)
        right = order[concat_ranges(starts, lengths)]
        diff_bits = bits[left] ^ other_bits[right]
        match_indices = np.flatnonzero(np.bitwise_count(diff_bits) <= radius)
        new_indices = match_indices[
            (diff_bits[match_indices, None] & block_masks[:block]).all(axis=1)
        ]
        yield left[new_indices], right[new_indices]


def _compare_brute_force(
    bits: np.ndarray, other_bits: np.ndarray, radius: int
) -> _Matches:
    batch_size = _COMPARISONS_PER_BATCH // (len(other_bits) + 1) + 1
    for start in range(0, max(len(bits), 1), batch_size):
        left, right = np.nonzero(
            np.bitwise_count(bits[start : start + batch_size, None] ^ other_bits)
            <= radius
        )
        yield start + left, right


def _collect_pairs(tile: pa.Table, matches: _Matches) -> dict:
    low, high = map(np.concatenate, zip(*matches))
    return {
        "low": tile["fingerprint"].take(low),
        "high": tile["fingerprint"].take(high),
    }


def _build_spanning_forest(tile: pa.Table, matches: _Matches) -> dict:
    """Link each fingerprint to the smallest one in its connected component within the tile, using union-find."""
    roots = np.arange(len(tile))
    for low, high in matches:
        while (unmerged := roots[low] != roots[high]).any():
            low = roots[low[unmerged]]
            high = roots[high[unmerged]]
            np.minimum.at(roots, np.maximum(low, high), np.minimum(low, high))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
    non_roots = np.flatnonzero(roots != np.arange(len(tile)))
    return {
        "low": tile["fingerprint"].take(roots[non_roots]),
        "high": tile["fingerprint"].take(non_roots),
    }


def _count_neighbours(tile: pa.Table, matches: _Matches) -> dict:
    copies = tile["copies"].to_numpy()
    counts = np.zeros(len(tile), np.int64)
    for low, high in matches:
        np.add.at(counts, low, copies[high])
        np.add.at(counts, high, copies[low])
    return {
        "fingerprint": tile["fingerprint"].filter(counts > 0),
        "neighbours": counts[counts > 0],
    }
