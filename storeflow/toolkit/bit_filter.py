"""Single-hash Bloom filter to prefilter join rows without a shuffle when the other side is too large to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.toolkit.scratch import Scratch

# The filter has one row per 64-bit word, so it never exceeds 4 MB regardless of the number of keys.
FILTER_BITS = 1 << 24


def flag_possible_matches(
    df: DataFrame, keys_df: DataFrame, on: str, flag_col: str, scratch: Scratch
) -> DataFrame:
    """Add a boolean `flag_col` that is true for every row whose join key `on` is in `keys_df`.

    The join key must have the same type on both sides. The false positive rate is roughly the
    number of keys divided by FILTER_BITS.
    """
    word_index = F.pmod(
        F.shiftright(F.xxhash64(on), 6), F.lit(FILTER_BITS // 64)
    ).alias("_filter_word")
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64(`{on}`) & 63))")
    bitmap_df = scratch.keep(
        keys_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_filter_bits"))
    )
    joined_df = df.select("*", word_index).join(
        F.broadcast(bitmap_df), "_filter_word", "left"
    )
    return joined_df.select(
        *df.columns,
        (F.zeroifnull("_filter_bits").bitwiseAND(bit_mask) != 0).alias(flag_col),
    )
