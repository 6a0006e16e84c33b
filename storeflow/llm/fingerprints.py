"""SimHash fingerprints (Charikar, 2002), searched with permuted block tables (Manku et al., 2007).

Each of the 64 bits is a weighted majority vote over the term hashes: a term adds its weight if its hash has
the bit set and subtracts it otherwise. Texts that share more term weight have a smaller Hamming distance.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.llm.batches import (
    TokenizedTexts,
    hash_strings,
    map_column,
    ngram_hashes,
    sanitize_text,
)
from storeflow.llm.documents import wrap_in_struct, unwrap_struct
from storeflow.llm.hamming import HammingSearch, build_block_masks
from storeflow.toolkit.lookup import join_dimension
from storeflow.toolkit.scratch import materialize

HAMMING_RADIUS = 3

# Lookup table indexed by [bit position, byte value]: +1 if the bit is set, otherwise -1.
_BIT_SIGNS = (np.arange(256) >> np.arange(8)[:, None] & 1) * 2.0 - 1


def simhash_fingerprint(column: str = "text", term_words: int = 2) -> Column:
    """Return the SimHash fingerprint of the full text as a bigint. The result depends only on the text.

    Terms are lowercased n-grams of `term_words` words, falling back to unigrams for shorter texts. Each
    term is weighted by the bit length of its frequency, so that common phrases don't make all texts in
    a language look similar. Tied bits are 0, so a null or empty text has fingerprint 0.
    """
    return map_column(
        sanitize_text(column),
        lambda: partial(_compute_fingerprints, term_words),
        "bigint",
        once=True,
    )


def as_hex(bits: Column | str) -> Column:
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def hamming_similarity(bits: Column, other_bits: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - F.bit_count(bits.bitwiseXOR(other_bits)) / 64


def find_near_pairs(
    df: DataFrame, radius: int = HAMMING_RADIUS, key_blocks: int = 2
) -> DataFrame:
    """Return all pairs of distinct `fingerprint` values within `radius` bits as `low`, `high` and `distance`.

    Fingerprints are deduplicated and nulls are ignored. Join on the fingerprint to get the documents.
    """
    pairs = HammingSearch(
        _count_by_fingerprint(df), build_table_masks(radius, key_blocks), radius
    ).pairs()
    return pairs.withColumn("distance", F.expr("bit_count(low ^ high)"))


def with_neighbour_counts(
    df: DataFrame, radius: int = HAMMING_RADIUS, key_blocks: int = 2
) -> DataFrame:
    """Add `n_near`, the number of other rows within `radius` bits of `fingerprint` (null for a null fingerprint).

    Duplicates are counted without being expanded into pairs. `df` is read more than once, so materialize it first.
    """
    fingerprints = _count_by_fingerprint(df)
    neighbours = HammingSearch(
        fingerprints, build_table_masks(radius, key_blocks), radius
    ).neighbours()
    n_near = F.col("copies") - 1 + F.zeroifnull("neighbours")
    counts = fingerprints.join(neighbours, "fingerprint", "left").select(
        "fingerprint", n_near.alias("n_near")
    )
    joined = join_dimension(
        wrap_in_struct(df, F.col("fingerprint")),
        materialize(counts.filter("n_near > 0")),
        "fingerprint",
    )
    return unwrap_struct(
        joined, n_near=F.when(F.col("fingerprint").isNotNull(), F.zeroifnull("n_near"))
    )


def build_table_masks(radius: int, key_blocks: int) -> list[int]:
    """Return one key mask per table: every combination of `key_blocks` out of `radius + key_blocks` blocks.

    The differing bits affect at most `radius` blocks, so at least one combination matches exactly. Masking
    replaces permuting the selected blocks to the front. More key blocks give more tables with smaller
    buckets: at radius 3, use two for about 10^8 fingerprints and three for about 10^10.
    """
    if radius < 0 or key_blocks < 1 or radius + key_blocks > 64:
        raise ValueError(
            "The radius can't be negative, and with at least one key block must fit in 64 bits"
        )
    return [
        sum(block_masks)
        for block_masks in combinations(
            build_block_masks(radius + key_blocks), key_blocks
        )
    ]


def majority_vote_bits(
    hashes: np.ndarray,
    text_indices: np.ndarray,
    n_texts: int,
    weights: np.ndarray | None = None,
) -> pa.Array:
    """Return one fingerprint per text, setting each bit whose hashes carry more than half of the text's weight."""
    votes = []
    for byte_values in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T:
        histogram = np.bincount(
            text_indices << 8 | byte_values, weights, n_texts << 8
        ).reshape(-1, 256)
        votes.append(np.einsum("tv,bv->tb", histogram, _BIT_SIGNS))
    return pa.array(
        np.packbits(np.hstack(votes) > 0, axis=1, bitorder="little").view("<i8").ravel()
    )


def _compute_fingerprints(term_words: int, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts)
    hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    too_short = np.bincount(words.owners)[words.owners] < term_words
    terms, text_indices = ngram_hashes(hashes, words.owners, term_words)
    occurrences = {
        "term": np.append(terms, hashes[too_short]),
        "owner": np.append(text_indices, words.owners[too_short]),
    }
    term_counts = (
        pa.table(occurrences)
        .group_by(["owner", "term"], use_threads=False)
        .aggregate([([], "count_all")])
    )
    _, weights = np.frexp(term_counts["count_all"].to_numpy())
    return majority_vote_bits(
        term_counts["term"].to_numpy(),
        term_counts["owner"].to_numpy(),
        len(texts),
        weights,
    )


def _count_by_fingerprint(df: DataFrame) -> DataFrame:
    non_null = df.filter(F.col("fingerprint").isNotNull())
    return materialize(
        non_null.groupBy("fingerprint").agg(F.count("*").alias("copies"))
    )
