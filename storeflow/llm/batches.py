"""Apply vectorized NumPy and Arrow functions to a column in batches of a few megabytes."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds task memory: intermediate arrays are about 30 times the size of the input text.
SLICE_BYTES = 2 << 20

# Pickle this package by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

BatchFunction = Callable[[pa.Array], pa.Array]


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def map_column(
    values: Column,
    make_batch_fn: Callable[[], BatchFunction],
    result_type: str,
    once: bool = False,
) -> Column:
    """Apply an Arrow UDF to non-null strings or arrays. Each task calls `make_batch_fn` to get its function.

    Spark re-evaluates a column for each filter on it. `once` marks the UDF as nondeterministic,
    which prevents filter pushdown and the repeated evaluation.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            yield from map(batch_fn, iter_slices(batch))

    udf = F.arrow_udf(run, result_type)
    return (udf.asNondeterministic() if once else udf)(values)


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of whole values that start in the same block of `size` bytes (`size` elements for arrays)."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    lengths = length_fn(values).to_numpy().astype(np.int64)
    _, starts = np.unique((np.cumsum(lengths) - lengths) // size, return_index=True)
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


class TokenizedTexts(NamedTuple):
    """A batch's words in order, each with its index in `vocabulary` (`codes`) and its text's index (`owners`)."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @staticmethod
    def of(texts: pa.Array) -> TokenizedTexts:
        """Tokenize the texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        non_empty = pc.not_equal(word_lists.values, "")
        encoded = word_lists.values.filter(non_empty).dictionary_encode()
        text_indices = pc.list_parent_indices(word_lists).filter(non_empty)
        return TokenizedTexts(
            encoded.dictionary,
            as_numpy(encoded.indices).astype(np.int64),
            as_numpy(text_indices),
            len(texts),
        )

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum the word weights for each text. `weights` is aligned with the vocabulary."""
        return np.bincount(self.owners, weights[self.codes], self.n_texts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each string's UTF-8 bytes."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def as_bytes(strings: pa.Array) -> np.ndarray:
    return as_numpy(strings.cast(pa.large_binary()))


def as_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def ngram_hashes(
    items: np.ndarray, text_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and text index of each n-gram that lies within a single text."""
    count = max(len(items) - n + 1, 0)
    hashes = np.full(count, n, np.uint64)
    # The multipliers and shifts come from the SplitMix64 generator.
    for offset in range(n):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += items[offset : offset + count]
    same_text = text_indices[:count] == text_indices[n - 1 :]
    hashes = hashes[same_text]
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31)), text_indices[:count][same_text]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
