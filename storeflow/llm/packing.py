"""Packing documents into training sequences of several lengths (Yao et al., 2025).

Spark hash-partitions the documents into pools of a few megabytes, which mixes the sources, distributes
duplicates and is the only shuffle. Within each pool:

1. Each document is split into as many full windows of the longest tier as possible. The remainder is
   assigned to the shortest tier that fits it.
2. Tiers are packed from longest to shortest. Free space is filled best-fit with remainders from the shorter
   tiers, splitting one only if none fits. Every window except a pool's last is therefore exactly full.
3. Each tier's windows are grouped into steps by attention cost to balance the load across devices.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.llm.batches import as_numpy, iter_slices, sanitize_text
from storeflow.llm.bpe import Codec, Ranks

LENGTH_TIERS = (128, 256, 512, 1024)
POOL_BYTES = 8 << 20

_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, tier bigint, step_id bigint, device bigint"
)
# Sequence and step ids hold a per-pool counter in the low bits and the pool number in the high bits.
_NUMBER_BITS = 32


class _Piece(NamedTuple):
    length: int
    document: int
    start: int


class _Window(NamedTuple):
    tier: int
    pieces: list[_Piece]


def pack_into_sequences(
    docs: DataFrame,
    ranks: Ranks,
    eos_id: int,
    tiers: Sequence[int] = LENGTH_TIERS,
    n_devices: int = 8,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Return one row per packed document piece. Every token, including the trailing `eos_id`, is in exactly one piece.

    * `doc_id`, `doc_tokens`: the source document and its token count;
    * `start`, `length`, `ids`: the piece's range and its token ids as little-endian unsigned 32-bit integers;
    * `sequence_id`, `offset`, `tier`: the sequence, the piece's offset in it and the sequence's context length;
    * `step_id`, `device`: a step's sequences share a tier, and each device's token budget is the longest tier.

    A null or empty text is encoded as just `eos_id`. Every row is packed, including duplicates and rows with
    null ids. Ties are broken by id and text, so the result doesn't depend on how the input is partitioned.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or n_devices < 1:
        raise ValueError(
            "Packing needs a device and at least one tier, of positive length"
        )
    sanitized = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    # Add a fixed per-row overhead so that a pool of empty texts is bounded too.
    total_bytes = (
        docs.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 64)).first()[0] or 1
    )
    pool = F.pmod(
        F.xxhash64("doc_id", "text"), F.lit(math.ceil(total_bytes / pool_bytes))
    )
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        codec = Codec(broadcast_ranks.value)
        base_id = key[0].as_py() << _NUMBER_BITS
        # Only identical rows can make a pool oversized; such pools are packed in size-limited chunks.
        for chunk in _group_batches_by_size(batches, 4 * pool_bytes):
            pieces = _pack_documents(chunk, codec, eos_id, tiers, n_devices, base_id)
            base_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    return (
        sanitized.withColumn("pool", pool)
        .groupBy("pool")
        .applyInArrow(pack_pool, _SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_into_sequences` output into one training row per sequence, with unpadded `ids` and piece `lengths`.

    The lengths mark the document boundaries for masking cross-document attention.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id", "tier", "step_id", "device").agg(
        sorted_pieces
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return sequences.withColumns(
        {"ids": token_ids, "lengths": F.col("pieces.length")}
    ).drop("pieces")


def _group_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        if sum(buffered.nbytes for buffered in buffer) > max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer = []
        buffer.append(batch)
    yield pa.Table.from_batches(buffer)


def _pack_documents(
    docs: pa.Table,
    codec: Codec,
    eos_id: int,
    tiers: list[int],
    n_devices: int,
    base_id: int,
) -> pa.RecordBatch:
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    texts = docs["text"].combine_chunks()
    encoded = pa.concat_arrays(
        [codec.encode_batch(batch) for batch in iter_slices(texts, POOL_BYTES)]
    )
    doc_lengths = as_numpy(pc.list_value_length(encoded)).astype(np.int64) + 1
    token_ids = np.insert(
        as_numpy(encoded.values).astype("<u4"), as_numpy(encoded.offsets)[1:], eos_id
    )

    windows = _fill_windows(doc_lengths.tolist(), tiers)
    lengths, doc_indices, starts = np.array(
        [piece for window in windows for piece in window.pieces]
    ).T
    sequence_indices = np.repeat(
        np.arange(len(windows)), [len(window.pieces) for window in windows]
    )
    window_tiers = np.array([window.tier for window in windows])
    steps, devices = _balance_steps(
        window_tiers, np.bincount(sequence_indices, lengths**2), tiers, n_devices
    )
    packed_offsets = np.cumsum(lengths) - lengths
    source_offsets = (np.cumsum(doc_lengths) - doc_lengths)[doc_indices] + starts
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].combine_chunks().take(doc_indices),
            "start": starts,
            "length": lengths,
            "ids": [
                token_ids[offset : offset + length].tobytes()
                for offset, length in zip(source_offsets, lengths)
            ],
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": base_id + sequence_indices,
            "offset": packed_offsets
            - packed_offsets[np.searchsorted(sequence_indices, sequence_indices)],
            "tier": window_tiers[sequence_indices],
            "step_id": base_id + steps[sequence_indices],
            "device": devices[sequence_indices],
        }
    )


def _fill_windows(doc_lengths: list[int], tiers: list[int]) -> list[_Window]:
    """Bin-pack documents into windows. Pending remainders are sorted by length, so those of each tier are contiguous."""
    max_tier, windows, pending = tiers[-1], [], []
    for doc_index, length in enumerate(doc_lengths):
        remainder = length % max_tier
        windows += [
            _Window(max_tier, [_Piece(max_tier, doc_index, start)])
            for start in range(0, length - remainder, max_tier)
        ]
        if remainder:
            pending.append(_Piece(remainder, doc_index, length - remainder))
    pending.sort()
    for tier, shorter_tier in reversed(list(zip(tiers, [0, *tiers]))):
        while pending and pending[-1].length > shorter_tier:
            pieces, free_space = [], tier
            while free_space and pending:
                pieces.append(_take_best_fit(pending, free_space))
                free_space -= pieces[-1].length
            windows.append(_Window(tier, pieces))
    return windows


def _take_best_fit(pending: list[_Piece], free_space: int) -> _Piece:
    """Pop the longest piece that fits in `free_space`. If none fits, split the shortest and requeue its remainder."""
    if n_fitting := bisect_left(pending, (free_space + 1,)):
        return pending.pop(n_fitting - 1)
    length, doc_index, start = pending.pop(0)
    insort(pending, _Piece(length - free_space, doc_index, start + free_space))
    return _Piece(free_space, doc_index, start)


def _balance_steps(
    window_tiers: np.ndarray, costs: np.ndarray, tiers: list[int], n_devices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's step and device. Windows of similar cost share a step and go to devices in snake order."""
    steps = np.zeros_like(window_tiers)
    devices = np.zeros_like(window_tiers)
    first_step = 0
    for tier in tiers:
        indices = np.flatnonzero(window_tiers == tier)
        indices = indices[np.argsort(-costs[indices], kind="stable")]
        windows_per_step = n_devices * (tiers[-1] // tier)
        step, position = np.divmod(np.arange(len(indices)), windows_per_step)
        round_index, slot = np.divmod(position, n_devices)
        steps[indices], devices[indices] = first_step + step, np.where(
            round_index % 2, n_devices - 1 - slot, slot
        )
        first_step += math.ceil(len(indices) / windows_per_step)
    return steps, devices
