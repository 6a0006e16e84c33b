"""Near-duplicate detection using SimHash and deletion-variant signatures (Zhang et al., 2013).

If two fingerprints that differ in at most k bits are split into k // 2 + 1 segments, at least one segment
differs in at most one bit. Each segment is indexed once per bit, with that bit as a wildcard, so the two share
a signature. Candidates are found by an equi-join on the signature, then verified by full Hamming distance.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.llm.batches import as_bytes, map_column, sanitize_text
from storeflow.llm.components import find_connected_components
from storeflow.llm.documents import join_to_documents, document_key, unwrap_struct
from storeflow.llm.fingerprints import majority_vote_bits
from storeflow.llm.hamming import HammingSearch, build_block_masks
from storeflow.toolkit.lookup import join_dimension
from storeflow.toolkit.scratch import Scratch, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def shingle_fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of the full text: the bits set in over half of its word shingles' XXH64 hashes, repeats included.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A text with fewer than `shingle_words`
    words is a single shingle. Null texts and texts without words have fingerprint 0.
    """
    return map_column(
        sanitize_text(), lambda: partial(_compute_fingerprints, shingle_words), "bigint"
    )


def find_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs`.

    Fingerprints within `max_distance` bits are connected. `component_id` is the smallest id in the connected
    component, and is null only if all its ids are null. Texts without words are matched like any others.
    """
    components = _assign_components(
        _fingerprint_documents(docs, shingle_words), max_distance
    )
    return components.select(
        "document.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def deduplicate_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per group from `find_duplicate_groups`: the one with the smallest id, nulls last.

    Ties on id are broken by a hash of the text. Among rows with the same id and text, an arbitrary one is kept.
    """
    doc_fingerprints = _fingerprint_documents(docs, shingle_words)
    doc_counts = (
        _assign_components(doc_fingerprints, max_distance)
        .groupBy("document", "first")
        .count()
    )
    is_canonical = F.col("document") == F.col("first")
    duplicates = doc_counts.filter(~is_canonical | (F.col("count") > 1)).select(
        "document", is_canonical.alias("stays")
    )
    flagged = join_to_documents(docs, duplicates, doc_fingerprints)
    unique_docs = flagged.filter(F.col("stays").isNull())
    return unwrap_struct(
        unique_docs.unionByName(flagged.filter("stays").dropDuplicates(["document"]))
    )


def build_deletion_masks(max_distance: int) -> list[int]:
    """Return one mask per signature, each a segment mask with one bit cleared."""
    if not 0 <= max_distance < 64:
        raise ValueError("The distance is from 0 to 63 bits")
    segments = build_block_masks(max_distance // 2 + 1)
    return [
        segment - (1 << bit)
        for segment in segments
        for bit in range(64)
        if segment >> bit & 1
    ]


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        docs.select(
            document_key(), shingle_fingerprint(shingle_words).alias("fingerprint")
        )
    )


def _assign_components(doc_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each row's `document` and `fingerprint`, with the canonical document of its component as `first`."""
    masks = build_deletion_masks(max_distance)
    with Scratch(doc_fingerprints.sparkSession) as scratch:
        # Collapse exact duplicates to one row per fingerprint before any join.
        fingerprints = scratch.keep(
            doc_fingerprints.groupBy("fingerprint").agg(
                F.min("document").alias("first")
            )
        )
        edges = HammingSearch(
            fingerprints.select("fingerprint"), masks, max_distance
        ).links()
        roots = find_connected_components(edges, scratch).toDF("fingerprint", "root")
        roots = roots.unionByName(
            roots.select(F.col("root").alias("fingerprint"), "root").distinct()
        )
        connected = scratch.keep(fingerprints.join(roots, "fingerprint"))
        canonical_docs = scratch.keep(
            connected.groupBy("root").agg(F.min("first").alias("first"))
        )
        relabelled = join_dimension(
            connected.drop("first"),
            canonical_docs,
            "root",
            "inner",
            spread_by=["fingerprint"],
        ).drop("root")
        assignments = materialize(
            fingerprints.join(connected, "fingerprint", "left_anti").unionByName(
                relabelled
            )
        )
    return join_dimension(
        doc_fingerprints, assignments, "fingerprint", "inner", spread_by=["document"]
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    hashes = []
    for text in as_bytes(texts):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes.append(
            np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
            )
        )
    return majority_vote_bits(
        np.concatenate(hashes),
        np.repeat(np.arange(len(texts)), list(map(len, hashes))),
        len(texts),
    )
