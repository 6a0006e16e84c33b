"""Test SimHash fingerprints, Hamming search and near-duplicate grouping against brute-force references."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storeflow.llm import fingerprints, near_duplicates
from storeflow.llm.components import find_connected_components
from storeflow.llm.hamming import HammingSearch
from storeflow.toolkit.scratch import Scratch
from tests.llm.corpus import EDGE_CASE_ROWS, TEXT_SCHEMA, make_text
from tests.support import to_tuples, to_multiset

# Consecutive versions differ by a few words, so the first and last are only connected transitively.
BASE_WORDS = make_text(900, "drift").split()
NEAR_DUPLICATES = [
    (200 - step, " ".join(BASE_WORDS[2 * step : 2 * step + 800])) for step in range(40)
]


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def find_near_duplicate_pairs(
    simhashes: Iterable[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        pair
        for pair in combinations(sorted(set(simhashes)), 2)
        if hamming_distance(*pair) <= max_distance
    ]


def connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    components = {}
    for low, high in edges:
        merged = components.get(low, {low}) | components.get(high, {high})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def shingle_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


@pytest.fixture(scope="module")
def clustered() -> list[int]:
    """Return fingerprints that form one dense cluster and many sparse clusters."""
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(40)]
    sparse = (
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for centre in centres * 4
    )
    dense = (
        sum(1 << bit for bit in rng.sample(range(3, 64, 6), rng.randint(0, 5)))
        for _ in range(150)
    )
    return [to_signed_int64(simhash) for simhash in (*sparse, *dense)]


@given(st.sets(st.integers(0, 63), max_size=7))
def test_at_least_one_mask_excludes_all_differing_bits(bits):
    diff_mask = sum(1 << bit for bit in bits)
    for masks in (
        near_duplicates.build_deletion_masks(len(bits)),
        fingerprints.build_table_masks(len(bits), 2),
    ):
        assert any(diff_mask & mask == 0 for mask in masks)


def test_block_tables_find_every_pair_once_and_count_every_neighbour(frame, clustered):
    fingerprints_df = frame(
        "fingerprint bigint, n_near string, copies int", [*zip(clustered), (None,)]
    )
    expected_pairs = (
        (*pair, hamming_distance(*pair))
        for pair in find_near_duplicate_pairs(clustered, 3)
    )
    assert to_multiset(fingerprints.find_near_pairs(fingerprints_df)) == to_multiset(
        expected_pairs
    )
    expected_counts = [
        (simhash, sum(hamming_distance(simhash, other) <= 3 for other in clustered) - 1)
        for simhash in clustered
    ]
    assert to_multiset(
        fingerprints.with_neighbour_counts(fingerprints_df).drop("copies")
    ) == to_multiset([*expected_counts, (None, None)])


def test_tiled_search_of_skewed_buckets_matches_brute_force(large_frame, clustered):
    counts = Counter(clustered)
    pairs = find_near_duplicate_pairs(clustered, 4)
    fingerprints_df = large_frame("fingerprint bigint, copies bigint", counts.items())
    search = HammingSearch(
        fingerprints_df,
        near_duplicates.build_deletion_masks(4),
        4,
        crowded=24,
        tile_rows=20,
    )
    assert to_multiset(search.pairs()) == to_multiset(pairs)
    assert connected_components(to_tuples(search.links())) == connected_components(
        pairs
    )
    neighbour_counts = sum(
        (Counter({low: counts[high], high: counts[low]}) for low, high in pairs),
        Counter(),
    )
    assert dict(to_tuples(search.neighbours())) == neighbour_counts


def test_skewed_bucket_of_unrelated_fingerprints_returns_each_near_pair_once(frame):
    rng = random.Random(3)
    centres = [rng.getrandbits(44) << 20 for _ in range(1800)]
    perturbed = (
        centre ^ sum(1 << bit for bit in rng.sample(range(20, 64), rng.randint(1, 5)))
        for centre in centres[:800]
    )
    simhashes = {to_signed_int64(simhash) for simhash in (*centres, *perturbed)}
    search = HammingSearch(
        frame("fingerprint bigint", zip(simhashes)), [(1 << 20) - 1], 4, tile_rows=1800
    )
    assert to_multiset(search.pairs()) == to_multiset(
        find_near_duplicate_pairs(simhashes, 4)
    )


def test_connected_components_of_path_and_star_graphs(frame):
    shuffled = random.Random(2).sample(range(100, 130), 30)
    edges = [*zip(range(30), range(1, 31)), *map(sorted, zip(shuffled, shuffled[1:]))]
    edges += [(leaf, 999) for leaf in range(200, 260)]
    edges_df = frame("low bigint, high bigint", edges)
    with Scratch(edges_df.sparkSession) as scratch:
        actual = to_tuples(find_connected_components(edges_df, scratch))
    assert sorted(actual) == sorted(
        (node, root)
        for node, root in connected_components(edges).items()
        if node != root
    )


def test_hamming_distance_decreases_with_text_overlap(frame):
    words = make_text(2000, 1).split()
    other_words = make_text(2000, 2).split()
    texts = [
        " ".join(words[:overlap] + other_words[overlap:])
        for overlap in (2000, 1990, 1400, 0)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, texts[0].upper().replace(" ", "\n ")], 100),
    ]
    actual = to_tuples(
        frame(TEXT_SCHEMA, rows).withColumn(
            "fingerprint", fingerprints.simhash_fingerprint()
        )
    )
    simhash_by_text = {text: simhash for _, text, simhash in actual}
    assert all(simhash_by_text[text] == simhash for _, text, simhash in actual)
    assert simhash_by_text[None] == simhash_by_text[""] == 0 != simhash_by_text["One"]
    _, near_dist, partial_dist, unrelated_dist, reformatted_dist = (
        hamming_distance(simhash_by_text[texts[0]], simhash_by_text[text])
        for _, text in rows[-5:]
    )
    assert (
        reformatted_dist == 0
        and near_dist <= 4 < partial_dist < unrelated_dist
        and unrelated_dist > 20
    )


def test_hamming_similarity_and_hex_use_all_64_bits(frame):
    df = frame("a bigint, b bigint", [(-1, 255)])
    result_df = df.select(
        fingerprints.hamming_similarity(F.col("a"), F.col("b")),
        *map(fingerprints.as_hex, "ab"),
    )
    assert tuple(result_df.first()) == (0.125, "f" * 16, "0" * 14 + "ff")


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(frame, large_frame):
    rows = [
        *EDGE_CASE_ROWS,
        *NEAR_DUPLICATES,
        (None, NEAR_DUPLICATES[0][1]),
        (300, NEAR_DUPLICATES[5][1].replace("k", "K")),
    ]
    simhashes = [shingle_fingerprint(text) for _, text in rows]
    roots = connected_components(find_near_duplicate_pairs(simhashes, 4))
    doc_ids_by_root = {roots.get(simhash, simhash): [] for simhash in simhashes}
    for (doc_id, _), simhash in zip(rows, simhashes):
        doc_ids_by_root[roots.get(simhash, simhash)] += (
            [] if doc_id is None else [doc_id]
        )
    group_ids = {root: min(ids, default=None) for root, ids in doc_ids_by_root.items()}
    assert any(hamming_distance(simhash, root) > 4 for simhash, root in roots.items())

    expected = (
        (doc_id, simhash, group_ids[roots.get(simhash, simhash)])
        for (doc_id, _), simhash in zip(rows, simhashes)
    )
    assert to_multiset(
        near_duplicates.find_duplicate_groups(frame(TEXT_SCHEMA, rows))
    ) == to_multiset(expected)
    docs_df = large_frame(
        f"{TEXT_SCHEMA}, fingerprint string, document int, row int, stays int", rows
    )
    deduplicated_df = near_duplicates.deduplicate_documents(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        zip(group_ids.values())
    )
