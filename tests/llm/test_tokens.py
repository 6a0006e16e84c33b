"""Test BPE encoding against tiktoken, and sequence packing against the tokenizers library."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from storeflow.errors import InvalidInputError
from storeflow.llm import bpe, packing, queries
from tests.llm.corpus import EDGE_CASE_ROWS, TEXT_SCHEMA, make_text, write_corpus
from tests.support import to_multiset

TRICKY_TEXTS = st.text(
    st.sampled_from("   \n\t\r  　\x85\x1c'stlé日🙂1.") | st.characters(codec="utf-8")
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(bpe.get_vocabulary_path(queries.MULTILINGUAL_VOCABULARY))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(ranks):
    return bpe.Codec(ranks, segment_chars=4)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TRICKY_TEXTS, min_size=1, max_size=5))
def test_splitting_at_safe_boundaries_preserves_token_ids(codec, library, texts):
    expected = list(map(library.encode_ordinary, texts))
    assert [codec.encode_text(text).tolist() for text in texts] == expected
    token_ids = codec.encode_batch(pa.array(["skipped", *texts])[1:])
    assert token_ids.to_pylist() == expected
    assert codec.decode_batch(token_ids).to_pylist() == [
        text.encode() for text in texts
    ]


def test_very_long_whitespace_run_round_trips(ranks):
    codec = bpe.Codec(ranks)
    text = "a" + " " * 1_100_000 + "b"
    assert codec.decode_batch(codec.encode_batch(pa.array([text]))).to_pylist() == [
        text.encode()
    ]


def test_edge_case_digests_match_tiktoken(spark, tmp_path, library):
    def compute_digests(text: str) -> tuple:
        token_ids = library.encode_ordinary(text)
        return len(token_ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text)
        )

    result_df = queries.token_round_trip(spark, write_corpus(tmp_path, EDGE_CASE_ROWS))
    assert to_multiset(result_df) == to_multiset(
        (doc_id, *compute_digests(text or "")) for doc_id, text in EDGE_CASE_ROWS
    )


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, ranks):
    token_ids = pa.array(
        [[ranks[b"\xf0"]], [], None, [1, None], [-1], [10**6]], pa.list_(pa.int32())
    )
    df = spark.createDataFrame(
        pa.table({"ids": token_ids, "decoded": range(6)})
    ).coalesce(1)
    assert [row.decoded for row in bpe.decode(df, ranks).collect()] == [
        b"\xf0",
        b"",
        b"",
        None,
        None,
        None,
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(InvalidInputError):
        bpe.read_ranks(bpe.get_vocabulary_path("word_bpe_49k.json"))


def test_packs_every_token_once_into_contiguous_sequences(frame):
    rows = [*EDGE_CASE_ROWS, *((i, make_text(i % 170, i)) for i in range(100, 400))]
    docs_df = frame(f"{TEXT_SCHEMA}, pool int, ids int, start int", rows)
    pieces = queries.pack_documents(docs_df).orderBy("sequence_id", "offset").collect()
    tokenizer = Tokenizer.from_file(bpe.get_vocabulary_path(queries.PACKING_VOCABULARY))
    tokenizer.encode_special_tokens = True
    expected = Counter()
    actual = Counter()
    sequence_lengths = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, len(token_ids), *token) for token in enumerate(token_ids)
        )
    for piece in pieces:
        token_ids = np.frombuffer(piece.ids, "<u4").tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(token_ids, piece.start)
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        assert (piece.length, piece.ids_crc32) == (
            len(token_ids),
            zlib.crc32(piece.ids),
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert actual == expected
    unused_capacity = {
        piece.sequence_id: piece.tier - sequence_lengths[piece.sequence_id]
        for piece in pieces
    }
    assert (
        min(unused_capacity.values()) == 0
        and np.count_nonzero(list(unused_capacity.values())) <= 1
    )


def test_packing_is_independent_of_partitioning(frame, ranks):
    docs_df = frame(TEXT_SCHEMA, [(i, make_text(i % 50, i % 80)) for i in range(200)])
    baseline_df, repartitioned_df = (
        packing.pack_into_sequences(df, ranks, 0, (16, 64), pool_bytes=16_000)
        for df in (docs_df, docs_df.repartition(3))
    )
    assert to_multiset(baseline_df) == to_multiset(repartitioned_df)


def test_assemble_sequences_preserves_piece_order(frame, ranks):
    pieces_df = packing.pack_into_sequences(
        frame(TEXT_SCHEMA, [(1, "a"), (2, "b\nc\nd"), (3, None)]),
        ranks,
        0,
        tiers=(1, 8),
    )
    sequences = packing.assemble_sequences(pieces_df).orderBy("sequence_id").collect()
    expected_first = [*(ranks[char.encode()] for char in "b\nc\nd"), 0, ranks[b"a"], 0]
    assert [
        (np.frombuffer(row.ids, "<u4").tolist(), row.lengths) for row in sequences
    ] == [(expected_first, [6, 2]), ([0], [1])]


def test_empty_input_returns_no_tokens(frame, ranks):
    assert bpe.decode(bpe.encode(frame(TEXT_SCHEMA, []), ranks), ranks).collect() == []


def test_fills_long_windows_from_shorter_tiers_and_keeps_remainder_in_original_tier():
    windows = packing._fill_windows([24, 6, 2, 3, 1, 2, 2], [2, 4, 8])
    layout = [
        (window.tier, [piece.length for piece in window.pieces]) for window in windows
    ]
    assert layout == [(8, [8])] * 3 + [(8, [6, 2]), (4, [3, 1]), (2, [2]), (2, [2])]


def test_each_step_uses_one_tier_and_balances_load_across_devices():
    rng = np.random.default_rng(0)
    tiers = rng.permutation(np.repeat([256, 1024], [1600, 400]))
    costs = tiers**2 * rng.uniform(0.2, 1, len(tiers))
    loads = defaultdict(lambda: np.zeros(4))
    step_tiers = defaultdict(set)
    for step, device, tier, cost in zip(
        *packing._balance_steps(tiers, costs, [256, 1024], 4), tiers, costs
    ):
        loads[step][device] += cost
        step_tiers[step].add(tier)
    assert len(loads) == 200 and all(
        len(distinct_tiers) == 1 for distinct_tiers in step_tiers.values()
    )
    assert all(load.max() < 1.1 * load.min() for load in loads.values())
