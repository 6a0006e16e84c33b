"""Byte-level BPE encoding and decoding with tiktoken, using a local ranks file.

The split pattern never matches across the start of a whitespace run, and no match depends on text
beyond that point. Text can therefore be split at any such *safe boundary* without changing its token ids.
Long texts are split there to stay within regex engine limits, and repeated words are encoded once per batch.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.errors import InvalidInputError
from storeflow.llm.batches import as_numpy, map_column, concat_ranges, sanitize_text

# The GPT-2 split pattern. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SEGMENT_CHARS = 1 << 16

Ranks = dict[bytes, int]

_SAFE_BOUNDARY = regex.compile(r"(?<=\S)\s")


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise InvalidInputError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return str(Path(tokenizer_dir) / name)


def read_ranks(path: str) -> Ranks:
    """Read the mapping of token bytes to ids from a .tiktoken file or a `tokenizers` byte-level BPE file.

    Only the driver needs access to the file.
    """
    content = Path(path).read_bytes()
    if str(path).endswith(".json"):
        return _parse_tokenizer_ranks(json.loads(content))
    fields = content.split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2], strict=True)
    }


def encode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Add `ids`, the token ids of each full text. Special token strings are encoded as ordinary text.

    Null or empty text produces an empty array. Rows are encoded independently, without a shuffle.
    """
    return docs.withColumn(
        "ids",
        _apply_codec(docs, ranks, Codec.encode_batch, sanitize_text(), "array<int>"),
    )


def decode(df: DataFrame, ranks: Ranks) -> DataFrame:
    """Add `decoded`, the raw bytes of `ids`. These are invalid UTF-8 if the ids end mid-character.

    A null array decodes to empty bytes. A null or out-of-vocabulary id makes the row's result null.
    """
    ids = F.coalesce(F.col("ids"), F.array().cast("array<int>"))
    return df.withColumn(
        "decoded", _apply_codec(df, ranks, Codec.decode_batch, ids, "binary")
    )


class Codec:
    """Task-local BPE encoder and decoder for one vocabulary."""

    def __init__(self, ranks: Ranks, segment_chars: int = SEGMENT_CHARS):
        self._ranks = ranks
        self._segment_chars = segment_chars
        self._encoding = self._with_pattern(SPLIT_PATTERN)
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode_text(self, text: str) -> np.ndarray:
        """Encode a text of any length into token ids."""
        parts, start = [np.zeros(0, np.uint32)], 0
        while start < len(text):
            boundary = _SAFE_BOUNDARY.search(text, start + self._segment_chars)
            segment = text[start : boundary.start() if boundary else None]
            if len(segment) <= 2 * self._segment_chars:
                parts.append(
                    self._encoding.encode_to_numpy(segment, disallowed_special=())
                )
            else:
                # Pre-tokenize here because tiktoken's regex engine overflows on very long whitespace runs.
                matches = regex.findall(SPLIT_PATTERN, segment)
                parts += [
                    self._unsplit.encode_to_numpy(match, disallowed_special=())
                    for match in matches
                ]
            start += len(segment)
        return np.concatenate(parts)

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, splitting into words and encoding each distinct word once."""
        data, text_offsets = _get_bytes_and_offsets(texts)
        is_boundary = _find_safe_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        token_ids, token_offsets = self._encode_words(words.dictionary)
        codes = as_numpy(words.indices)
        lengths = np.diff(token_offsets)[codes]
        offsets = np.append(0, np.cumsum(lengths))[
            np.searchsorted(boundaries, text_offsets)
        ]
        return pa.ListArray.from_arrays(
            offsets,
            token_ids[concat_ranges(token_offsets[codes], lengths)].view(np.int32),
        )

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it contains an unknown id."""
        ids = as_numpy(id_lists.flatten().fill_null(-1))
        unknown_id = len(self._token_bytes)
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = as_numpy(id_lists.offsets)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets - offsets[0], tokens), b""
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-word offsets. Words that meet at a safe boundary are encoded together."""
        data, offsets = _get_bytes_and_offsets(words)
        split_offsets = offsets[~_find_safe_boundaries(data)[offsets]]
        texts = [
            "",
            *(
                data[start:end].tobytes().decode()
                for start, end in pairwise(split_offsets)
            ),
        ]
        ids = np.concatenate([self.encode_text(text) for text in texts])
        return ids, np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id, with nulls for unused ids and a trailing null for out-of-range ids."""
        known_ids = set(self._ranks.values())
        decode_token = self._encoding.decode_single_token_bytes
        return pa.array(
            [
                decode_token(id_) if id_ in known_ids else None
                for id_ in range(len(self._token_bytes) + 1)
            ]
        )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._with_pattern(r"(?s).+")

    def _with_pattern(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def _apply_codec(
    df: DataFrame, ranks: Ranks, method: Callable, values: Column, result_type: str
) -> Column:
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(ranks)
    return map_column(
        values, lambda: partial(method, Codec(broadcast_ranks.value)), result_type
    )


def _get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their offsets, including the final end offset."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets (end included), true where a space definitely starts a whitespace run."""
    # Non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or E3.
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[3:-1] = (data[3:] == 0x20) & (data[2:-1] > 0x20) & (data[1:-2] != 0xC2)
    is_safe[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_safe


def _parse_tokenizer_ranks(spec: dict) -> Ranks:
    """Convert the vocabulary to ranks. Token ids match if the split is GPT-2's and ids follow the merge order."""
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    merge_ids = [
        model["vocab"].get("".join(merge).replace(" ", ""), -1)
        for merge in model.get("merges", [])
    ]
    is_gpt2_split = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        spec.get("normalizer")
        or not is_gpt2_split
        or not merge_ids
        or merge_ids != sorted(set(merge_ids))
    ):
        raise InvalidInputError(
            "The tokenizer isn't a plain byte-level BPE whose ids follow its merges"
        )
    # Visible Latin-1 bytes map to themselves; the rest map to code points starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    to_latin1 = {0x100 + index: byte for index, byte in enumerate(remapped_bytes)}
    merge_id_set = set(merge_ids)
    tokens = {
        token: id_
        for token, id_ in model["vocab"].items()
        if len(token) == 1 or id_ in merge_id_set
    }
    return {
        token.translate(to_latin1).encode("latin-1"): id_
        for token, id_ in tokens.items()
    }
