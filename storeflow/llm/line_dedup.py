"""Corpus-wide deduplication of repeated line sequences using content-defined chunking.

A rolling hash is computed over a text's line hashes, and a new chunk starts at each local minimum.
A boundary depends on only four adjacent lines, so a repeated sequence is split the same way wherever it
appears. Chunks have at least two lines, and three on average. Only hashes are shuffled to find candidates,
which are then verified byte for byte.

Lines at the edges of a repeated sequence share a chunk with the surrounding text, so a sequence of a few long
lines may be missed entirely. A second pass therefore splits the remaining text into passages by word count.
Passages overlap and would cost many times the text size if the chunk pass hadn't removed most duplicates first.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.llm.batches import as_numpy, hash_strings, map_column, sanitize_text
from storeflow.llm.documents import join_to_documents, document_key, unwrap_struct
from storeflow.llm.expressions import array_indices, let
from storeflow.toolkit.lookup import join_dimension
from storeflow.toolkit.scratch import Scratch

MIN_CHUNK_BYTES = 40
PASSAGE_WORDS = 50

_HASHED_SPANS = "array<struct<span: struct<start: int, end: int>, hash: bigint>>"


def remove_repeated_chunks(
    docs: DataFrame,
    min_bytes: int = MIN_CHUNK_BYTES,
    passage_words: int | None = PASSAGE_WORDS,
) -> DataFrame:
    """Remove duplicate chunks from `text` and add `removed_lines`. No rows are dropped.

    The first occurrence is kept, ordered by `doc_id` (nulls last) and then by position in the text.
    `removed_lines` holds the zero-based indices of the removed lines. Text is split on line feeds. Blank lines
    are ignored in comparisons and are removed with the preceding line. Chunks under `min_bytes` are kept.

    A repeated sequence of whole lines with more than `passage_words` words is removed in full, regardless
    of chunk boundaries and even if it is a single line. Shorter single lines are never removed on their
    own. If `passage_words` is None, only chunks are removed.

    A text can become empty. Null and empty texts are unchanged. Rows with the same id and text are treated as
    one document and get the same result. Rows that share only the id are ordered by a hash of the text.
    """
    with Scratch(docs.sparkSession) as scratch:
        span_cols = [_hash_chunks(_lines(F.col("text")), min_bytes).alias("chunks")]
        if passage_words is not None:
            passages = map_column(
                sanitize_text(),
                lambda: partial(_hash_passages, passage_words),
                _HASHED_SPANS,
            )
            span_cols.append(passages.alias("passages"))
        hashed = scratch.keep(
            docs.select(document_key(), "text").select("document", *span_cols)
        )
        duplicates = scratch.keep(
            _find_duplicate_spans(
                docs, hashed.select("document", F.inline("chunks")), hashed, scratch
            )
        )
        if passage_words is not None:
            remaining = _get_remaining_passages(
                hashed, scratch.keep(_group_spans_by_document(duplicates))
            )
            duplicates = duplicates.unionByName(
                _find_duplicate_spans(docs, scratch.keep(remaining), hashed, scratch)
            )
        docs_with_spans = join_to_documents(
            docs, _group_spans_by_document(duplicates), hashed
        )
    line_numbers = F.transform(
        "spans", lambda span: F.sequence(span["start"], span["end"] - 1)
    )
    docs_with_spans = docs_with_spans.withColumn(
        "removed", F.array_sort(F.array_distinct(F.flatten(line_numbers)))
    )
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
        _remove_spans(F.col("row.text"), F.col("removed"))
    )
    return unwrap_struct(
        docs_with_spans,
        text=text,
        removed_lines=F.coalesce("removed", F.array().cast("array<int>")),
    )


def _find_duplicate_spans(
    docs: DataFrame, spans: DataFrame, keys_like: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the `document` and `span` of each hashed span that exactly repeats an earlier, non-overlapping one."""
    duplicate_hashes = scratch.keep(
        spans.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates = join_dimension(
        spans, duplicate_hashes, "hash", "left_semi", spread_by=["document"]
    )
    contents = scratch.keep(
        _extract_span_contents(
            join_to_documents(
                docs, _group_spans_by_document(candidates), keys_like, "inner", scratch
            )
        )
    )
    first_occurrences = scratch.keep(
        contents.groupBy("content").agg(
            F.min(F.struct("document", "span")).alias("first")
        )
    )
    is_after_first = (F.col("document") != F.col("first.document")) | (
        F.col("span.start") >= F.col("first.span.end")
    )
    joined = join_dimension(
        contents, first_occurrences, "content", "inner", spread_by=["document"]
    )
    return joined.filter(is_after_first).select("document", "span")


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _is_non_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t\r\v\f")) != ""


def _span_length(span: Column) -> Column:
    return span["end"] - span["start"]


def _slice_by_span(items: Column, span: Column) -> Column:
    return F.slice(items, span["start"] + 1, _span_length(span))


def _span_content(lines: Column, span: Column) -> Column:
    return F.array_join(F.filter(_slice_by_span(lines, span), _is_non_blank), "\n")


def _chunk_hash(content: Column) -> Column:
    return F.xxhash64(content)


def _hash_chunks(all_lines: Column, min_bytes: int) -> Column:
    """Return the line `span` and `hash` of each chunk of at least `min_bytes` bytes."""

    def build_chunks(lines: Column) -> Column:
        def build_chunk(span: Column, content: Column) -> Column:
            meets_min_size = F.octet_length(content) >= min_bytes
            return F.when(
                meets_min_size,
                F.struct(span.alias("span"), _chunk_hash(content).alias("hash")),
            )

        non_blank_indices = F.filter(
            array_indices(lines), lambda i: _is_non_blank(lines[i])
        )
        spans = let(
            non_blank_indices, lambda line_numbers: _chunk_spans(lines, line_numbers)
        )
        return F.array_compact(
            F.transform(
                spans,
                lambda span: let(
                    _span_content(lines, span),
                    lambda content: build_chunk(span, content),
                ),
            )
        )

    return let(all_lines, build_chunks)


def _chunk_spans(lines: Column, line_numbers: Column) -> Column:
    """Chunk the lines at `line_numbers` and return the chunks as spans into the full `lines` array."""

    def build_spans(starts: Column) -> Column:
        def build_span(start: Column, index: Column) -> Column:
            return F.struct(
                start.alias("start"),
                F.coalesce(F.get(starts, index + 1), F.size(lines)).alias("end"),
            )

        return F.transform(starts, build_span)

    def find_chunk_starts(hashes: Column) -> Column:
        return F.filter(
            line_numbers, lambda _, index: _is_chunk_boundary(hashes, index)
        )

    return let(
        let(
            F.transform(line_numbers, lambda i: F.xxhash64(lines[i])), find_chunk_starts
        ),
        build_spans,
    )


def _is_chunk_boundary(hashes: Column, index: Column) -> Column:
    """Return whether this is the first line or a local minimum of the rolling hash. Never creates one-line chunks."""

    def rolling_hash(i: Column) -> Column:
        """Return the cyclic polynomial hash of line `i` and the previous line."""
        prev_hash = F.get(hashes, i - 1)
        return (
            F.shiftleft(prev_hash, 1)
            .bitwiseOR(F.shiftrightunsigned(prev_hash, 63))
            .bitwiseXOR(F.get(hashes, i))
        )

    is_local_min = (
        (index >= 2)
        & (rolling_hash(index) < rolling_hash(index - 1))
        & (rolling_hash(index) <= rolling_hash(index + 1))
    )
    return (index + 1 < F.size(hashes)) & ((index == 0) | is_local_min)


def _hash_passages(passage_words: int, texts: pa.Array) -> pa.Array:
    """For each line of each text, hash the shortest spans of over `passage_words` words that start or end there.

    Together these passages exactly cover every longer span. A passage's hash is the rolling sum of its line hashes.
    """
    lines = pc.split_pattern(texts, "\n")
    offsets = as_numpy(lines.offsets)
    trimmed = pc.ascii_trim_whitespace(lines.values)
    non_blank_indices = np.flatnonzero(as_numpy(pc.not_equal(trimmed, "")))
    text_indices = as_numpy(pc.list_parent_indices(lines))[non_blank_indices]
    word_counts = pc.list_value_length(
        pc.ascii_split_whitespace(
            trimmed.take(non_blank_indices), max_splits=passage_words
        )
    )
    word_offsets = np.append(0, np.cumsum(as_numpy(word_counts)))
    positions = np.arange(len(non_blank_indices))
    first = np.append(
        positions, np.searchsorted(word_offsets, word_offsets[1:] - passage_words) - 1
    )
    last = np.append(
        np.searchsorted(word_offsets, word_offsets[:-1] + passage_words, side="right")
        - 1,
        positions,
    )
    # A span endpoint beyond either end of the batch maps to the sentinel text index -1.
    padded_indices = np.append(text_indices, -1)
    first, last = np.divmod(
        np.unique((first << 32 | last)[padded_indices[first] == padded_indices[last]]),
        1 << 32,
    )

    prefix_sums = np.insert(
        np.cumsum(hash_strings(lines.values.take(non_blank_indices))), 0, 0
    ).view(np.int64)
    ends = np.minimum(
        np.append(non_blank_indices, offsets[-1])[1:], offsets[text_indices + 1]
    )
    bounds = [
        (line_numbers - offsets[text_indices[first]]).astype(np.int32)
        for line_numbers in (non_blank_indices[first], ends[last])
    ]
    passage_fields = [
        pa.StructArray.from_arrays(bounds, ["start", "end"]),
        prefix_sums[last + 1] - prefix_sums[first],
    ]
    passage_offsets = np.searchsorted(text_indices[first], np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(
        passage_offsets, pa.StructArray.from_arrays(passage_fields, ["span", "hash"])
    )


def _get_remaining_passages(hashed: DataFrame, removed_chunks: DataFrame) -> DataFrame:
    """Return the `document`, `span` and `hash` of each passage not fully covered by the removed chunks' `spans`."""

    def build_removed_mask(spans: Column) -> Column:
        def build_mask_segment(span: Column, index: Column) -> Column:
            gap = span["start"] - F.zeroifnull(F.get(spans, index - 1)["end"])
            return F.concat(
                F.array_repeat(F.lit(False), gap),
                F.array_repeat(F.lit(True), _span_length(span)),
            )

        return F.flatten(F.transform(spans, build_mask_segment))

    def filter_passages(is_removed: Column) -> Column:
        def has_remaining_line(passage: Column) -> Column:
            return F.size(
                F.array_remove(_slice_by_span(is_removed, passage["span"]), False)
            ) < _span_length(passage["span"])

        return F.filter("passages", has_remaining_line)

    joined = join_dimension(
        hashed.select("document", "passages"), removed_chunks, "document"
    )
    remaining = F.when(
        F.col("spans").isNotNull(),
        let(let(F.sort_array("spans"), build_removed_mask), filter_passages),
    )
    return joined.select("document", F.inline(remaining.otherwise(F.col("passages"))))


def _group_spans_by_document(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy("document").agg(F.collect_set("span").alias("spans"))


def _extract_span_contents(docs_with_spans: DataFrame) -> DataFrame:
    """Explode each document's `spans` into rows of `document`, `span` and `content`."""

    def extract_contents(lines: Column) -> Column:
        return F.transform(
            "spans",
            lambda span: F.struct(
                span.alias("span"), _span_content(lines, span).alias("content")
            ),
        )

    return docs_with_spans.select(
        "document", F.inline(let(_lines(F.col("row.text")), extract_contents))
    )


def _remove_spans(text: Column, removed_lines: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        return F.array_join(
            F.transform(
                F.array_except(array_indices(lines), removed_lines), lambda i: lines[i]
            ),
            "\n",
        )

    return let(_lines(text), join_remaining_lines)
