"""Test line-chunk deduplication against a sequential reference implementation."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from storeflow.llm import line_dedup
from tests.llm.corpus import EDGE_CASE_ROWS, TEXT_SCHEMA, make_text
from tests.support import to_tuples, to_multiset

PASSAGE = [make_text(8, f"passage {i}") for i in range(40)]
LONG_LINE = make_text(51, "long line")


def chunk_spans(lines: list[bytes]) -> list[tuple[int, int]]:
    nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
    hashes = [xxhash.xxh64_intdigest(lines[i], 42) for i in nonblank_indices]
    # Flip the sign bit so unsigned hashes sort in the same order as Spark's signed longs.
    rolling_hashes = [
        None,
        *(
            (prev << 1 | prev >> 63) % 2**64 ^ curr ^ 2**63
            for prev, curr in zip(hashes, hashes[1:])
        ),
    ]
    local_minima = [
        i
        for i in range(2, len(nonblank_indices) - 1)
        if rolling_hashes[i - 1] > rolling_hashes[i] <= rolling_hashes[i + 1]
    ]
    starts = (
        [nonblank_indices[i] for i in (0, *local_minima)]
        if len(nonblank_indices) > 1
        else []
    )
    return list(zip(starts, [*starts[1:], len(lines)]))


def passage_spans(lines: list[bytes]) -> list[tuple[int, int]]:
    nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
    candidate_spans = combinations([*nonblank_indices, len(lines)], 2)
    long_spans = [
        (start, end)
        for start, end in candidate_spans
        if len(b" ".join(lines[start:end]).split()) > 50
    ]
    first_end = dict(reversed(long_spans))
    last_start = {end: start for start, end in long_spans}
    return [
        (start, end)
        for start, end in long_spans
        if first_end[start] == end or last_start[end] == start
    ]


def expected_deduplicated_rows(
    rows: list[tuple], span_fns: tuple = (chunk_spans, passage_spans)
) -> list[tuple]:
    seen, results = {}, {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed = (text or "").encode().split(b"\n"), set()
        for span_fn in span_fns:
            for start, end in [
                span for span in span_fn(lines) if not removed.issuperset(range(*span))
            ]:
                content = b"\n".join(line for line in lines[start:end] if line.strip())
                first_document, first_end = seen.setdefault(
                    (span_fn, content), ((doc_id, text), end)
                )
                if (first_document != (doc_id, text) or start >= first_end) and len(
                    content
                ) >= 40:
                    removed.update(range(start, end))
        deduplicated_text = b"\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ).decode()
        results[doc_id, text] = (
            doc_id,
            text and deduplicated_text,
            tuple(sorted(removed)),
        )
    return [results[row] for row in rows]


def make_corpus() -> list[tuple]:
    rng, rows = random.Random(0), list(EDGE_CASE_ROWS)
    for doc_id in range(100, 140):
        lines = [make_text(8, (doc_id, i)) for i in range(rng.randint(0, 5))]
        for shared_lines in rng.choices(
            [PASSAGE[rng.randint(0, 30) :], [LONG_LINE], ["", " \t"], ["a", "b"]], k=3
        ):
            offset = rng.randint(0, len(lines))
            lines[offset:offset] = shared_lines
        rows.append((doc_id, "\n".join(lines)))
    halves = [make_text(30, "one half"), make_text(30, "other half")]
    rows[:0] = [
        (90, "\n".join(halves)),
        (91, "\n".join(halves[::-1])),
        (92, "the same line\n" * 60),
    ]
    return [
        *rows,
        rows[-1],
        (None, rows[-2][1]),
        (500, rows[-3][1]),
        (501, "\n\n".join(PASSAGE) + "\n"),
    ]


@pytest.mark.parametrize(
    "colliding", [False, True], ids=["broadcast", "shuffled_with_colliding_hashes"]
)
def test_matches_sequential_reference(frame, large_frame, monkeypatch, colliding):
    if colliding:
        monkeypatch.setattr(
            line_dedup, "_chunk_hash", lambda content: F.length(content) % 2
        )
    docs_df = (large_frame if colliding else frame)(
        f"{TEXT_SCHEMA}, removed_lines int, spans int, row int", make_corpus()
    )
    result_df = line_dedup.remove_repeated_chunks(docs_df)
    assert result_df.columns == docs_df.columns
    actual = (
        (doc_id, text, tuple(removed))
        for doc_id, text, removed, *_ in to_tuples(result_df)
    )
    assert to_multiset(actual) == to_multiset(expected_deduplicated_rows(make_corpus()))


def test_removes_only_chunks_when_passage_dedup_is_disabled(frame):
    result_df = line_dedup.remove_repeated_chunks(
        frame(TEXT_SCHEMA, make_corpus()), passage_words=None
    )
    actual = to_multiset(
        (doc_id, text, tuple(removed)) for doc_id, text, removed in to_tuples(result_df)
    )
    assert (
        actual
        == to_multiset(expected_deduplicated_rows(make_corpus(), (chunk_spans,)))
        != to_multiset(expected_deduplicated_rows(make_corpus()))
    )


def test_removes_entire_duplicate_passage_over_fifty_words_for_any_line_layout(frame):
    layouts = [
        (51,),
        (26, 25),
        (1, 49, 1),
        (60, 2),
        (2, 60),
        (17, 17, 17),
        (3, 80, 3, 80, 3),
        (2,) * 26,
    ]
    rows, expected = [], []
    for layout in layouts:
        passage = [
            make_text(num_words, (layout, i)) for i, num_words in enumerate(layout)
        ]
        for offset in range(4):
            unique_lines = [make_text(9, (layout, offset, i)) for i in range(3)]
            rows.append(
                (
                    len(rows),
                    "\n".join(
                        [*unique_lines[:offset], *passage, *unique_lines[offset:]]
                    ),
                )
            )
            expected.append(
                (len(expected), "\n".join(unique_lines) if offset else rows[-1][1])
            )
    assert (
        sorted(
            to_tuples(
                line_dedup.remove_repeated_chunks(frame(TEXT_SCHEMA, rows)).select(
                    "doc_id", "text"
                )
            )
        )
        == expected
    )


def test_null_and_blank_texts_are_unchanged(frame):
    rows = [(1, None), (2, ""), (3, "\n \n"), (4, "\n \n")]
    assert sorted(
        to_tuples(line_dedup.remove_repeated_chunks(frame(TEXT_SCHEMA, rows)))
    ) == [(*row, []) for row in rows]


def test_removes_duplicate_passage_at_any_offset_and_keeps_unique_lines(frame):
    footer = make_text(12, "footer")
    prefix_lines = {
        offset: [*(make_text(8, (offset, i)) for i in range(offset + 1)), footer]
        for offset in range(6)
    }
    rows = [
        (offset, "\n".join([*lines, *PASSAGE, make_text(8, offset)]))
        for offset, lines in prefix_lines.items()
    ]
    texts = dict(
        to_tuples(
            line_dedup.remove_repeated_chunks(frame(TEXT_SCHEMA, rows)).select(
                "doc_id", "text"
            )
        )
    )
    assert texts.pop(0) == rows[0][1]
    for offset, text in texts.items():
        assert text.startswith("\n".join(prefix_lines[offset][:-1])) and text.endswith(
            make_text(8, offset)
        )
        assert not set(PASSAGE) & set(text.split("\n"))
