"""Test quality metrics against a Python reference, and cutoffs against their false rejection bound."""

from __future__ import annotations

import math
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from storeflow.llm import quality_rules
from storeflow.llm.labelled import prefilter_labelled
from storeflow.llm.quality_rules import (
    COUNT_COLUMNS,
    calibrate_cutoffs,
    max_certified_blocks,
    apply_rules,
    measure,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    EDGE_CASE_ROWS,
    TEXT_SCHEMA,
    make_text,
    make_symbol_heavy_text,
)
from tests.support import to_tuples, to_multiset


def expected_quality_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols, base_failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * num_repeated_words > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_metrics_match_python_reference_on_edge_cases(frame):
    rows = [
        *EDGE_CASE_ROWS,
        (60, "a b c " * 30),
        (61, "a b c"),
        (62, "a b c"),
        (63, "\n".join([make_text(9, 1)] * 9)),
    ]
    metrics_df = measure(
        frame(f"{TEXT_SCHEMA}, n_words string, counts int, row int", rows)
    )
    result_df = metrics_df.select("doc_id", *COUNT_COLUMNS[:5], "base_failed")
    assert to_multiset(result_df) == to_multiset(
        (doc_id, *expected_quality_metrics(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize("n", [0, 1, 58, 59, 300, 2000])
def test_max_certified_blocks_matches_exact_binomial(n):
    def probability_below(num_blocks: int) -> Fraction:
        return Fraction(
            sum(math.comb(n, k) * 19 ** (n - k) for k in range(num_blocks)), 20**n
        )

    num_blocks = max_certified_blocks(n, 0.05, 0.05)
    assert (
        probability_below(num_blocks)
        <= Fraction(1, 20)
        < probability_below(num_blocks + 1)
    )


def test_max_certified_blocks_converges_to_normal_approximation():
    assert max_certified_blocks(10**9, 0.05, 0.025) == pytest.approx(
        5e7 - 1.96 * math.sqrt(4.75e7), abs=5
    )


def test_false_rejection_rate_is_within_risk_bound_in_every_stratum(frame):
    # The classes overlap, so a stricter cutoff always rejects more bad documents and only the risk bound limits it.
    rng, num_rows = np.random.default_rng(0), 40_000
    is_good = rng.random(num_rows) < 0.5
    symbol_counts = (
        np.where(is_good, rng.uniform(0, 1, num_rows), rng.uniform(0.8, 1, num_rows))
        * 10_000
    )
    rows = [
        (doc_id, doc_id % 20, int(symbol_counts[doc_id]), int(is_good[doc_id]))
        for doc_id in range(num_rows)
    ]
    labelled_df = frame(
        "doc_id bigint, source int, n_symbols bigint, quality int", rows
    )
    constant_exprs = (
        f"10000 AS {name}" for name in COUNT_COLUMNS if name != "n_symbols"
    )
    cutoffs_df = calibrate_cutoffs(
        labelled_df.selectExpr("*", *constant_exprs, "false AS base_failed"),
        labelled_df,
        "source",
        risk=0.2,
    )
    false_rejection_rates = [
        1 - cutoff for (cutoff,) in to_tuples(cutoffs_df.select("cutoffs.symbols"))
    ]
    assert (
        len(false_rejection_rates) == 20
        and 0.005 < min(false_rejection_rates)
        and max(false_rejection_rates) < 0.2
    )
    assert np.mean(false_rejection_rates) < 0.2 / len(quality_rules.RULES)


def test_prefilter_keeps_only_labelled_rows(frame):
    docs_df = frame(
        f"{TEXT_SCHEMA}, hit int, row int",
        [*((n, "text") for n in range(100)), (7, None), (None, "no id")],
    )
    result_df = prefilter_labelled(
        docs_df,
        frame("doc_id int, quality int", [(7, 1), (7, 0), (42, None), (404, 1)]),
    )
    assert result_df.dtypes == docs_df.dtypes
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        [(7, "text"), (7, None), (42, "text")]
    )


def test_cutoffs_reject_low_quality_documents_only_in_strata_with_enough_labels(
    large_frame,
):
    langs = ["en"] * 150 + [None] * 150 + ["thin"] * 10
    rows = [
        (n, make_symbol_heavy_text(60, n) if n % 5 == 0 else make_text(60, n), lang)
        for n, lang in enumerate(langs)
    ]
    labels = [
        *((n, int(n % 5 > 0)) for n in range(len(langs))),
        (1, 1),
        (2, None),
        (None, 0),
    ]
    rows += [
        (900, make_symbol_heavy_text(60, 900), "unlabelled"),
        (None, None, "en"),
        rows[0],
    ]
    metrics_df = measure(
        large_frame(f"{DOCUMENT_SCHEMA}, kept string, cutoffs int, key int", rows)
    )
    result_df = apply_rules(
        metrics_df, calibrate_cutoffs(metrics_df, large_frame(LABEL_SCHEMA, labels))
    )
    expected = (
        (n, text is not None and ("$" not in text or lang in ("thin", "unlabelled")))
        for n, text, lang in rows
    )
    assert to_multiset(result_df.select("doc_id", "kept")) == to_multiset(expected)
