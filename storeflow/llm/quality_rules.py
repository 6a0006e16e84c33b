"""Rule-based quality filters with cutoffs calibrated to bound the false rejection rate.

Two base rules are fixed. Six more reject a text if a ratio, such as the symbol ratio, exceeds a cutoff.
Cutoffs are calibrated per stratum on labelled documents that weren't used to design the rules.

Suppose rule r rejects fewer than b_r of a stratum's n good documents, and the b_r sum to B. Together, the
rules then exclude at most B of the n + 1 statistically equivalent blocks (Tukey, 1947), so the probability
that they reject more than a fraction `risk` of new good documents is at most P(Binomial(n, risk) < B).
The bound holds for all such cutoffs simultaneously, so the best one can be selected. A Bonferroni correction
splits the failure probability evenly across strata, so the guarantee also holds for all strata simultaneously.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.llm.batches import TokenizedTexts, as_numpy, map_column, sanitize_text
from storeflow.llm.documents import wrap_in_struct, unwrap_struct
from storeflow.toolkit.lookup import join_dimension
from storeflow.toolkit.scratch import Scratch, materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = r"[#*$%&|<>]"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capital_words",
)
# Each rule's ratio as (numerator, denominator). Earlier rules take priority when labels are scarce.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capital_words", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "short_words": ("n_words", "word_chars"),
    "long_words": ("word_chars - n_words", "word_chars"),
}


def measure(docs: DataFrame) -> DataFrame:
    """Add `COUNT_COLUMNS`, computed over the full text, and `base_failed` (too few words or too much repetition).

    Words are split on ASCII whitespace. A duplicate line is a non-blank line equal to an earlier line;
    a repeated word is part of a word trigram that occurs more than once. Null and empty texts get
    zero for every count and fail the base rules.
    """
    schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    with_counts = wrap_in_struct(
        docs,
        map_column(
            sanitize_text(), lambda: _compute_text_counts, schema, once=True
        ).alias("counts"),
    )
    counts = {name: F.col("counts")[name] for name in COUNT_COLUMNS}
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return unwrap_struct(
        with_counts,
        **counts,
        base_failed=(counts["n_words"] < MIN_WORDS) | is_repetitive,
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return `n_good` and `cutoffs`, a map from rule to maximum allowed ratio, for each labelled stratum.

    With the given `confidence`, the cutoffs reject at most a fraction `risk` of the good documents that
    pass the base rules, in every stratum. Subject to that bound, each rule gets the cutoff that maximizes
    bad minus good documents rejected, with ties going to the most lenient. A rule gets no cutoff if it
    has no net gain or there are too few labels to support one.

    `labels` has doc_id and quality (1 for good, 0 for bad). Duplicate labels resolve to the maximum,
    and nulls are ignored. All labelled rows are used. Nulls in `stratum_col` form their own stratum.
    """
    if not (0 < risk < 1 and 0 < confidence < 1):
        raise ValueError("risk and confidence lie strictly between 0 and 1")
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("good"))
    )
    with Scratch(metrics.sparkSession) as scratch:
        passing = metrics.filter("NOT base_failed").select(
            "doc_id", F.col(stratum_col).alias("stratum"), *COUNT_COLUMNS
        )
        holdout = join_dimension(scratch.keep(passing), valid_labels, "doc_id", "inner")
        ratios = holdout.select(
            "stratum",
            "good",
            F.posexplode(_rule_ratios()).alias("rule_no", "rule", "share"),
        )
        histogram = scratch.keep(
            ratios.groupBy("stratum", "rule_no", "rule", "share").agg(
                F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")
            )
        )
        n_strata = histogram.select("stratum").distinct().count()
        return materialize(
            _choose_cutoffs(histogram, risk, (1 - confidence) / max(n_strata, 1))
        )


def apply_rules(
    metrics: DataFrame, cutoffs: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Add `failed_rules` (rules whose cutoff is exceeded) and `kept` (passes all calibrated and base rules).

    A ratio equal to its cutoff passes. Only the base rules apply to strata without cutoffs.
    Duplicate rows are preserved and get the same result.
    """
    # Wrap the join key in a struct to make the join null-safe.
    keyed = wrap_in_struct(
        metrics,
        F.struct(F.col(stratum_col).alias("stratum")).alias("key"),
        _rule_ratios().alias("shares"),
    )
    joined = join_dimension(
        keyed, cutoffs.select(F.struct("stratum").alias("key"), "cutoffs"), "key"
    )
    failed_rules = F.map_keys(
        F.map_filter(
            "shares", lambda rule, ratio: ratio > F.try_element_at("cutoffs", rule)
        )
    )
    return unwrap_struct(
        joined,
        failed_rules=failed_rules,
        kept=~F.col("row.base_failed") & (F.size(failed_rules) == 0),
    )


def max_certified_blocks(n: int, risk: float, alpha: float) -> int:
    """Return the largest B such that P(Binomial(n, risk) < B) <= `alpha`."""
    # Probabilities more than 40 standard deviations from the mean underflow a double.
    half_width = 40 * math.sqrt(n * risk) + 40
    lower = max(int(n * risk - half_width), 0)
    upper = min(int(n * risk + half_width), n)
    log_pmf_lower = (
        math.lgamma(n + 1) - math.lgamma(lower + 1) - math.lgamma(n - lower + 1)
    )
    log_pmf_lower += lower * math.log(risk) + (n - lower) * math.log1p(-risk)
    counts = np.arange(lower, upper)
    log_pmf_ratios = np.log((n - counts) / (counts + 1) * risk / (1 - risk))
    cdf = np.cumsum(np.exp(np.cumsum(np.append(log_pmf_lower, log_pmf_ratios))))
    return lower + int(np.searchsorted(cdf, alpha, side="right"))


def _rule_ratios() -> Column:
    """Map each rule to its ratio, rounded up to three decimals so it has at most 1,001 candidate cutoffs."""
    pairs = (
        f"'{rule}', ceil(1000 * ({numer}) / greatest({denom}, 1)) / 1000"
        for rule, (numer, denom) in RULES.items()
    )
    return F.expr(f"map({', '.join(pairs)})")


def _choose_cutoffs(histogram: DataFrame, risk: float, alpha: float) -> DataFrame:
    @F.arrow_udf("bigint")
    def max_blocks_udf(sample_sizes: pa.Array) -> pa.Array:
        unique_sizes, inverse = np.unique(as_numpy(sample_sizes), return_inverse=True)
        return pa.array(
            [max_certified_blocks(int(n), risk, alpha) for n in unique_sizes],
            pa.int64(),
        ).take(inverse)

    rule_window = Window.partitionBy("stratum", "rule_no")
    above_cutoff_window = rule_window.orderBy(F.desc("share")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    candidates = histogram.withColumns(
        {
            "n_good": F.sum("good").over(rule_window),
            "lost": F.sum("good").over(above_cutoff_window),
            "gain": F.sum(F.col("bad") - F.col("good")).over(above_cutoff_window),
        }
    ).withColumn(
        "blocks", F.ceil((max_blocks_udf("n_good") - F.col("rule_no")) / len(RULES))
    )
    is_eligible = (F.col("lost") < F.col("blocks")) & (F.col("gain") > 0)
    best_cutoff = F.max(F.when(is_eligible, F.struct("gain", "share")))["share"]
    rule_cutoffs = candidates.groupBy("stratum", "n_good", "rule_no", "rule").agg(
        best_cutoff.alias("cutoff")
    )
    entries = F.collect_list(
        F.when(F.col("cutoff").isNotNull(), F.struct("rule", "cutoff"))
    )
    return rule_cutoffs.groupBy("stratum", "n_good").agg(
        F.map_from_entries(F.array_sort(entries)).alias("cutoffs")
    )


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts)
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim(lines.values, string.whitespace), "")
    text_indices = as_numpy(pc.list_parent_indices(lines).filter(has_word))
    _, first_occurrences = np.unique(
        _encode_pairs(text_indices, _dictionary_encode(lines.values.filter(has_word))),
        return_index=True,
    )
    n_lines = np.bincount(text_indices, minlength=len(texts))
    counts = {
        "n_words": np.bincount(words.owners, minlength=len(texts)),
        "word_chars": words.totals(as_numpy(pc.utf8_length(words.vocabulary))),
        "n_symbols": as_numpy(pc.count_substring_regex(texts, SYMBOLS)),
        "n_dup_lines": n_lines
        - np.bincount(text_indices[first_occurrences], minlength=len(texts)),
        "n_repeat_words": np.bincount(
            words.owners[_in_repeated_trigram(words)], minlength=len(texts)
        ),
        "n_lines": n_lines,
        "n_capital_words": words.totals(as_numpy(pc.utf8_is_upper(words.vocabulary))),
    }
    return pa.StructArray.from_arrays(
        [counts[name].astype(np.int64) for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _in_repeated_trigram(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words that are part of a trigram occurring more than once in the same text."""
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    prefix_ids = _encode_pairs(words.owners[starts], words.codes[starts])
    trigram_ids = _encode_pairs(
        prefix_ids, _encode_pairs(words.codes[starts + 1], words.codes[starts + 2])
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(words.codes), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask


def _encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _dictionary_encode(pa.array(first << 32 | second))


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    """Encode values as dense integer codes, one per distinct value."""
    return as_numpy(values.dictionary_encode().indices).astype(np.int64)
