"""Rule-based quality filtering for documents and their source hosts.

If most of a host's documents fail the quality rules, its other documents are rejected too. Each
host's failure rate is first shrunk towards the mean across hosts, so that a small site is not
rejected because of a few bad pages. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickboard.functions.rows import violated_rules
from tickboard.llm.frames import doc_id, materialize, document_struct, sanitize_text
from tickboard.operators.joins import lookup_join

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

# Captures the host of a URL or hostname: after any scheme, userinfo and "www.", up to a port or path.
_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality and per-host failure rates."""

    min_words: int = 50
    max_repeated_word_percent: int = 50
    max_repeated_line_percent: int = 50
    max_symbols_per_100_words: int = 25
    max_capital_percent: int = 60
    max_host_failure_rate: float = 0.5
    host_margin_deviations: float = 2.0
    max_prior_documents: float = 1000.0

    def conditions(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over the :func:`text_signals` fields."""

        def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
            return 100 * F.col(count_col) > percent * F.col(total_col)

        return {
            "too_short": F.col("n_words") < self.min_words,
            "repeated_words": exceeds_percent(
                "n_repeat_words", self.max_repeated_word_percent, "n_words"
            ),
            "repeated_lines": exceeds_percent(
                "n_dup_lines", self.max_repeated_line_percent, "n_lines"
            ),
            "symbols": exceeds_percent(
                "n_symbols", self.max_symbols_per_100_words, "n_words"
            ),
            "shouting": exceeds_percent(
                "n_capitals", self.max_capital_percent, "word_chars"
            ),
        }


def evaluate_document_quality(
    documents: DataFrame,
    source_col: str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each document's quality signals, failed rules, host status and ``kept`` flag.

    ``source_col`` names a column of URLs or hostnames. A document is ``kept`` if it passes every
    rule and its host is not rejected (see :func:`evaluate_host_quality`).

    Returns one row per input row, so duplicate rows, duplicate ids and null ids are all counted.
    Null text is treated as empty and fails as too short. Texts are processed without truncation in
    ``O(n log n)`` time. A document with a null or blank source has no host, so only document-level
    rules apply. Other columns are ignored, and empty input produces an empty result.
    """
    return _evaluate_quality(documents, doc_id(), source_col, rules)


def filter_by_quality(
    documents: DataFrame,
    source_col: str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows kept by :func:`evaluate_document_quality`, with all columns unchanged."""
    return (
        _evaluate_quality(documents, document_struct(), source_col, rules)
        .filter("kept")
        .select("document.*")
    )


def evaluate_host_quality(
    evaluated_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``failed_rules`` by ``host`` into counts, a failure rate and a rejection flag.

    ``host_failure_rate`` is the posterior mean under a beta prior fitted to all hosts. A host is
    rejected if this rate exceeds both ``max_host_failure_rate`` and the mean across hosts by more
    than ``host_margin_deviations`` posterior standard deviations. If the input has only one host,
    it is therefore never rejected.
    """
    rule_failure_counts = [
        F.count_if(F.array_contains("failed_rules", name)).alias(name)
        for name in rules.conditions()
    ]
    by_host = evaluated_docs.filter(F.col("host").isNotNull()).groupBy("host")
    host_counts = materialize(
        by_host.agg(
            F.count("*").alias("n_documents"),
            F.count_if(F.size("failed_rules") > 0).alias("n_failed"),
            F.struct(*rule_failure_counts).alias("n_failed_by_rule"),
        ),
        "host-counts",
    )
    prior_mean, prior_weight = fit_beta_prior(host_counts, rules.max_prior_documents)
    posterior_weight = F.col("n_documents") + prior_weight
    rate = (F.col("n_failed") + prior_mean * prior_weight) / posterior_weight
    margin = rules.host_margin_deviations * F.sqrt(
        rate * (1 - rate) / (posterior_weight + 1)
    )
    is_rejected = rate - margin > max(rules.max_host_failure_rate, prior_mean)
    return host_counts.withColumns(
        {"host_failure_rate": rate, "host_rejected": is_rejected}
    )


def fit_beta_prior(host_counts: DataFrame, max_weight: float) -> tuple[float, float]:
    """Fit a beta prior to host failure rates and return its mean and weight (alpha + beta).

    Uses the method of moments, subtracting sampling variance from the observed variance. Hosts are
    weighted equally so that a large host cannot dominate the prior. The weight is measured in
    documents, and is ``max_weight`` if sampling noise explains all variation between hosts.
    """
    rate = F.col("n_failed") / F.col("n_documents")
    moments = F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_documents"))
    mean, variance, noise_fraction = host_counts.agg(
        *map(F.zeroifnull, moments)
    ).first()
    max_variance = mean * (1 - mean)
    between_host_variance = variance - max_variance * noise_fraction
    if between_host_variance <= 0 or noise_fraction == 1:
        return mean, max_weight
    return mean, min(
        max(max_variance * (1 - noise_fraction) / between_host_variance - 1, 1.0),
        max_weight,
    )


def extract_host(source: Column) -> Column:
    """Extract the lowercase host, without ``www.``, from a URL or hostname; null if absent."""
    return F.nullif(
        F.rtrim(F.regexp_extract(F.lower(source), _HOST, 1), F.lit(". ")), F.lit("")
    )


def text_signals(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules. Words split on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_lines`` counts non-blank lines, ``n_dup_lines``
    counts those that duplicate an earlier line, and ``n_repeat_words`` counts words covered by a
    trigram that occurs more than once.
    """

    def build_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return _let(
        all_words,
        lambda words: _let(nonblank_lines, lambda lines: build_signals(words, lines)),
    )


def _evaluate_quality(
    documents: DataFrame, passthrough: Column, source_col: str, rules: QualityRules
) -> DataFrame:
    host = extract_host(F.col(source_col).cast("string")).alias("host")
    signals = F.inline(F.array(text_signals(sanitize_text())))
    doc_signals = materialize(
        documents.select(passthrough, host, signals), "quality-signals"
    )
    evaluated_docs = doc_signals.withColumn(
        "failed_rules", violated_rules(rules.conditions())
    )
    host_quality = evaluate_host_quality(evaluated_docs, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    is_rejected = F.coalesce("host_rejected", F.lit(False))
    return lookup_join(evaluated_docs, host_quality, ["host"]).select(
        *evaluated_docs.columns,
        "host_failure_rate",
        is_rejected.alias("host_rejected"),
        ((F.size("failed_rules") == 0) & ~is_rejected).alias("kept"),
    )


def _count_repeated_ngram_words(words: Column, n: int = 3) -> Column:
    """Count words in repeated n-grams, using sorted hashes as a cheap prefilter for exact matching."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(n)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    packed_hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - n), pack_hash_and_start
    )
    candidates = _find_duplicates(
        packed_hashes, lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _find_duplicates(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    positions = F.transform(
        duplicates, lambda ngram: F.sequence(ngram.start, ngram.start + n - 1)
    )
    return F.when(
        F.size(words) > n, F.size(F.array_distinct(F.flatten(positions)))
    ).otherwise(0)


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate ``key``. Sorting the items must also order them by key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def has_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, has_duplicate)

    return _let(F.sort_array(items), filter_duplicates)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element re-evaluation inside lambdas."""
    return F.transform(F.array(value), body)[0]
