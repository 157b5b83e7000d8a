"""Document-level and host-level quality filters.

Rule failures are counted per host. A beta prior, fitted to all hosts by the method of moments, shrinks each
host's failure rate toward the corpus mean, more strongly for hosts with fewer documents. A small host is
therefore not rejected for a few bad documents, while a mostly low-quality host has all its documents rejected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swellmark.llm.columns import NON_SPACE, let_bind, text_or_empty, split_words
from swellmark.operators.partitioning import skew_aware_join
from swellmark.workspace import materialize

WINDOW_WORDS = 8
SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document and host quality checks."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.25
    max_duplicate_line_share: float = 0.5
    max_host_failure_rate: float = 0.5
    min_prior_documents: float = 2.0


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host without a leading ``www.`` or ``m.``, or null if it has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )


def compute_text_metrics(docs: DataFrame, host: str | Column) -> DataFrame:
    """Return ``doc_id``, ``host`` and the metrics used by the quality rules, computed per row from ``text``.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the
    words covered by any 8-gram that occurs more than once.
    """
    lines = F.filter(F.split(text_or_empty(), "\n"), lambda line: line.rlike(NON_SPACE))
    tokenized_docs = docs.select(
        "doc_id",
        (F.col(host) if isinstance(host, str) else host).cast("string").alias("host"),
        split_words(text_or_empty()).alias("words"),
        lines.alias("lines"),
        F.regexp_count(text_or_empty(), F.lit(SYMBOLS)).alias("n_symbols"),
    ).withColumn("windows", _word_windows(F.col("words")))
    has_repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(
            has_repeats, _count_repeated_window_words(F.col("windows"))
        ).otherwise(0),
    }
    return tokenized_docs.select(
        "doc_id",
        "host",
        *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def evaluate_host_quality(
    flagged_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``host, failed`` rows into per-host counts, a smoothed ``host_failure_rate`` and ``host_kept``.

    Rows with a null host are excluded when fitting the prior. They get its mean and are never rejected as a group.
    """
    counts = F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed")
    host_counts = materialize(flagged_docs.groupBy("host").agg(*counts))
    prior_mean, prior_strength = _fit_beta_prior(
        host_counts.filter(F.col("host").isNotNull())
    )
    prior_strength = max(prior_strength, rules.min_prior_documents)
    posterior_mean = (F.col("n_failed") + prior_mean * prior_strength) / (
        F.col("n_docs") + prior_strength
    )
    return host_counts.withColumns(
        {
            "host_failure_rate": F.when(F.col("host").isNull(), prior_mean).otherwise(
                posterior_mean
            ),
            "host_kept": F.col("host").isNull()
            | (posterior_mean <= rules.max_host_failure_rate),
        }
    )


def evaluate_document_quality(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``compute_text_metrics`` output, its document and host quality results, and a ``kept`` flag.

    ``base_failed`` flags texts that are too short or too repetitive; ``failed`` also flags those with too many
    symbols or duplicate lines. A document is kept if neither it nor its host fails. Values exactly at a threshold
    pass. Null text is treated as empty, duplicate rows are counted separately, and other columns are ignored.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_many_symbols = F.col("n_symbols") > rules.max_symbols_per_word * n_words
    too_many_dup_lines = F.col("n_dup_lines") > rules.max_duplicate_line_share * F.col(
        "n_lines"
    )
    flagged_docs = materialize(compute_text_metrics(docs, host)).withColumns(
        {
            "base_failed": base_failed,
            "failed": base_failed | too_many_symbols | too_many_dup_lines,
        }
    )
    join_key = F.to_json(F.struct("host")).alias("host_key")
    host_quality = evaluate_host_quality(flagged_docs, rules).select(
        join_key, "host_failure_rate", "host_kept"
    )
    return (
        skew_aware_join(
            flagged_docs.select("*", join_key), host_quality, ["host_key"], "doc_id"
        )
        .drop("host_key")
        .withColumn("kept", ~F.col("failed") & F.col("host_kept"))
    )


def _fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Return the prior's mean and strength in pseudo-documents. Strength is high if hosts differ only by chance."""
    n = F.col("n_docs").cast("double")
    failed = F.col("n_failed").cast("double")
    moments = host_counts.select(
        F.count("*"), F.sum(n), F.sum(n * n), F.sum(failed), F.sum(failed * failed / n)
    )
    n_hosts, n_docs, squared_docs, n_failed, squared_failures = moments.first()
    if not n_hosts:
        return 0.0, 0.0
    mean = n_failed / n_docs
    variance = mean * (1 - mean)
    overdispersion = squared_failures - n_failed * mean - (n_hosts - 1) * variance
    max_overdispersion = variance * (n_docs - squared_docs / n_docs - (n_hosts - 1))
    return mean, (
        min(max_overdispersion / overdispersion - 1, n_docs)
        if overdispersion > 1e-9
        else n_docs
    )


def _word_windows(words: Column) -> Column:
    """Return each word n-gram as a string. Zipping shifted slices avoids a lambda, which would not use codegen."""
    n_ngrams = F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0))
    return F.arrays_zip(
        *(F.slice(words, shift + 1, n_ngrams) for shift in range(WINDOW_WORDS))
    ).cast("array<string>")


def _count_repeated_window_words(ngrams: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicate n-grams adjacent."""

    def find_repeated_starts(entries: Column) -> Column:
        def is_repeated(entry: Column, i: Column) -> Column:
            return (entry.window == F.get(entries, i - 1).window) | (
                entry.window == F.get(entries, i + 1).window
            )

        return F.sort_array(F.filter(entries, is_repeated).start)

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, n: acc + n)

    indexed_ngrams = F.transform(
        ngrams,
        lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
    )
    return let_bind(
        let_bind(F.sort_array(indexed_ngrams), find_repeated_starts),
        count_covered_words,
    )
