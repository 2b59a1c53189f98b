"""Rule-based quality filtering for documents and their hosts.

If most of a host's documents fail the rules, the rest are unlikely to be worth keeping. Small
hosts can fail by chance, so each host's failure rate is first shrunk towards a beta prior fitted
to all hosts. Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    least,
    length,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    transform,
    try_parse_url,
    var_samp,
    xxhash64,
)

from tapewatch.llm.text import (
    WORD_PATTERN,
    document_key,
    to_keyed_rows,
    lines,
    empty_if_null,
    sliding_windows,
    words,
)
from tapewatch.operators.rows import alias_columns
from tapewatch.session import parallelism
from tapewatch.sources.storage import materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 3

# Lower and upper bounds on the prior's strength, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 10_000.0
_SALTS_PER_TASK = 4


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    Attributes:
        min_words: minimum number of words in a document.
        max_repeat_percent: maximum percentage of a document's words in repeated n-grams.
        min_host_standing: a host is rejected if its smoothed pass rate is below this fraction of
            the mean host pass rate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_host_standing: float = 0.5


class BetaPrior(NamedTuple):
    """Beta prior on host failure rates: its mean, and its strength as a document pseudo-count."""

    mean: float
    strength: float


def extract_domain(origin_col: Column | str) -> Column:
    """Extract a URL's lowercase host, without `www.`. A non-URL value is treated as a hostname."""
    host = coalesce(try_parse_url(origin_col, lit("HOST")), origin_col)
    return regexp_replace(lower(host), r"^www\.", "")


def evaluate_quality(
    documents: DataFrame,
    origin_col: str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute quality metrics and flag the documents to keep. `origin_col` holds a URL or hostname.

    Every row gets a result and counts towards its domain, even with a null or duplicate id. Empty
    text has all-zero metrics and fails. Documents with a null origin have no host failure rate and
    are evaluated on their own metrics only. Other columns are ignored.

    Returns `doc_id`, the metrics below, `base_failed`, `kept`, `domain`, `host_failure_rate`
    (smoothed) and `host_rejected`:

    - `n_words` and `word_chars`: the number of words and of code points in them.
    - `n_symbols`: characters among `#*$%&|<>`.
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line.
    - `n_repeat_words`: words in any trigram that occurs more than once in the text.
    """
    result_columns = (
        "base_failed",
        "kept",
        "domain",
        "host_failure_rate",
        "host_rejected",
    )
    return _apply_quality_rules(documents, origin_col, rules).select(
        "key.doc_id", *METRIC_COLUMNS, *result_columns
    )


def filter_by_quality(
    documents: DataFrame,
    origin_col: str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with all columns unchanged."""
    rejected_keys = (
        _apply_quality_rules(documents, origin_col, rules)
        .filter(~col("kept"))
        .select("key")
    )
    rows = to_keyed_rows(documents, document_key(origin_col))
    return rows.join(rejected_keys, "key", "left_anti").select("row.*")


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host `documents` and `failures` counts by the method of moments.

    Hosts are weighted equally so that a very large host cannot dominate. The prior gets stronger
    as more of the variance between host rates is explained by sampling noise.
    """
    rate = col("failures") / col("documents")
    moments = host_counts.agg(avg(rate), var_samp(rate), avg(1 / col("documents")))
    mean, variance, mean_inverse_count = (value or 0.0 for value in moments.first())
    max_variance = mean * (1 - mean)
    between_host_variance = variance - max_variance * mean_inverse_count
    if between_host_variance <= 0:
        return BetaPrior(mean, _STRONGEST_PRIOR)
    strength = max_variance * (1 - mean_inverse_count) / between_host_variance - 1
    return BetaPrior(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))


def _apply_quality_rules(
    documents: DataFrame, origin_col: str, rules: QualityRules
) -> DataFrame:
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    n_salts = _SALTS_PER_TASK * parallelism(documents.sparkSession)
    columns = alias_columns(
        key=document_key(origin_col),
        domain=extract_domain(origin_col),
        text=empty_if_null("text"),
    )
    metrics = materialize(
        _compute_text_metrics(documents.select(*columns), ["key", "domain"])
        .withColumn("base_failed", (col("n_words") < rules.min_words) | is_repetitive)
        .withColumn("salt", pmod(xxhash64("key"), lit(n_salts)))
    )

    # Salt domains to avoid skew, and replicate each domain's result across its salts for the join.
    buckets = metrics.filter(isnotnull("domain")).groupBy("domain", "salt")
    buckets = buckets.agg(
        *alias_columns(documents=count("*"), failures=count_if("base_failed"))
    )
    host_counts = buckets.groupBy("domain").agg(
        *alias_columns(documents=F.sum("documents"), failures=F.sum("failures")),
        collect_list("salt").alias("salts"),
    )
    prior = fit_prior(host_counts)
    smoothed_rate = (col("failures") + prior.mean * prior.strength) / (
        col("documents") + prior.strength
    )
    is_rejected = 1 - smoothed_rate < rules.min_host_standing * (1 - prior.mean)
    host_results = host_counts.select(
        "domain",
        *alias_columns(
            salt=explode("salts"),
            host_failure_rate=smoothed_rate,
            host_rejected=is_rejected,
        ),
    )
    return (
        metrics.join(host_results, ["domain", "salt"], "left")
        .fillna({"host_rejected": False})
        .withColumn("kept", ~col("base_failed") & ~col("host_rejected"))
    )


def _compute_text_metrics(rows: DataFrame, passthrough_columns: list[str]) -> DataFrame:
    """Replace `text` with its metrics, computed within each row in O(n log n) for n words.

    Each array gets its own projection, because a lambda would recompute it for every element.
    """
    tokenized = rows.select(
        *passthrough_columns,
        words("text").alias("words"),
        F.filter(lines("text"), lambda line: line.rlike(WORD_PATTERN)).alias("lines"),
        regexp_count("text", lit(_SYMBOL_PATTERN)).alias("n_symbols"),
    )
    with_ngrams = tokenized.select(
        *passthrough_columns,
        size("words").alias("n_words"),
        length(concat_ws("", "words")).alias("word_chars"),
        "n_symbols",
        (size("lines") - size(array_distinct("lines"))).alias("n_dup_lines"),
        sliding_windows(col("words"), _REPEAT_NGRAM_SIZE).alias("window"),
    )

    positions = F.slice(sequence(lit(0), size("window")), 1, size("window")).alias(
        "place"
    )
    with_sorted_ngrams = with_ngrams.withColumn(
        "sorted", sort_array(arrays_zip("window", positions))
    )

    def equals_neighbour(entry: Column, i: Column) -> Column:
        previous, following = (
            get("sorted", i + offset)["window"] for offset in (-1, 1)
        )
        return (entry["window"] == previous) | (entry["window"] == following)

    def count_newly_covered_words(start: Column, i: Column) -> Column:
        return least(start - get("starts", i - 1), lit(_REPEAT_NGRAM_SIZE))

    repeat_starts = sort_array(F.filter("sorted", equals_neighbour)["place"])
    n_repeat_words = aggregate(
        transform("starts", count_newly_covered_words), lit(0), lambda acc, x: acc + x
    )
    metrics = with_sorted_ngrams.withColumn("starts", repeat_starts).withColumn(
        "n_repeat_words", n_repeat_words
    )
    return metrics.select(
        *passthrough_columns, *(col(name).cast("bigint") for name in METRIC_COLUMNS)
    )
