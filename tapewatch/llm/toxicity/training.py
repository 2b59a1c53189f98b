"""Train the toxicity model on labelled documents: extend the vocabulary, then fit the weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    broadcast,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    inline,
    left,
    lit,
    log,
    lower,
    regexp_extract_all,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tapewatch.llm.text import empty_if_null, sliding_windows
from tapewatch.llm.toxicity.lexicon import KNOWN_TOKENS, STEM_LENGTHS, STEM_MARK
from tapewatch.llm.toxicity.scoring import TERM_WEIGHT, ToxicityModel, match_clauses
from tapewatch.llm.toxicity.weights import fit_weights
from tapewatch.operators.rows import alias_columns
from tapewatch.sources.storage import materialize, scratch_scope

_COPY_SHINGLE_WORDS, _COPY_SIGNATURES = 5, 3
_MIN_TOXIC_RATIO = 0.6


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 2_000,
    min_evidence: float = 10.0,
) -> ToxicityModel:
    """Learn new toxic terms and fit all weights from documents with a binary `toxic` label.

    Labels with a null `doc_id` or `toxic` are ignored. A document with multiple labels is toxic
    if any of them is. Returns the default model unless both classes are present.

    Args:
        max_examples: Maximum number of labelled documents to train on, sampled by id hash.
            Bounds the broadcast size and the data collected to the driver to fit the weights.
        max_terms: Maximum number of words and stems to add to the lexicon.
        min_evidence: Minimum log-likelihood ratio in favour of the toxic class for a new term.
    """
    toxic = F.max(col("toxic").cast("boolean")).alias("toxic")
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(toxic)
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    with scratch_scope(documents.sparkSession):
        texts = documents.select("doc_id", empty_if_null("text").alias("text"))
        examples = materialize(texts.join(broadcast(sample), "doc_id"))
        class_counts = dict(
            examples.groupBy("toxic").agg(count_distinct("doc_id")).collect()
        )
        if len(class_counts) < 2:
            return ToxicityModel()
        terms = _select_predictive_terms(examples, max_terms, min_evidence)
        initial_model = ToxicityModel(dict.fromkeys(terms, TERM_WEIGHT))
        clauses = examples.select(
            "doc_id", "toxic", inline(match_clauses("text", initial_model))
        )
        pattern = array_join("pattern", " ").alias("pattern")
        occurrences = clauses.select(
            "doc_id", "toxic", pattern, explode("terms").alias("term")
        )
        matches = occurrences.groupBy(*occurrences.columns).count().toArrow()
    sort_keys = [(name, "ascending") for name in ("doc_id", "pattern", "term")]
    return fit_weights(
        initial_model,
        matches.sort_by(sort_keys),
        class_counts[True],
        class_counts[False],
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates using MinHash, so their shared rare words do not look predictive."""
    shingles = sliding_windows(col("words"), _COPY_SHINGLE_WORDS)

    def minhash_signature(seed: int) -> Column:
        min_hash = array_min(
            transform(shingles, lambda shingle: xxhash64(lit(seed), shingle))
        )
        return coalesce(min_hash, xxhash64("words"))

    for seed in range(_COPY_SIGNATURES):
        row_number = F.row_number().over(
            Window.partitionBy("signature").orderBy("doc_id")
        )
        ranked = examples.withColumn("signature", minhash_signature(seed)).withColumn(
            "place", row_number
        )
        examples = ranked.filter(col("place") == 1).drop("signature", "place")
    return examples


def _term_count_aggregates() -> list[Column]:
    """Return aggregates for a term's toxic and total document counts and min/max toxic `doc_id`."""
    return alias_columns(
        hits=F.sum("hits"), uses=F.sum("uses"), first=F.min("first"), last=F.max("last")
    )


def _find_branching_stems(word_counts: DataFrame) -> DataFrame:
    """Return counts for stems that remain mostly toxic after excluding their top branch.

    The top branch is the next letter with the most toxic hits. Excluding it filters out stems
    that only look toxic because of a longer term, such as `wor` because of `worthless`.
    """
    length = explode(lit(list(STEM_LENGTHS))).alias("length")
    stem = concat(left("term", "length"), lit(STEM_MARK)).alias("term")
    other_hits, other_uses = (
        col(name) - col("best")[name] for name in ("hits", "uses")
    )
    return (
        word_counts.select("*", length)
        .filter(F.length("term") >= col("length"))
        .groupBy(stem, substring("term", col("length") + 1, 1))
        .agg(*_term_count_aggregates())
        .groupBy("term")
        .agg(*_term_count_aggregates(), F.max(struct("hits", "uses")).alias("best"))
        .filter((other_hits > 1) & (other_hits > _MIN_TOXIC_RATIO * other_uses))
        .drop("best")
    )


def _select_predictive_terms(
    examples: DataFrame, max_terms: int, min_evidence: float
) -> list[str]:
    """Return words and stems overrepresented in toxic documents, ranked by log-likelihood ratio."""
    words = regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0)
    tokenized = examples.select("doc_id", "toxic", words.alias("words"))
    corpus = _deduplicate_examples(tokenized.filter("toxic")).unionByName(
        tokenized.filter("NOT toxic")
    )
    occurrences = corpus.select(
        explode(array_distinct("words")).alias("term"),
        col("toxic").cast("bigint").alias("hits"),
        lit(1).alias("uses"),
        *(when(col("toxic"), col("doc_id")).alias(name) for name in ("first", "last")),
    )
    word_counts = materialize(
        occurrences.groupBy("term").agg(*_term_count_aggregates())
    )
    base_rate = word_counts.agg(try_divide(F.sum("hits"), F.sum("uses"))).first()[0]
    if not base_rate or base_rate == 1:
        return []

    def llr_component(count: Column, expected_rate: float) -> Column:
        return when(
            count > 0, count * log(count / (col("uses") * expected_rate))
        ).otherwise(0)

    toxic_count = col("hits")
    clean_count = col("uses") - col("hits")
    llr = llr_component(toxic_count, base_rate) + llr_component(
        clean_count, 1 - base_rate
    )
    predictive_terms = word_counts.unionByName(
        _find_branching_stems(word_counts)
    ).filter(
        ~col("term").isin(*KNOWN_TOKENS)
        & (col("first") < col("last"))
        & (toxic_count > max(_MIN_TOXIC_RATIO, base_rate) * col("uses"))
        & (llr >= min_evidence)
    )
    return [
        row.term for row in predictive_terms.orderBy(llr.desc(), "term").take(max_terms)
    ]
