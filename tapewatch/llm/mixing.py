"""Mix sources to target weights, with a cap on the number of epochs per source.

Each source is allocated a share of the word budget by weight. A source that would need more than
`max_epochs` epochs is capped, and its shortfall is redistributed to the others by weight until no
target exceeds its cap. Every document is then included once per full epoch of its source, and the
final partial epoch samples documents in a seeded order until the target is met.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tapewatch.functions.numbers import zero_if_null
from tapewatch.llm.text import count_words
from tapewatch.operators.ordered import add_row_numbers
from tapewatch.operators.rows import alias_columns
from tapewatch.sources.storage import materialize

# Minimum stratum size when splitting a source, as a fraction of all documents and as a count.
_STRATUM_SHARE = 1 / 65_536
_STRATUM_DOCUMENTS = 128


@dataclass(frozen=True)
class MixRule:
    """Size and sampling settings for a mix.

    Attributes:
        budget: total number of words to sample; defaults to the word count of the input.
        max_epochs: maximum number of passes over any source.
        seed: random seed for sampling the partial epoch.
    """

    budget: int | None = None
    max_epochs: float = 3
    seed: int = 0


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, ordered by code point with nulls last."""
    sources = documents.select("source").distinct().withColumn("key", _source_key())
    index = (col("number") - 1) % len(weights)
    weight = get(lit([float(weight) for weight in weights]), index.cast("int"))
    return add_row_numbers(sources, [], ["key"], "number").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    documents: DataFrame, weights: DataFrame, rule: MixRule = MixRule()
) -> DataFrame:
    """Compute each document's number of copies in the mix. `weights` has `source` and `weight`.

    Documents are never split, so a source misses its target by at most half a document. The result
    depends only on the rows and the seed. Every row counts as a document, even with a null or
    duplicate id, and null is treated as a regular source. Sources with no words or no positive
    weight contribute nothing. If all others reach their cap, part of the budget is left unused.
    Other columns are ignored.

    Returns `doc_id`, `size` in words, `source_size`, the source's `target`, the words `taken`,
    the number of `copies`, and `source`.
    """
    sampled_words = (col("copies") * col("size")).alias("taken")
    plan = _build_mix_plan(documents, weights, rule, struct("doc_id", "source"))
    columns = ("size", "source_size", "target", sampled_words, "copies")
    return plan.select("row.doc_id", *columns, "row.source")


def mix_documents(
    documents: DataFrame, weights: DataFrame, rule: MixRule = MixRule()
) -> DataFrame:
    """Replicate each row according to `plan_mix`, leaving its columns unchanged.

    Each partition is sorted by a seeded hash to interleave sources and spread out copies.
    """
    plan = _build_mix_plan(documents, weights, rule, struct("*")).filter(
        col("copies") > 0
    )
    copy_number = explode(sequence(lit(1), "copies")).alias("copy")
    replicated = plan.select("row", "draw", copy_number)
    return replicated.sortWithinPartitions(xxhash64("draw", "copy")).select("row.*")


def allocate_targets(sources: DataFrame, rule: MixRule) -> DataFrame:
    """Add `target` to a materialized table with each source's `source_size` and `weight`."""
    cap = rule.max_epochs * col("source_size")
    weight = col("weight")
    budget = F.sum("source_size") if rule.budget is None else lit(rule.budget)
    scale = 0.0
    while True:
        is_capped = cap < scale * weight
        remaining_budget = budget - zero_if_null(F.sum(when(is_capped, cap)))
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn(
                "target", least(cap.cast("double"), scale * weight)
            )
        scale = next_scale


def _source_key() -> Column:
    """Build a non-null join key from `source`. The null source sorts last."""
    return struct(isnull("source"), "source").cast(
        "struct<missing: boolean, source: string>"
    )


def _with_strata(rows: DataFrame) -> DataFrame:
    """Add `stratum` by range of `draw`, which is uniform and so splits large sources evenly."""
    rows_per_stratum = max(rows.count() * _STRATUM_SHARE, _STRATUM_DOCUMENTS)
    strata_counts = rows.groupBy("key").agg(
        floor(count("*") / rows_per_stratum).alias("strata")
    )
    # At most 65,536 sources can each exceed `_STRATUM_SHARE`, which bounds the broadcast size.
    large_sources = broadcast(strata_counts.filter(col("strata") > 1))
    stratum = shiftright(shiftright("draw", 31) * zero_if_null("strata"), 32)
    return (
        rows.join(large_sources, "key", "left")
        .withColumn("stratum", stratum)
        .drop("strata")
    )


def _build_mix_plan(
    documents: DataFrame, weights: DataFrame, rule: MixRule, row: Column
) -> DataFrame:
    sample_hash = shiftrightunsigned(xxhash64(lit(rule.seed), "doc_id", "text"), 1)
    columns = alias_columns(
        row=row, key=_source_key(), size=count_words("text"), draw=sample_hash
    )
    rows = _with_strata(documents.select(*columns))
    strata = materialize(
        rows.groupBy("key", "stratum").agg(F.sum("size").alias("stratum_size"))
    )

    source_weights = weights.groupBy(_source_key().alias("key")).agg(
        F.sum("weight").alias("weight")
    )
    source_sizes = strata.groupBy("key").agg(F.sum("stratum_size").alias("source_size"))
    weight = greatest(col("weight").cast("double"), lit(0.0))
    sources = materialize(
        source_sizes.join(source_weights, "key", "left").withColumn("weight", weight)
    )

    source_window = Window.partitionBy("key").orderBy("stratum")
    preceding_window = source_window.rowsBetween(Window.unboundedPreceding, -1)
    strata = strata.withColumn(
        "before", zero_if_null(F.sum("stratum_size").over(preceding_window))
    )
    strata = strata.join(allocate_targets(sources, rule), "key")

    full_epochs = zero_if_null(floor(try_divide("target", "source_size")))
    remaining_budget = col("target") - full_epochs * col("source_size") - col("before")
    sampled = _sample_partial_epoch(
        rows.join(strata, ["key", "stratum"]).withColumn("room", remaining_budget)
    )
    return sampled.withColumn("copies", full_epochs + col("picked").cast("bigint"))


def _sample_partial_epoch(rows: DataFrame) -> DataFrame:
    """Flag documents as `picked` to fill the word budget (`room`) left by earlier strata.

    The first pass stops at a document that exceeds the budget. The second continues with those
    that still fit, and the third also accepts one whose overshoot is less than the gap it fills.
    """
    stratum_window = Window.partitionBy("key", "stratum").orderBy("draw")
    running_window = stratum_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = stratum_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size, budget = col("size"), col("room")
    rows = rows.withColumn("picked", lit(False))
    for is_eligible, overshoot in [
        (lit(True), 0),
        (size <= budget, 0),
        (size < 2 * budget, size / 2),
    ]:
        is_candidate = ~col("picked") & (budget > 0) & is_eligible
        running_total = F.sum(when(is_candidate, size)).over(running_window)
        rows = rows.withColumn(
            "fits", is_candidate & (running_total <= budget + overshoot)
        )
        remaining_budget = budget - zero_if_null(
            F.sum(when(col("fits"), size)).over(full_window)
        )
        rows = rows.withColumns(
            {"room": remaining_budget, "picked": col("picked") | col("fits")}
        )
    return rows
