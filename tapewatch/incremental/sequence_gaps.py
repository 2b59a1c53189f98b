"""Incremental tracking of sequence number gaps that are awaiting a resend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from tapewatch.functions.times import utc_date
from tapewatch.operators.decode import read_messages
from tapewatch.operators.ordered import add_window_columns
from tapewatch.operators.rows import alias_columns
from tapewatch.sources.batch_tables import KeyedTable
from tapewatch.sources.storage import cached

_SENDER_DAY_COLUMNS = ["fixlog_session", "sender", "log_date"]
_KEY_COLUMNS = [*_SENDER_DAY_COLUMNS, "first_missing"]
_SCHEMA = "fixlog_session string, sender string, log_date date, first_missing bigint, last_missing bigint"

# Sentinels just outside the range of an 18-digit number. The table also stores the two open-ended
# ranges that extend to them, which encode the minimum and maximum sequence number seen.
_LOWER_SENTINEL = -1
_UPPER_SENTINEL = 10**18


def _explode_deltas(df: DataFrame, *deltas: tuple[Column, Column | int]) -> DataFrame:
    """Explode each row into deltas: the occurrence count changes by `step` from `number` onward."""
    structs = [
        struct(*alias_columns(number=n, step=lit(delta).cast("bigint")))
        for n, delta in deltas
    ]
    return df.select(*_SENDER_DAY_COLUMNS, inline(array(*structs)))


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy(*_SENDER_DAY_COLUMNS, "number").agg(
        F.sum("step").alias("step")
    )
    return totals.filter(col("step") != 0)


def _find_missing_ranges(boundaries: DataFrame) -> DataFrame:
    """Return the ranges where the running sum of the deltas is zero."""
    running_totals = add_window_columns(
        boundaries,
        _SENDER_DAY_COLUMNS,
        ["number"],
        sums={"sightings": col("step")},
        previous={"edge_before": col("number")},
        stored=True,
    )
    return running_totals.filter(col("sightings") == col("step")).select(
        *_SENDER_DAY_COLUMNS,
        coalesce("edge_before", lit(_LOWER_SENTINEL)).alias("first_missing"),
        (col("number") - 1).alias("last_missing"),
    )


class SequenceGapTable:
    """Tracks the gaps between received sequence numbers per session, sender and log date.

    Received messages are modelled as a step function of the sequence number: each adds +1 at its
    own number and -1 at the next. The deltas of consecutive messages cancel during aggregation,
    so only gap boundaries are sorted, and a gap of any width takes just two rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _SCHEMA, _KEY_COLUMNS)

    def read(self) -> DataFrame:
        """Return the open gaps, with the count of `missing` sequence numbers in each."""
        first = col("first_missing")
        last = col("last_missing")
        gaps = self._table.read().filter(
            (first > _LOWER_SENTINEL) & (last < _UPPER_SENTINEL)
        )
        return gaps.withColumn("missing", last - first + 1)

    def apply(self, envelopes: DataFrame, batch_id: int) -> None:
        """Merge a batch of envelopes, opening, splitting, shrinking and closing gaps as needed."""
        first = col("first_missing")
        last = col("last_missing")
        seq = col("seq")
        messages = read_messages(
            envelopes, required=["fixlog_session", "sender", "seq"], distinct=False
        ).withColumn("log_date", utc_date(col("ms")))
        # The final +1 has no matching -1; it closes the range above the maximum sequence number.
        message_deltas = _explode_deltas(
            messages, (seq, 1), (seq + 1, -1), (lit(_UPPER_SENTINEL + 1), 1)
        )
        with cached(_sum_deltas(message_deltas)) as batch_deltas:
            stored_gaps = self._table.read(
                before=batch_id,
                matching=batch_deltas.select(*_SENDER_DAY_COLUMNS).distinct(),
            )
            stored_deltas = _explode_deltas(
                stored_gaps,
                (first, -(first > _LOWER_SENTINEL).cast("int")),
                (last + 1, 1),
            )
            with cached(
                _sum_deltas(stored_deltas.unionByName(batch_deltas))
            ) as boundaries:
                previous_gaps = stored_gaps.withColumnRenamed("last_missing", "was")
                joined = _find_missing_ranges(boundaries).join(
                    previous_gaps, _KEY_COLUMNS, "full"
                )
                changes = joined.filter(~last.eqNullSafe(col("was")))
                self._table.upsert(changes, batch_id, deleted=last.isNull())
