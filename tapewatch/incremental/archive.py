"""Message archive, deduplicated across all sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, first, isnull, lit, struct, when

from tapewatch.functions.times import utc_date
from tapewatch.operators.envelopes import (
    is_complete,
    log_ms,
    message_digest,
    parse_records,
    split_log_line,
)
from tapewatch.schemas import ENVELOPE, ENVELOPE_FIELDS
from tapewatch.sources.batch_tables import (
    AppendTable,
    collect_log_dates,
    log_date_filter,
)

_SCHEMA = f"{ENVELOPE}, origin string, reason string, digest binary, outcome string, log_date date"

# Each task writes one file per date, so long backfills are rebalanced first to avoid small files.
_MAX_DATES_PER_TASK = 32


class MessageArchive:
    """Archive of messages partitioned by log date, with a quarantine for invalid rows.

    Merges insert only new rows and commit atomically, so it is safe to rerun a merge whether it
    was interrupted or completed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(spark, path, _SCHEMA, ["outcome", "log_date"])

    def read(self) -> DataFrame:
        """Return each valid message with its `log_date` and `origin` (its first source)."""
        messages = self._table.read().filter(col("outcome") == "clean")
        return messages.select(*ENVELOPE_FIELDS, "log_date", "origin")

    def quarantine(self) -> DataFrame:
        """Return the distinct quarantined rows with their `origin` and `reason`."""
        quarantined = self._table.read().filter(col("outcome") == "quarantine")
        return quarantined.select(*ENVELOPE_FIELDS, "origin", "reason")

    def merge_envelopes(self, envelopes: DataFrame, origin: str = "stream") -> None:
        """Merge envelopes that have all three fields and a valid log time; quarantine the rest."""
        self._merge(envelopes.withColumn("malformed", lit(False)), origin)

    def merge_lines(self, lines: DataFrame, origin: str = "files") -> None:
        """Parse raw log lines and merge their messages."""
        self.merge_envelopes(split_log_line(lines), origin)

    def merge_records(self, records: DataFrame, origin: str = "records") -> None:
        """Parse and merge JSON records. Malformed payloads are quarantined in `fixlog_message`."""
        parsed = parse_records(records.select("payload"))
        is_malformed = col("status") == "malformed"
        message = when(is_malformed, col("payload")).otherwise(col("fixlog_message"))
        self._merge(
            parsed.withColumns({"malformed": is_malformed, "fixlog_message": message}),
            origin,
        )

    def _merge(self, envelopes: DataFrame, origin: str) -> None:
        quarantine_reason = (
            when(col("malformed"), "malformed")
            .when(~is_complete(), "missing_piece")
            .when(col("log_date").isNull(), "bad_time")
        )
        dated_envelopes = envelopes.withColumn("log_date", utc_date(log_ms()))
        candidates = dated_envelopes.select(
            message_digest().alias("digest"),
            struct(
                *ENVELOPE_FIELDS, "log_date", quarantine_reason.alias("reason")
            ).alias("offered"),
        )
        dates = collect_log_dates(dated_envelopes)
        last_batch = self._table.last_batch()
        if last_batch is not None:
            existing_rows = self._table.read().filter(
                log_date_filter(dates) | col("log_date").isNull()
            )
            candidates = candidates.unionByName(
                existing_rows.select("digest"), allowMissingColumns=True
            )
        # A single aggregation deduplicates the input and drops rows that are already archived.
        new_rows = (
            candidates.groupBy("digest")
            .agg(
                first("offered").alias("offered"),
                bool_or(isnull("offered")).alias("held"),
            )
            .filter(~col("held"))
            .select("offered.*", "digest", lit(origin).alias("origin"))
            .withColumn(
                "outcome", when(isnull("reason"), "clean").otherwise("quarantine")
            )
        )
        if len(dates) > _MAX_DATES_PER_TASK:
            new_rows = new_rows.hint("rebalance", "log_date")
        self._table.commit(new_rows, 0 if last_batch is None else last_batch + 1)
