"""Streaming message decoding. Late rows are never dropped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_millis

from tapewatch.operators.decode import decode_messages
from tapewatch.operators.envelopes import parse_records
from tapewatch.sources.batch_tables import BatchOutput, CarryoverState
from tapewatch.streaming.job import FLUSH_MS, LiveJob


def decode_stream(
    envelopes: DataFrame,
    target: str,
    keep: Sequence[str] = (),
    flush_ms: int = FLUSH_MS,
) -> LiveJob:
    """Decode every envelope and append it to `decoded`, with any `keep` columns first."""
    job = LiveJob(envelopes.sparkSession, target, flush_ms)
    job.append("decoded", decode_messages(envelopes, keep))
    return job


def decode_records(
    records: DataFrame, target: str, keep: Sequence[str] = (), flush_ms: int = FLUSH_MS
) -> LiveJob:
    """Decode a stream of JSON `payload`s into `decoded`; malformed ones go to `quarantine`."""
    parsed_df = parse_records(records.select(*keep, "payload"))
    is_malformed = col("status") == "malformed"
    job = decode_stream(parsed_df.filter(~is_malformed), target, keep, flush_ms)
    job.append("quarantine", parsed_df.filter(is_malformed).select(*keep, "payload"))
    return job


def decode_records_once(
    records: DataFrame, target: str, retention_ms: int, flush_ms: int = FLUSH_MS
) -> LiveJob:
    """Append one row per well-formed record to `decoded`, keyed by `record_id`.

    The transport may redeliver records, so IDs stay in state for `retention_ms` of arrival time.
    """
    job = LiveJob(records.sparkSession, target, flush_ms)

    def decode(df: DataFrame) -> DataFrame:
        return decode_messages(
            parse_records(df).filter("status != 'malformed'"), ["record_id"]
        )

    state = CarryoverState(
        job.spark, job.path("recent_ids"), "record_id bigint, ms bigint"
    )
    output = BatchOutput(job.spark, job.path("decoded"), decode(records).schema.toDDL())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_ids = state.receive(batch_id)
        unseen_df = batch_df.select("record_id", "payload").join(
            seen_ids, "record_id", "left_anti"
        )
        output.commit(decode(unseen_df.distinct()), batch_id)
        ids = seen_ids.union(batch_df.select("record_id", unix_millis("arrived_at")))
        state.leave(
            ids.filter(col("ms") >= ids.agg(F.max("ms") - retention_ms).scalar()),
            batch_id,
        )

    job.for_each_batch("decoded", records, process_batch, output.read)
    return job
