"""Builders for small test inputs. All sessions, orders and prices are synthetic."""

from __future__ import annotations

import os
import time
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tapewatch.schemas import DELIVERED_ENVELOPES

# 2024-01-01T00:00:00Z. Test times are millisecond offsets from this instant.
START_MS = 1_704_067_200_000

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
ENVELOPES_SCHEMA = pa.schema(
    {
        "record_id": pa.int64(),
        "arrived_at": TIMESTAMP_TYPE,
        "fixlog_timestamp": pa.string(),
        "fixlog_session": pa.string(),
        "fixlog_message": pa.string(),
    }
)


def make_timestamp(offset_ms: int) -> datetime:
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=offset_ms)


def log_time(offset_ms: int) -> str:
    return make_timestamp(offset_ms).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3]


def make_message(fields: dict[int, object]) -> str:
    """Build a framed FIX message from `fields`, omitting those whose value is None."""
    payload = "".join(
        f"{tag}={value}|" for tag, value in fields.items() if value is not None
    )
    return f"8=FIX4.4|9={len(payload)}|{payload}10=000|"


def make_order(symbol="AAA", quantity=100, price=1, side=1, order_id=1) -> str:
    return make_message(
        {35: "D", 11: order_id, 38: quantity, 44: price, 54: side, 55: symbol}
    )


def make_reply(
    symbol="AAA", quantity=100, price=1, side=1, order_id=1, kind="8"
) -> str:
    return make_message(
        {35: kind, 41: order_id, 38: quantity, 44: price, 54: side, 55: symbol}
    )


def make_delivery(
    offset_ms: int, message: str | None, session: str | None = "1@a", lag: int = 0
) -> dict:
    return {
        "arrived_at": make_timestamp(offset_ms + lag),
        "fixlog_timestamp": log_time(offset_ms),
        "fixlog_session": session,
        "fixlog_message": message,
    }


def with_invalid_timestamp(row: dict) -> dict:
    return row | {"fixlog_timestamp": "unreadable"}


def make_envelope_table(deliveries: list[dict], first_id: int = 1) -> pa.Table:
    records = [{"record_id": n, **row} for n, row in enumerate(deliveries, first_id)]
    return pa.Table.from_pylist(records, ENVELOPES_SCHEMA)


def envelopes(spark: SparkSession, deliveries: list[dict]) -> DataFrame:
    """Create a DataFrame of deliveries with record ids starting at 1."""
    return spark.createDataFrame(make_envelope_table(deliveries))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda r: [(v is not None, v) for v in r]
    )


class Feed:
    """A streaming file source that tests append envelopes to, with one micro-batch per file."""

    def __init__(self, spark: SparkSession, folder: Path):
        folder.mkdir()
        self._spark, self._folder = spark, folder
        self._clock = int(time.time()) - 1_000
        self._next_id = 1

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(DELIVERED_ENVELOPES)
        return reader.option("maxFilesPerTrigger", 1).parquet(str(self._folder))

    def send(self, *deliveries: dict) -> None:
        self.send_table(make_envelope_table(list(deliveries), self._next_id))

    def send_table(self, table: pa.Table) -> None:
        self._clock += 1
        self._next_id += len(table)
        temp_path = self._folder / ".draft"
        pq.write_table(table, temp_path)
        os.utime(temp_path, (self._clock, self._clock))
        temp_path.rename(self._folder / f"{self._clock}.parquet")
