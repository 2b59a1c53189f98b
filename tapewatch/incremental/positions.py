"""Net positions that count each execution exactly once, even if it is redelivered or resent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tapewatch.functions import fix
from tapewatch.functions.layouts import FILL
from tapewatch.functions.numbers import sum_amounts
from tapewatch.functions.times import utc_date
from tapewatch.operators.decode import read_messages
from tapewatch.operators.rows import alias_columns
from tapewatch.operators.trades import ACCOUNT_KEYS
from tapewatch.schemas import AMOUNT, TOTAL
from tapewatch.sources.batch_tables import (
    AppendTable,
    KeyedTable,
    collect_log_dates,
    log_date_filter,
)
from tapewatch.sources.storage import cached

# Execution ids reset with each process, so the deduplication key also includes the trade details.
_EXECUTION_COLUMNS = [*ACCOUNT_KEYS, "exec_id", "sign", "quantity", "price", "log_date"]
_LEDGER_SCHEMA = (
    "fixlog_session string, symbol string, exec_id string, sign int, quantity int, "
    f"price {AMOUNT}, log_date date"
)
_POSITIONS_SCHEMA = (
    "fixlog_session string, symbol string, executions bigint, net_quantity bigint, "
    f"net_notional {TOTAL}, gross_notional {TOTAL}"
)


def _aggregate_positions(positions: DataFrame) -> DataFrame:
    return positions.groupBy(*ACCOUNT_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("executions", "net_quantity")),
        *(sum_amounts(name).alias(name) for name in ("net_notional", "gross_notional")),
    )


class PositionTable:
    """Positions keyed by session and symbol, with a ledger of the executions already booked.

    A batch reads only the ledger partitions for its dates and the position partitions containing
    its sessions. The partition count, `parts`, must stay the same for the lifetime of the table.
    """

    def __init__(self, spark: SparkSession, path: str, parts: int = 32):
        self._ledger = AppendTable(
            spark, f"{path}/ledger", _LEDGER_SCHEMA, ["log_date"]
        )
        self._positions = KeyedTable(
            spark, f"{path}/positions", _POSITIONS_SCHEMA, ACCOUNT_KEYS, parts
        )

    def read(self) -> DataFrame:
        """Return the current positions, including flat ones."""
        return self._positions.read()

    def apply(self, envelopes: DataFrame, batch_id: int) -> None:
        """Append a batch's new executions to the ledger and merge them into the positions."""
        sign, quantity = col("sign"), col("quantity")
        notional = fix.notional(col("price"), quantity)
        fills = read_messages(
            envelopes,
            "quantity",
            "price",
            types=[FILL],
            required=[*ACCOUNT_KEYS, "sign"],
            distinct=False,
            exec_id=fix.extract_tag(col("fixlog_message"), 17),
        ).filter(col("exec_id").isNotNull() & (notional > 0))
        dated_fills = fills.withColumn("log_date", utc_date(col("ms")))
        with cached(dated_fills.select(*_EXECUTION_COLUMNS).distinct()) as executions:
            stored_executions = self._ledger.read(before=batch_id).filter(
                log_date_filter(collect_log_dates(executions))
            )
            new_executions = self._ledger.commit(
                executions.join(stored_executions, _EXECUTION_COLUMNS, "left_anti"),
                batch_id,
            )
        delta_columns = alias_columns(
            executions=lit(1),
            net_quantity=sign * quantity,
            net_notional=sign * notional,
            gross_notional=notional,
        )
        self._positions.merge(
            new_executions.select(*ACCOUNT_KEYS, *delta_columns),
            batch_id,
            _aggregate_positions,
        )
