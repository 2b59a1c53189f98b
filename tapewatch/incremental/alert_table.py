"""Gross notional alert table, updated incrementally as late orders arrive."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    timestamp_millis,
    when,
)

from tapewatch.functions.times import floor_to_interval, utc_date
from tapewatch.operators.alerts import DEFAULT_ALERT_RULE, AlertRule, new_orders
from tapewatch.operators.frames import TrailingSum, aggregate_ticks, add_trailing_sums
from tapewatch.operators.rows import join_null_safe
from tapewatch.operators.skew import salted_join
from tapewatch.schemas import AMOUNT, TOTAL
from tapewatch.sources.batch_tables import (
    AppendTable,
    KeyedTable,
    collect_log_dates,
    log_date_filter,
)
from tapewatch.sources.storage import materialize, create_local_dataframe

_ORDERS_SCHEMA = f"record_id bigint, symbol string, ms bigint, notional {AMOUNT}, arrived_on date, log_date date"
_ALERTS_SCHEMA = (
    f"record_id bigint, symbol string, log_time timestamp, gross_notional {TOTAL}, "
    "order_count bigint, settled_on date"
)
_INCREMENTS_SCHEMA = "arrived_on date"


class AlertTable:
    """Alerts by log time, loaded incrementally by UTC arrival date.

    After each increment the table matches a full recompute over all loaded data. `settled_on` is the
    latest arrival date in an alert's window. Notional is never negative, so no alert is retracted.
    """

    def __init__(
        self, spark: SparkSession, path: str, rule: AlertRule = DEFAULT_ALERT_RULE
    ):
        self._spark = spark
        self._rule = rule
        self._increments = AppendTable(spark, f"{path}/increments", _INCREMENTS_SCHEMA)
        self._orders = AppendTable(
            spark, f"{path}/orders", _ORDERS_SCHEMA, ["log_date"]
        )
        self._alerts = KeyedTable(
            spark, f"{path}/alerts", _ALERTS_SCHEMA, ["record_id"]
        )

    def read(self) -> DataFrame:
        """Return the current alerts, one per breaching order."""
        return self._alerts.read()

    def loaded_through(self) -> date | None:
        """Return the latest arrival date that is at least partially loaded."""
        return self._increments.read().agg(F.max("arrived_on")).first()[0]

    def refresh(
        self, envelopes: DataFrame, through: date | None = None, lookback_days: int = 1
    ) -> list[date]:
        """Load new orders one arrival date at a time and return the dates loaded.

        A day may have been loaded before it was complete, so the latest loaded day and the
        `lookback_days` before it are read again. Orders already stored are excluded by `record_id`.
        """
        latest_date = self.loaded_through()
        date_columns = {
            "log_date": utc_date(col("ms")),
            "arrived_on": utc_date(col("arrived_ms")),
        }
        if latest_date is None:
            orders = new_orders(envelopes, "arrived_ms")
        else:
            start_date = latest_date - timedelta(lookback_days)
            is_recent = col("arrived_at") >= datetime.combine(
                start_date, time(), timezone.utc
            )
            stored_orders = self._orders.read(before=self._next_number())
            recent_stored_orders = stored_orders.filter(col("arrived_on") >= start_date)
            orders = new_orders(envelopes.filter(is_recent), "arrived_ms")
            orders = orders.join(recent_stored_orders, "record_id", "left_anti")
        pending_orders = materialize(orders.withColumns(date_columns), ["arrived_on"])
        days = [
            day for (day,) in pending_orders.select("arrived_on").distinct().collect()
        ]
        days = sorted(day for day in days if through is None or day <= through)
        for day in days:
            self._load(
                pending_orders.filter(col("arrived_on") == day), day, latest_date or day
            )
        return days

    def _next_number(self) -> int:
        last_batch = self._increments.last_batch()
        return 0 if last_batch is None else last_batch + 1

    def _load(self, orders: DataFrame, day: date, latest_date: date) -> None:
        """Apply one increment. It counts as loaded only after the final commit to `_increments`."""
        batch_id = self._next_number()
        batch_orders = self._orders.commit(orders, batch_id)
        later_days = [day + timedelta(n + 1) for n in range((latest_date - day).days)]
        stored_orders = self._orders.read(before=batch_id)
        self._alerts.upsert(
            self._revised_alerts(batch_orders, stored_orders, day, later_days), batch_id
        )
        self._increments.commit(
            create_local_dataframe(self._spark, [(day,)], _INCREMENTS_SCHEMA), batch_id
        )

    def _revised_alerts(
        self,
        batch_orders: DataFrame,
        stored_orders: DataFrame,
        day: date,
        later_days: list[date],
    ) -> DataFrame:
        """Recompute alerts whose window has a new order. Stored orders may be from `later_days`."""
        window_ms = self._rule.window_ms
        interval = floor_to_interval(col("ms"), window_ms)
        # A new order affects windows ending up to `window_ms` later, and each looks back `window_ms`.
        nearby_intervals = explode(
            array(interval - window_ms, interval, interval + window_ms)
        )
        affected_keys = batch_orders.select(
            "symbol", nearby_intervals.alias("interval")
        ).distinct()
        date_range = sequence(
            utc_date(interval - window_ms), utc_date(interval + 2 * window_ms - 1)
        )
        stored_orders = stored_orders.filter(
            log_date_filter(
                collect_log_dates(
                    batch_orders.select(explode(date_range).alias("log_date"))
                )
            )
        )
        nearby_orders = join_null_safe(
            stored_orders.withColumn("interval", interval),
            affected_keys,
            affected_keys.columns,
            "left_semi",
        )
        flagged_orders = batch_orders.withColumn("fresh", lit(True))
        orders = materialize(
            nearby_orders.unionByName(flagged_orders, allowMissingColumns=True)
        )
        aggregates = {
            "sum": F.sum("notional"),
            "all": count("*"),
            "new": count("fresh"),
        }
        day_by_column = {
            f"on_{later_day:%Y%m%d}": later_day for later_day in reversed(later_days)
        }
        aggregates |= {
            name: count_if(col("arrived_on") == later_day)
            for name, later_day in day_by_column.items()
        }
        settled_on = [
            when(col(name) > 0, later_day) for name, later_day in day_by_column.items()
        ]
        totals = add_trailing_sums(
            aggregate_ticks(orders, ["symbol"], **aggregates),
            ["symbol"],
            gross_notional=TrailingSum("sum", window_ms),
            order_count=TrailingSum("all", window_ms),
            fresh_count=TrailingSum("new", window_ms),
            **{name: TrailingSum(name, window_ms) for name in day_by_column},
        )
        needs_upsert = (col("fresh_count") > 0) & (
            col("gross_notional") > self._rule.threshold
        )
        return salted_join(
            orders, totals.filter(needs_upsert), ["symbol", "ms"]
        ).select(
            "record_id",
            "symbol",
            timestamp_millis("ms").alias("log_time"),
            col("gross_notional").cast(TOTAL),
            "order_count",
            coalesce(*settled_on, lit(day)).alias("settled_on"),
        )
