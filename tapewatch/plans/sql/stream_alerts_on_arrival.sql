-- uses: decoded
WITH arrivals AS (
    SELECT DISTINCT record_id, arrived_at, arrived_ms, symbol, quantity, notional
    FROM decoded WHERE origin = 'records' AND kind = 'D'
)
SELECT own.record_id, own.symbol AS TotalGrossNotionalSymbol,
       sum(other.quantity)::BIGINT AS TotalGrossQuantity,
       sum(other.notional)::DECIMAL(28, 2) AS TotalGrossNotional, count(*) AS TotalGrossOrderCount,
       strftime(epoch_ms(own.arrived_ms), '%Y-%m-%dT%H:%M:%S.%g') AS EventTimeStamp
FROM arrivals AS own JOIN arrivals AS other
  ON other.symbol IS NOT DISTINCT FROM own.symbol AND other.arrived_ms >= own.arrived_ms - 60000
 AND (other.arrived_at, other.record_id) <= (own.arrived_at, own.record_id)
GROUP BY own.record_id, own.symbol, own.arrived_ms
HAVING sum(other.notional) > 1000000000
