-- The columns of the alert table, for every basis.
-- uses: frames
SELECT basis, symbol AS TotalGrossNotionalSymbol, gross_quantity AS TotalGrossQuantity,
       gross_notional AS TotalGrossNotional, order_count AS TotalGrossOrderCount,
       strftime(log_time, '%Y-%m-%dT%H:%M:%S.%g') AS EventTimeStamp
FROM frames WHERE gross_notional > 1000000000
