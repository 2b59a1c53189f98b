-- The stream's timed new orders with their totals by log time.
-- uses: frames
SELECT record_id, symbol AS "Symbol", log_time, gross_quantity AS TotalGrossQuantity,
       gross_notional AS TotalGrossNotional, order_count AS TotalGrossOrderCount
FROM frames WHERE basis = 'stream'
