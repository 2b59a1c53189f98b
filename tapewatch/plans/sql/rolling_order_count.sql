-- uses: order_totals
SELECT record_id, "Symbol", TotalGrossOrderCount FROM order_totals
