-- uses: order_totals
SELECT record_id, "Symbol", TotalGrossNotional FROM order_totals
