-- uses: order_totals
SELECT record_id, "Symbol", TotalGrossQuantity FROM order_totals
