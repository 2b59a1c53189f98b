-- uses: order_totals
SELECT * FROM order_totals WHERE TotalGrossNotional > 1000000000
