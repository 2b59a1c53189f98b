-- uses: payloads
SELECT order_id, reject AS payload FROM payloads WHERE reject_draw < 10
