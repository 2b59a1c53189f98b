-- uses: payloads
SELECT order_id, fill AS payload FROM payloads WHERE reject_draw >= 10
