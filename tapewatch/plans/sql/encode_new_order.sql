-- uses: payloads
SELECT order_id, new_order AS payload FROM payloads
