-- uses: printable
SELECT order_id, reject_draw, reject_draw < 10 AS rejected FROM printable
