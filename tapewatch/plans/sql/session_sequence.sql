-- uses: printable
SELECT order_id, pid, host, seq FROM printable
