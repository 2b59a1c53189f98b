-- uses: breaches
SELECT record_id, symbol, log_time, gross_notional, order_count,
       epoch_ms(last_arrived_ms)::DATE AS settled_on
FROM breaches
