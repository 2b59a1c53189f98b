SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at) FROM fix_envelopes AS e
WINDOW copies AS (
    PARTITION BY fixlog_timestamp, fixlog_session, fixlog_message ORDER BY e.arrived_at, record_id)
QUALIFY coalesce(epoch_us(e.arrived_at) - epoch_us(lag(e.arrived_at) OVER copies) > 600000000, true)
