-- Header and body of each printable ticket's order, and of both possible replies.
-- uses: printable
WITH parts AS (
    SELECT *, pid || '_' || host AS party, printf('%010d', seq) AS id,
           format('38={}|40=2|44={}|54={}|55={}|59=0|', quantity, price::VARCHAR, side_code, symbol)
               AS terms,
           list_transform([0, 1, 6, 7], lambda delay:
               strftime(epoch_ms(order_ms + delay), '%Y-%m-%dT%H:%M:%S.%g')) AS times
    FROM printable
)
SELECT order_id, reject_draw, pid || '@' || host AS fixlog_session,
       times[2] AS order_time, times[4] AS reply_time,
       format('35=D|34={0}|49=CLIENT_{1}|56=BROKER_{1}|52={2}|11={3}|{4}58=NewOrderSingle|60={5}|',
              seq, party, times[2], id, terms, times[1]) AS new_order,
       format('34={0}|49=BROKER_{1}|56=CLIENT_{1}|52={2}|37={3}|41={3}|', seq, party, times[4], id)
           AS reply_start,
       format('35=8|{0}17={1}|39=2|150=F|151=0|14={2}|32={2}|6={3}|31={3}|{4}',
              reply_start, id, quantity, price::VARCHAR, terms)
           || format('58=ExecReportFilled|60={}|', times[3]) AS fill,
       format('35=j|{}{}45={}|372=D|380=0|58=BusinessReject|60={}|',
              reply_start, terms, seq, times[3]) AS reject
FROM parts
