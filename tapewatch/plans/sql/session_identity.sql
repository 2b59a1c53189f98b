-- uses: printable
SELECT order_id, pid || '@' || host AS fixlog_session,
       'CLIENT_' || pid || '_' || host AS client, 'BROKER_' || pid || '_' || host AS broker
FROM printable
