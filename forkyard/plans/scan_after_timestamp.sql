SELECT _id, update_ts, final_status, date FROM order_docs
WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'
  AND update_ts <= (SELECT max(update_ts) FROM (
        SELECT update_ts FROM order_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'
        ORDER BY update_ts LIMIT 10000))
