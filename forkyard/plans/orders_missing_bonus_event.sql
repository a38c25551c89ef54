SELECT lo._id AS order_id, lo.restaurant_id, lo.order_ts, lo.final_status,
       CASE WHEN lo._id IN (SELECT order_id FROM bt_ok) THEN 'date_mismatch' ELSE 'no_event' END AS reason
FROM lo
WHERE len(lo.order_items) > 0
  AND NOT EXISTS (SELECT 1 FROM bt_ok b WHERE b.order_id = lo._id
                  AND b.order_date = strftime(lo.order_ts, '%Y-%m-%d %H:%M:%S'))
