SELECT fd.delivery_id, fd.order_id,
       CASE WHEN fd.delivery_id NOT IN (SELECT delivery_key FROM ddel) THEN 'unknown_courier'
            WHEN fd.order_id IS NULL OR fd.order_id NOT IN (SELECT order_key FROM dord) THEN 'order_not_loaded'
            ELSE 'missing_rate_or_tip' END AS reason
FROM fd WHERE fd.delivery_id NOT IN (SELECT delivery_key FROM fod)
