SELECT lo._id AS order_id, lo.final_status,
       CASE WHEN lo.final_status IS NULL OR lo.final_status NOT IN ('CLOSED', 'CANCELLED') THEN 'status'
            WHEN lo.user_id IS NULL OR lo.user_id NOT IN (SELECT user_id FROM du) THEN 'unknown_user'
            WHEN NOT EXISTS (SELECT 1 FROM rv WHERE rv.restaurant_id = lo.restaurant_id
                             AND rv.active_from <= lo.order_ts AND lo.order_ts < rv.active_to)
                 THEN 'no_restaurant_version'
            ELSE 'no_timestamp' END AS reason
FROM lo WHERE lo._id NOT IN (SELECT order_key FROM dord)
