SELECT _id AS order_id, order_ts, final_status, user_id, restaurant_id,
       CAST(coalesce(len(order_items), 0) AS INTEGER) AS item_count, cost,
       date_trunc('second', update_ts) AS update_ts
FROM lo WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'
