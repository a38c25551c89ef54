SELECT order_key, order_status, user_id, restaurant_id, restaurant_name, order_ts FROM dord
