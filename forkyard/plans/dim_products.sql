SELECT product_key, restaurant_id, product_id, product_name, product_price, active_from, active_to FROM pv
