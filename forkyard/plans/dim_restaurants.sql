SELECT restaurant_key, restaurant_id, restaurant_name, active_from, active_to FROM rv
