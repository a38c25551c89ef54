SELECT restaurant_id, version, restaurant_key FROM rv
