SELECT restaurant_id, first_order_ts, orders FROM rfo
