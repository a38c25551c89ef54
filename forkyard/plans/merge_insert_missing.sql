SELECT delivery_id, order_id, order_ts, courier_id, delivery_ts, rate, tip_sum, fetched_at FROM fd
