SELECT lo._id AS order_id, lo.restaurant_id, lo.order_ts, rv.restaurant_name, rv.active_from
FROM lo LEFT JOIN rv ON rv.restaurant_id = lo.restaurant_id AND rv.active_from <= lo.order_ts
                     AND lo.order_ts < rv.active_to
