SELECT delivery_id, order_ts, count(*) AS n,
       count(DISTINCT (delivery_id, order_ts, order_id, courier_id, address, delivery_ts, rate, sum, tip_sum))
           AS distinct_values
FROM delivery_api GROUP BY delivery_id, order_ts HAVING count(*) > 1
