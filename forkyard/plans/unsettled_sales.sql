, closed AS (
    SELECT restaurant_id, CAST(year(order_ts) AS INTEGER) AS year, CAST(month(order_ts) AS INTEGER) AS month,
           count(*) AS closed_orders, sum(coalesce(cost, 0)) AS closed_sum
    FROM lo WHERE final_status = 'CLOSED' GROUP BY ALL
), settled AS (
    SELECT restaurant_id, year(settlement_date) AS year, month(settlement_date) AS month,
           sum(orders_count) AS orders, sum(total) AS total
    FROM (
        SELECT restaurant_id, CAST(order_ts AS DATE) AS settlement_date, count(DISTINCT order_key) AS orders_count,
               sum(total_sum) AS total
        FROM sales WHERE order_status = 'CLOSED' GROUP BY ALL
    ) GROUP BY ALL
)
SELECT c.restaurant_id, c.year, c.month, closed_orders, CAST(closed_sum AS DECIMAL(18,2)) AS closed_sum,
       CAST(coalesce(orders, 0) AS BIGINT) AS settled_orders, CAST(coalesce(total, 0) AS DECIMAL(18,2)) AS settled_sum,
       CAST(closed_sum - coalesce(total, 0) AS DECIMAL(18,2)) AS unsettled_sum
FROM closed c LEFT JOIN settled s
  ON c.restaurant_id IS NOT DISTINCT FROM s.restaurant_id AND c.year IS NOT DISTINCT FROM s.year AND c.month IS NOT DISTINCT FROM s.month
