SELECT restaurant_id, settlement_date, orders_total_sum, orders_bonus_payment_sum,
       CASE WHEN orders_total_sum > 0
            THEN CAST(CAST((2 * 10000 * CAST(orders_bonus_payment_sum * 100 AS BIGINT)
                            + CAST(orders_total_sum * 100 AS BIGINT))
                           // (2 * CAST(orders_total_sum * 100 AS BIGINT)) AS DECIMAL(18,0)) * 0.0001
                      AS DECIMAL(9,4)) END AS bonus_share,
       orders_bonus_payment_sum > 0.75 * orders_total_sum AS over_limit
FROM (
    SELECT restaurant_id, CAST(order_ts AS DATE) AS settlement_date,
           CAST(round(sum(total_sum), 2) AS DECIMAL(14,2)) AS orders_total_sum,
           CAST(round(sum(bonus_payment), 2) AS DECIMAL(14,2)) AS orders_bonus_payment_sum
    FROM sales WHERE order_status = 'CLOSED'
    GROUP BY restaurant_id, CAST(order_ts AS DATE)
)
