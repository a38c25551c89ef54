SELECT coalesce(f.d, m.d) AS settlement_date,
       CAST(coalesce(f.t, 0) AS DECIMAL(18,2)) AS facts_total, CAST(coalesce(m.t, 0) AS DECIMAL(18,2)) AS mart_total,
       CAST(coalesce(f.b, 0) AS DECIMAL(18,2)) AS facts_bonus, CAST(coalesce(m.b, 0) AS DECIMAL(18,2)) AS mart_bonus,
       CAST(coalesce(f.t, 0) - coalesce(m.t, 0) AS DECIMAL(18,2)) AS difference
FROM (SELECT CAST(order_ts AS DATE) AS d, sum(total_sum) AS t, sum(bonus_payment) AS b
      FROM sales WHERE order_status = 'CLOSED' GROUP BY 1) f
FULL OUTER JOIN (
      SELECT d, sum(t) AS t, sum(b) AS b FROM (
          SELECT restaurant_id, CAST(order_ts AS DATE) AS d, round(sum(total_sum), 2) AS t,
                 round(sum(bonus_payment), 2) AS b
          FROM sales WHERE order_status = 'CLOSED' GROUP BY 1, 2) GROUP BY d
) m ON m.d = f.d
