SELECT courier_id, settlement_year, settlement_month, max(tier_percent) AS tier_percent, count(*) AS orders,
       count(*) FILTER (WHERE total * tier_percent / 100 < CASE tier_percent WHEN 10 THEN 200 WHEN 8 THEN 175
                                                                   WHEN 7 THEN 150 ELSE 100 END) AS floored_orders,
       CAST(sum(payout_x - least(total * tier_percent / 100, payout_x)) AS DECIMAL(19,5)) AS floor_top_up,
       CAST(sum(payout_x) AS DECIMAL(19,5)) AS payout
FROM payout GROUP BY courier_id, settlement_year, settlement_month
