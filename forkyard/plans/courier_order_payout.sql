SELECT delivery_key, order_key, courier_id, settlement_year, settlement_month,
       total AS orders_total_sum, tier_percent,
       CAST(payout_x AS DECIMAL(19,5)) AS payout,
       CAST(payout_x + 0.95 * tip_sum AS DECIMAL(19,5)) AS reward
FROM payout
