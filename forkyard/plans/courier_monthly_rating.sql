SELECT courier_id, settlement_year, settlement_month, deliveries, rate_sum, rate_avg, tier_percent
FROM cmr_tier
