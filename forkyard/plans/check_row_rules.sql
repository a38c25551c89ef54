SELECT delivery_id, order_ts, fetched_at, failed FROM (
    SELECT delivery_id, order_ts, fetched_at, list_sort(list_filter([
        CASE WHEN rate IS NULL THEN 'rate_missing' END,
        CASE WHEN tip_sum IS NULL THEN 'tip_missing' END,
        CASE WHEN tip_sum < 0 THEN 'tip_negative' END,
        CASE WHEN sum < 0 THEN 'sum_negative' END,
        CASE WHEN courier_id IS NULL THEN 'courier_missing' END,
        CASE WHEN delivery_ts IS NULL THEN 'delivery_ts_missing' END,
        CASE WHEN length(delivery_id) > 100 OR length(courier_id) > 100 THEN 'id_too_long' END,
        CASE WHEN year(order_ts) NOT BETWEEN 2022 AND 2499 OR year(delivery_ts) NOT BETWEEN 2022 AND 2499
             THEN 'year_range' END
    ], lambda x: x IS NOT NULL)) AS failed
    FROM delivery_api
) WHERE len(failed) > 0
