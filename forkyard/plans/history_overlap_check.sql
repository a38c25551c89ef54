SELECT dimension, business_key, active_from, problem FROM (
    SELECT dimension, business_key, active_from,
           CASE WHEN active_from >= active_to THEN 'empty'
                WHEN active_from > prev_to THEN 'gap'
                WHEN active_from < prev_to THEN 'overlap'
                WHEN active_to = TIMESTAMP '2099-12-31 00:00:00' AND nxt IS NOT NULL THEN 'open_not_last'
           END AS problem
    FROM (
        SELECT *, lag(active_to) OVER w AS prev_to, lead(active_from) OVER w AS nxt
        FROM (
            SELECT 'dim_restaurants' AS dimension, restaurant_id AS business_key, active_from, active_to FROM rv
            UNION ALL SELECT 'dim_couriers', courier_id, active_from, active_to FROM cv
            UNION ALL SELECT 'dim_products', concat_ws('/', restaurant_id, product_id), active_from, active_to FROM pv
        ) WINDOW w AS (PARTITION BY dimension, business_key ORDER BY active_from, active_to)
    )
) WHERE problem IS NOT NULL
