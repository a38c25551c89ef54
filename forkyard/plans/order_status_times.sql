, newest AS (
    SELECT _id, restaurant.id AS restaurant_id, statuses FROM order_docs
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC, restaurant.id DESC NULLS LAST, statuses DESC NULLS LAST) = 1
), logged AS (
    SELECT _id, restaurant_id, unnest(statuses) AS s, generate_subscripts(statuses, 1) AS pos FROM newest
), starts AS (
    SELECT _id, restaurant_id, s.status AS status, s.dttm AS since, pos FROM logged
    WHERE s.status IS NOT NULL AND s.dttm IS NOT NULL
    QUALIFY lag(s.status) OVER (PARTITION BY _id ORDER BY s.dttm, pos) IS DISTINCT FROM s.status
), stays AS (
    SELECT restaurant_id, status,
           epoch_us(lead(since) OVER (PARTITION BY _id ORDER BY since, pos)) - epoch_us(since) AS micros
    FROM starts
)
SELECT restaurant_id, status, count(*) AS stays,
       CAST(CAST(quantile_disc(micros, 0.5) AS DECIMAL(24,6)) / 1000000 AS DECIMAL(18,6)) AS median_seconds,
       CAST(CAST(quantile_disc(micros, 0.95) AS DECIMAL(24,6)) / 1000000 AS DECIMAL(18,6)) AS p95_seconds,
       CAST(CAST(max(micros) AS DECIMAL(24,6)) / 1000000 AS DECIMAL(18,6)) AS max_seconds
FROM stays WHERE micros IS NOT NULL
GROUP BY 1, 2
