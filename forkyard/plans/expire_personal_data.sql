, placed AS (
    SELECT DISTINCT "user".id AS user_id, _id AS order_id FROM order_docs WHERE "user".id IS NOT NULL
), seen AS (
    SELECT _id AS user_id, update_ts AS ts FROM user_docs
    UNION ALL SELECT "user".id, date FROM order_docs
), people AS (
    SELECT u._id AS user_id, count(DISTINCT u.update_ts) AS documents, (SELECT max(ts) FROM seen WHERE seen.user_id = u._id) AS last_seen_ts
    FROM user_docs u GROUP BY u._id
)
SELECT p.user_id, last_seen_ts, documents, count(DISTINCT o.order_id) AS orders, count(DISTINCT d.delivery_id) AS deliveries
FROM people p LEFT JOIN placed o ON o.user_id = p.user_id LEFT JOIN delivery_api d ON d.order_id = o.order_id
WHERE last_seen_ts < TIMESTAMP '2024-07-01 00:00:00'
GROUP BY ALL
