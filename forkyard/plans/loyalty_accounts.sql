, ev AS (
    SELECT id, event_ts, event_type, CAST(event_value->>'user_id' AS BIGINT) AS user_id,
           CAST(event_value->>'payment_sum' AS DECIMAL(28,10)) AS paid, CAST(event_value->>'granted_sum' AS DECIMAL(28,10)) AS earned,
           CAST(event_value->>'balance_change' AS DECIMAL(28,10)) AS change, CAST(event_value->>'rank_id' AS BIGINT) AS rank_id
    FROM (SELECT id, event_ts, event_type, CASE WHEN json_valid(event_value) THEN CAST(event_value AS JSON) END AS event_value
          FROM bonus_events)
    WHERE json_type(event_value) = 'OBJECT' AND json_type(event_value, '$.user_id') IN ('UBIGINT', 'BIGINT')
), ranked AS (
    SELECT user_id, rank_id FROM ev WHERE event_type = 'user_rank'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, id DESC) = 1
), sums AS (
    SELECT user_id, count(*) FILTER (event_type = 'bonus_transaction') AS payments,
           sum(paid) FILTER (event_type = 'bonus_transaction') AS paid, sum(earned) FILTER (event_type = 'bonus_transaction') AS earned,
           sum(change) FILTER (event_type = 'user_balance_change') AS change
    FROM ev GROUP BY 1
)
SELECT u.id AS loyalty_user_id, u.order_user_id, coalesce(payments, 0) AS payments,
       CAST(coalesce(paid, 0) AS DECIMAL(18,2)) AS bonus_paid, CAST(coalesce(earned, 0) AS DECIMAL(18,2)) AS bonus_earned,
       CAST(coalesce(change, 0) AS DECIMAL(18,2)) AS balance_change, r.rank_id, n.name AS rank_name
FROM bonus_users u LEFT JOIN sums s ON s.user_id = u.id LEFT JOIN ranked r ON r.user_id = u.id LEFT JOIN bonus_ranks n ON n.id = r.rank_id
