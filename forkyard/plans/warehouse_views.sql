-- Warehouse definitions in plain SQL (DuckDB dialect) over the raw feeds,
-- used as an independent statement of what the Spark jobs compute.
-- Each query file appends its final SELECT to this WITH list.
WITH
lo AS (
    SELECT _id, date, final_status, "user".id AS user_id, restaurant.id AS restaurant_id,
           order_items, cost, update_ts, date_trunc('second', date) AS order_ts
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY _id
            ORDER BY update_ts DESC, date DESC NULLS LAST, final_status DESC NULLS LAST,
                     "user".id DESC NULLS LAST, restaurant.id DESC NULLS LAST, cost DESC NULLS LAST) AS rn
        FROM order_docs
    ) WHERE rn = 1
),
du AS (
    SELECT sha256(_id) AS user_key, _id AS user_id, name AS user_name, login AS user_login
    FROM (
        SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC, name DESC, login DESC) AS rn
        FROM user_docs WHERE name IS NOT NULL AND login IS NOT NULL
    ) WHERE rn = 1
),
rfo AS (
    SELECT restaurant.id AS restaurant_id, min(date_trunc('second', date)) AS first_order_ts,
           count(DISTINCT _id) AS orders
    FROM order_docs WHERE restaurant.id IS NOT NULL GROUP BY 1
),
r_inst AS (
    SELECT _id AS restaurant_id, update_ts, name AS restaurant_name
    FROM (
        SELECT *, row_number() OVER (PARTITION BY _id, update_ts ORDER BY name DESC NULLS LAST) AS rn
        FROM restaurant_docs
    ) WHERE rn = 1
),
r_start AS (
    SELECT restaurant_id, update_ts, restaurant_name FROM (
        SELECT *, lag(restaurant_name) OVER w AS prev, row_number() OVER w AS k
        FROM r_inst WINDOW w AS (PARTITION BY restaurant_id ORDER BY update_ts)
    ) WHERE k = 1 OR prev IS DISTINCT FROM restaurant_name
),
rv AS (
    SELECT sha256(s.restaurant_id || chr(31) || CAST(row_number() OVER w AS VARCHAR)) AS restaurant_key,
           s.restaurant_id, CAST(row_number() OVER w AS INTEGER) AS version, s.restaurant_name,
           CASE WHEN row_number() OVER w = 1 THEN least(s.update_ts, coalesce(f.first_order_ts, s.update_ts))
                ELSE s.update_ts END AS active_from,
           coalesce(lead(s.update_ts) OVER w, TIMESTAMP '2099-12-31 00:00:00') AS active_to
    FROM r_start s LEFT JOIN rfo f ON f.restaurant_id = s.restaurant_id
    WINDOW w AS (PARTITION BY s.restaurant_id ORDER BY s.update_ts)
),
c_inst AS (
    SELECT _id AS courier_id, fetched_at, name AS courier_name
    FROM (
        SELECT *, row_number() OVER (PARTITION BY _id, fetched_at ORDER BY name DESC NULLS LAST) AS rn
        FROM courier_api
    ) WHERE rn = 1
),
c_start AS (
    SELECT courier_id, fetched_at, courier_name FROM (
        SELECT *, lag(courier_name) OVER w AS prev, row_number() OVER w AS k
        FROM c_inst WINDOW w AS (PARTITION BY courier_id ORDER BY fetched_at)
    ) WHERE k = 1 OR prev IS DISTINCT FROM courier_name
),
cv AS (
    SELECT sha256(courier_id || chr(31) || CAST(row_number() OVER w AS VARCHAR)) AS courier_key,
           courier_id, CAST(row_number() OVER w AS INTEGER) AS version, courier_name,
           CASE WHEN row_number() OVER w = 1 THEN TIMESTAMP '2022-01-01 00:00:00' ELSE fetched_at END AS active_from,
           coalesce(lead(fetched_at) OVER w, TIMESTAMP '2099-12-31 00:00:00') AS active_to
    FROM c_start WINDOW w AS (PARTITION BY courier_id ORDER BY fetched_at)
),
dts AS (
    SELECT DISTINCT ts FROM (
        SELECT order_ts AS ts FROM lo WHERE final_status IN ('CLOSED', 'CANCELLED')
        UNION ALL
        SELECT delivery_ts AS ts FROM delivery_api
    ) WHERE ts IS NOT NULL
),
items AS (
    SELECT _id AS order_id, restaurant_id, order_ts, update_ts, final_status,
           unnest(order_items) AS it, generate_subscripts(order_items, 1) - 1 AS item_pos
    FROM lo
),
item_rows AS (
    SELECT order_id, CAST(item_pos AS INTEGER) AS item_pos, restaurant_id, order_ts, update_ts, final_status,
           it.id AS product_id, it.name AS product_name, it.price AS price, it.quantity AS quantity
    FROM items
),
p_inst AS (
    SELECT restaurant_id, product_id, update_ts, product_name, price AS product_price FROM (
        SELECT *, row_number() OVER (PARTITION BY restaurant_id, product_id, update_ts
                                     ORDER BY product_name DESC NULLS LAST, price DESC NULLS LAST) AS rn
        FROM item_rows WHERE product_id IS NOT NULL
    ) WHERE rn = 1
),
p_start AS (
    SELECT restaurant_id, product_id, update_ts, product_name, product_price FROM (
        SELECT *, lag(product_name) OVER w AS prev_name, lag(product_price) OVER w AS prev_price,
               row_number() OVER w AS k
        FROM p_inst WINDOW w AS (PARTITION BY restaurant_id, product_id ORDER BY update_ts)
    ) WHERE k = 1 OR prev_name IS DISTINCT FROM product_name OR prev_price IS DISTINCT FROM product_price
),
pv AS (
    SELECT sha256(coalesce(restaurant_id, '') || chr(31) || product_id || chr(31)
                  || CAST(row_number() OVER w AS VARCHAR))
               AS product_key,
           restaurant_id, product_id, product_name, product_price,
           CASE WHEN row_number() OVER w = 1 THEN TIMESTAMP '2022-01-01 00:00:00' ELSE update_ts END AS active_from,
           coalesce(lead(update_ts) OVER w, TIMESTAMP '2099-12-31 00:00:00') AS active_to
    FROM p_start WINDOW w AS (PARTITION BY restaurant_id, product_id ORDER BY update_ts)
),
dord AS (
    SELECT lo._id AS order_key, lo.final_status AS order_status, lo.user_id, lo.restaurant_id,
           rv.restaurant_name, lo.order_ts
    FROM lo
    JOIN du ON du.user_id = lo.user_id
    JOIN rv ON rv.restaurant_id = lo.restaurant_id AND rv.active_from <= lo.order_ts AND lo.order_ts < rv.active_to
    JOIN dts ON dts.ts = lo.order_ts
),
fd AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY delivery_id
            ORDER BY fetched_at, order_id NULLS FIRST, order_ts NULLS FIRST, courier_id NULLS FIRST,
                     delivery_ts NULLS FIRST, rate NULLS FIRST, tip_sum NULLS FIRST) AS rn
        FROM delivery_api
    ) WHERE rn = 1
),
ddel AS (
    SELECT fd.delivery_id AS delivery_key, fd.courier_id, cv.courier_name, fd.delivery_ts,
           fd.order_id, fd.rate, fd.tip_sum
    FROM fd JOIN cv ON cv.courier_id = fd.courier_id AND cv.active_from <= fd.delivery_ts
                   AND fd.delivery_ts < cv.active_to
),
bt AS (
    SELECT id AS event_id, event_ts, event_value,
           CASE WHEN NOT coalesce(json_valid(event_value), false) THEN 'malformed_json'
                WHEN json_type(event_value) <> 'OBJECT' THEN 'malformed_json'
                WHEN coalesce(json_type(event_value, '$.order_id'), 'NULL') <> 'VARCHAR' THEN 'missing_order_id'
                WHEN coalesce(json_type(event_value, '$.product_payments'), 'NULL') <> 'ARRAY' THEN 'missing_payments'
           END AS reason
    FROM bonus_events WHERE event_type = 'bonus_transaction'
),
bt_ok AS (
    SELECT event_id, event_ts, event_value,
           json_extract_string(event_value, '$.order_id') AS order_id,
           json_extract_string(event_value, '$.order_date') AS order_date,
           json_extract(event_value, '$.product_payments[*]') AS pays
    FROM bt WHERE reason IS NULL
),
bp AS (
    SELECT event_id, order_id, order_date, unnest(pays) AS e, generate_subscripts(pays, 1) - 1 AS pay_pos
    FROM bt_ok
),
bp_rows AS (
    SELECT event_id, order_id, order_date, pay_pos,
           json_extract_string(e, '$.product_id') AS product_id,
           CAST(json_extract_string(e, '$.bonus_payment') AS DECIMAL(19,5)) AS bonus_payment,
           CAST(json_extract_string(e, '$.bonus_grant') AS DECIMAL(19,5)) AS bonus_grant
    FROM bp
),
matched AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT i.order_id, i.product_id, b.event_id, i.item_pos, b.pay_pos, i.quantity, i.price,
               b.bonus_payment, b.bonus_grant, i.restaurant_id, i.order_ts,
               row_number() OVER (PARTITION BY i.order_id, i.product_id
                                  ORDER BY b.event_id, i.item_pos, b.pay_pos) AS rn
        FROM item_rows i JOIN bp_rows b
          ON b.order_id = i.order_id AND b.product_id = i.product_id
         AND b.order_date = strftime(i.order_ts, '%Y-%m-%d %H:%M:%S')
    ) WHERE rn = 1
),
sales AS (
    SELECT m.order_id AS order_key, m.product_id, m.restaurant_id, pv.product_name,
           m.quantity AS count, m.price,
           CAST(round(m.quantity * m.price, 2) AS DECIMAL(14,2)) AS total_sum,
           CAST(round(m.bonus_payment, 2) AS DECIMAL(14,2)) AS bonus_payment,
           CAST(round(m.bonus_grant, 2) AS DECIMAL(14,2)) AS bonus_grant,
           o.order_ts, o.order_status, o.restaurant_name
    FROM matched m
    JOIN dord o ON o.order_key = m.order_id
    JOIN pv ON pv.restaurant_id = m.restaurant_id AND pv.product_id = m.product_id
           AND pv.active_from <= m.order_ts AND m.order_ts < pv.active_to
),
fod AS (
    SELECT d.delivery_key, d.order_id AS order_key, d.tip_sum, CAST(d.rate AS DECIMAL(4,2)) AS rate
    FROM ddel d
    WHERE d.order_id IN (SELECT order_key FROM dord) AND d.rate IS NOT NULL AND d.tip_sum IS NOT NULL
),
ot AS (
    SELECT order_key, CAST(year(max(order_ts)) AS INTEGER) AS settlement_year,
           CAST(month(max(order_ts)) AS INTEGER) AS settlement_month,
           CAST(sum(total_sum) AS DECIMAL(14,2)) AS orders_total_sum
    FROM sales GROUP BY order_key
),
lrows AS (
    SELECT f.delivery_key, f.order_key, d.courier_id, d.courier_name, d.delivery_ts,
           t.settlement_year, t.settlement_month, t.orders_total_sum AS total, f.rate, f.tip_sum
    FROM fod f JOIN ddel d ON d.delivery_key = f.delivery_key JOIN ot t ON t.order_key = f.order_key
),
cmr AS (
    SELECT courier_id, settlement_year, settlement_month, count(*) AS deliveries,
           CAST(sum(rate) AS DECIMAL(14,2)) AS rate_sum,
           CAST(sum(rate) * 100 AS BIGINT) AS rate_cents
    FROM lrows GROUP BY 1, 2, 3
),
cmr_tier AS (
    SELECT *,
           CAST(CAST((2 * rate_cents + deliveries) // (2 * deliveries) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(4,2))
               AS rate_avg,
           CASE WHEN rate_sum >= 4.9 * deliveries THEN 10
                WHEN rate_sum >= 4.5 * deliveries THEN 8
                WHEN rate_sum >= 4.0 * deliveries THEN 7
                ELSE 5 END AS tier_percent
    FROM cmr
),
payout AS (
    SELECT l.*, c.tier_percent,
           CASE c.tier_percent
                WHEN 10 THEN greatest(0.10 * l.total, 200)
                WHEN 8 THEN greatest(0.08 * l.total, 175)
                WHEN 7 THEN greatest(0.07 * l.total, 150)
                ELSE greatest(0.05 * l.total, 100) END AS payout_x
    FROM lrows l JOIN cmr_tier c USING (courier_id, settlement_year, settlement_month)
)
