SELECT 'events_origin_to_stg' AS workflow_key, (SELECT max(id) FROM bonus_events) AS last_loaded_id,
       CAST(NULL AS TIMESTAMP) AS last_loaded_ts
UNION ALL SELECT 'users_origin_to_stg', (SELECT max(id) FROM bonus_users), NULL
UNION ALL SELECT 'ranks_origin_to_stg', (SELECT max(id) FROM bonus_ranks), NULL
UNION ALL SELECT 'ordersystem_orders_origin_to_stg', NULL, (SELECT max(update_ts) FROM order_docs)
UNION ALL SELECT 'ordersystem_restaurants_origin_to_stg', NULL, (SELECT max(update_ts) FROM restaurant_docs)
UNION ALL SELECT 'ordersystem_users_origin_to_stg', NULL, (SELECT max(update_ts) FROM user_docs)
UNION ALL SELECT 'deliveries_origin_to_stg', NULL, (SELECT max(order_ts) FROM delivery_api)
