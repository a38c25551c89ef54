SELECT 'dds_users' AS workflow_key, (SELECT max(update_ts) FROM user_docs) AS last_loaded_ts
UNION ALL SELECT 'dds_products', (SELECT max(update_ts) FROM order_docs)
UNION ALL SELECT 'dds_orders', (SELECT max(update_ts) FROM order_docs)
UNION ALL SELECT 'dds_product_sales', (SELECT max(update_ts) FROM order_docs)
UNION ALL SELECT 'dds_deliveries', (SELECT max(order_ts) FROM delivery_api)
UNION ALL SELECT 'dds_order_deliveries', (SELECT max(order_ts) FROM delivery_api)
