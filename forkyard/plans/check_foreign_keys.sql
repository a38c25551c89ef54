SELECT DISTINCT fk, child_id, value FROM (
    SELECT 'order_user' AS fk, _id AS child_id, user_id AS value FROM lo
    WHERE user_id IS NULL OR user_id NOT IN (SELECT _id FROM user_docs WHERE _id IS NOT NULL)
    UNION ALL
    SELECT 'order_restaurant', _id, restaurant_id FROM lo
    WHERE restaurant_id IS NULL OR restaurant_id NOT IN (SELECT _id FROM restaurant_docs WHERE _id IS NOT NULL)
    UNION ALL
    SELECT 'delivery_order', delivery_id, order_id FROM delivery_api
    WHERE order_id IS NULL OR order_id NOT IN (SELECT _id FROM order_docs WHERE _id IS NOT NULL)
    UNION ALL
    SELECT 'delivery_courier', delivery_id, courier_id FROM delivery_api
    WHERE courier_id IS NULL OR courier_id NOT IN (SELECT _id FROM courier_api WHERE _id IS NOT NULL)
    UNION ALL
    SELECT 'bonus_user', CAST(id AS VARCHAR), order_user_id FROM bonus_users
    WHERE order_user_id IS NULL OR order_user_id NOT IN (SELECT _id FROM user_docs WHERE _id IS NOT NULL)
)
