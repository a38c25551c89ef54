SELECT 'restaurant' AS entity, restaurant_id AS entity_id, restaurant_name AS name, active_from
FROM rv WHERE active_from <= TIMESTAMP '2024-06-30 12:00:00' AND TIMESTAMP '2024-06-30 12:00:00' < active_to
UNION ALL
SELECT 'courier' AS entity, courier_id AS entity_id, courier_name AS name, active_from
FROM cv WHERE active_from <= TIMESTAMP '2024-06-30 12:00:00' AND TIMESTAMP '2024-06-30 12:00:00' < active_to
