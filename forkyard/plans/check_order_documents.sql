SELECT _id, update_ts, failed FROM (
    SELECT _id, update_ts, list_sort(list_filter([
        CASE WHEN final_status IS NULL THEN 'status_missing' END,
        CASE WHEN "user" IS NULL OR "user".id IS NULL THEN 'user_missing' END,
        CASE WHEN restaurant IS NULL OR restaurant.id IS NULL THEN 'restaurant_missing' END,
        CASE WHEN order_items IS NULL THEN 'items_missing' END,
        CASE WHEN len(order_items) = 0 THEN 'items_empty' END,
        CASE WHEN len(list_filter(order_items, lambda x: x IS NULL OR x.price IS NULL OR x.price < 0)) > 0
             THEN 'item_price_negative' END,
        CASE WHEN len(list_filter(order_items, lambda x: x IS NULL OR x.quantity IS NULL OR x.quantity < 1)) > 0
             THEN 'item_quantity' END,
        CASE WHEN year(date) NOT BETWEEN 2022 AND 2499 THEN 'year_range' END,
        CASE WHEN length(_id) > 100 THEN 'id_too_long' END
    ], lambda x: x IS NOT NULL)) AS failed
    FROM order_docs
) WHERE len(failed) > 0
