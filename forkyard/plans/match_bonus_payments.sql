SELECT order_id, product_id, event_id, item_pos, quantity, price, bonus_payment, bonus_grant
FROM matched
