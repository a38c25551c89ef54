SELECT order_id, item_pos, restaurant_id, product_id, product_name, price, quantity
FROM item_rows
