-- The cart rows with an id, a user and a list in which every line is complete and positive.
SELECT * RENAME (id AS cart_id, userid AS user_id)
FROM carts
WHERE id IS NOT NULL AND userid IS NOT NULL
  AND len(products) = len([1 FOR line IN products IF line.id IS NOT NULL AND line.quantity > 0 AND line.price > 0])
