-- The changes made to a cart within an hour of its purchase.
SELECT DISTINCT record_no, change_no, id AS cart_id, carts.userid AS user_id,
       (epoch_us(modified_at) - epoch_us(created_at)) // 1000000 AS seconds_after, deleted IS TRUE AS cancelled
FROM carts JOIN cart_changes USING (id)
WHERE modified_at BETWEEN created_at AND created_at + INTERVAL 1 HOUR
