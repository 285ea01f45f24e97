-- Per user id, the row that landed last.
SELECT id AS user_id, firstname AS first_name, lastname AS last_name, gender, age,
       address.address AS address_line, address.city, address.postalcode AS postal_code
FROM users
WHERE id IS NOT NULL
QUALIFY record_no = max(record_no) OVER (PARTITION BY id)
