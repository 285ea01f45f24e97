-- The valid typed users, flattened.
SELECT id AS user_id, firstname AS first_name, lastname AS last_name, gender, age,
       regexp_extract(address.address, '.+\s+([a-zA-Z]+\s+Street)\z', 1) AS street,
       address.city, address.postalcode AS postal_code
FROM users
WHERE COLUMNS(['id', 'firstname', 'lastname', 'gender']) IS NOT NULL AND age > 0
  AND street IS NOT NULL AND postal_code IS NOT NULL AND address.city IS DISTINCT FROM ''
