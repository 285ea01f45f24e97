-- The users table as loaded from the landed pages.
-- uses: pulled_items
SELECT item_id AS user_id, record ->> 'firstName' AS first_name, record ->> 'lastName' AS last_name,
       record ->> 'gender' AS gender, try_cast(record ->> 'age' AS BIGINT) AS age,
       regexp_extract(record ->> '$.address.address', '.+\s+([a-zA-Z]+\s+Street)\z', 1) AS street,
       record ->> '$.address.city' AS city, record ->> '$.address.postalCode' AS postal_code
FROM pulled_items
WHERE resource_type = 'users' AND item_id IS NOT NULL AND json_type(record, 'age') = 'UBIGINT' AND age > 0
  AND json_type(record, ['$.firstName', '$.lastName', '$.gender', '$.address.address', '$.address.postalCode'])
      IS NOT DISTINCT FROM repeat(['VARCHAR'], 5)
  AND json_type(record, '$.address.city') IN ('VARCHAR', 'NULL') AND city IS DISTINCT FROM ''
