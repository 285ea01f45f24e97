-- The users after all changes.
-- uses: current_users
SELECT * EXCLUDE (change_no, deleted)
FROM (
    FROM current_users
    UNION ALL BY NAME
    SELECT id AS user_id, firstname AS first_name, lastname AS last_name, gender, age, address.address AS address_line,
           address.city, address.postalcode AS postal_code, modified_at, change_no, deleted
    FROM user_changes WHERE id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY modified_at DESC NULLS LAST, change_no DESC) = 1
    AND deleted IS NOT TRUE
