-- The well-formed raw products in typed columns, with null for each value of another type.
-- uses: json_records
SELECT CASE WHEN json_type(record, 'id') LIKE '%BIGINT' THEN try_cast(record ->> 'id' AS BIGINT) END AS product_id,
       CASE WHEN json_type(record, 'title') = 'VARCHAR' THEN record ->> 'title' END AS name,
       CASE WHEN json_type(record, 'category') = 'VARCHAR' THEN record ->> 'category' END AS category,
       CASE WHEN json_type(record, 'brand') = 'VARCHAR' THEN record ->> 'brand' END AS brand,
       CASE WHEN json_type(record, 'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(record ->> 'price' AS DECIMAL(38, 9)) END AS price
FROM json_records
WHERE resource_type = 'products'
