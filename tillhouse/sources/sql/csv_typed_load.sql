-- The data records of the uploaded files in which every record fits the products table.
WITH records AS (
    SELECT file_id, unnest(regexp_extract_all(csv_text, '(?:"[^"]*"|[^\r\n])+')[2:]) || ',' AS record FROM csv_uploads
), split AS (
    SELECT file_id, regexp_full_match(record, '(("([^"]|"")*"|[^,"]*),){5}') AS has_five_fields,
           [CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE nullif(cell, '') END
            FOR cell IN regexp_extract_all(record, '("(?:[^"]|"")*"|[^,"]*),', 1)] AS cells
    FROM records
)
SELECT file_id, CASE WHEN regexp_full_match(cells[1], '[+-]?\d+') THEN try_cast(cells[1] AS BIGINT) END AS product_id,
       cells[2] AS name, cells[3] AS category, cells[4] AS brand,
       CASE WHEN regexp_full_match(cells[5], '[-+.eE\d]+') THEN try_cast(cells[5] AS DECIMAL(38, 9)) END AS price
FROM split
QUALIFY bool_and(has_five_fields AND (product_id IS NULL) = (cells[1] IS NULL) AND (price IS NULL) = (cells[5] IS NULL))
        OVER (PARTITION BY file_id)
