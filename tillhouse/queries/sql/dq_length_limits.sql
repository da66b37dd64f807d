-- uses: raw_tables, sales, cells
WITH limits AS (
    SELECT *, CASE
        WHEN column_name IN ('customer_id', 'gender', 'marital_status', 'day_of_week') THEN 20
        WHEN ends_with(column_name, 'zip_code') THEN 30
        WHEN column_name = 'website_address' THEN 250
        WHEN ends_with(column_name, 'src_id') THEN 255
        ELSE 100
    END AS length_limit
    FROM (
        SELECT * FROM source_columns
        UNION SELECT source_name, unnest(['customer_src_id', 'product_src_id']) FROM source_columns
    )
    WHERE NOT regexp_matches(column_name, 'date|quantity|_(of_year|stock|visits|calls|price|applied|sales|salary)$')
)
SELECT source_name, column_name, length_limit, max(length(cell))::INT AS max_length,
    count(*) FILTER (length(cell) > length_limit) AS oversize_rows, if(oversize_rows = 0, 'PASS', 'FAIL') AS status
FROM limits
LEFT JOIN (
    SELECT source_name, column_name, cell FROM clean_cells
    UNION ALL SELECT source_name, 'customer_src_id', customer_key FROM clean
    UNION ALL SELECT source_name, 'product_src_id', product_key FROM clean
) USING (source_name, column_name)
GROUP BY source_name, column_name, length_limit
