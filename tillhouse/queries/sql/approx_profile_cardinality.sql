-- uses: raw_tables, sales, cells
-- open: approx_distinct
SELECT source_name, column_name, count(batch_id) AS total_rows, count(cell) AS filled_rows
FROM source_columns LEFT JOIN clean_cells USING (source_name, column_name)
GROUP BY source_name, column_name
