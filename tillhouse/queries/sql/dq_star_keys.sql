-- uses: prior
WITH used AS (
    SELECT replace(name, '_surr_id', '') AS dimension_name, surr_id, count(*) AS uses, sum(total_sales) AS sales
    FROM prior_fact UNPIVOT (surr_id FOR name IN (COLUMNS('_surr_id$'))) GROUP BY ALL
),
held AS (SELECT entity AS dimension_name, surr_id, count(*) AS copies FROM prior_surrogates GROUP BY ALL)
SELECT dimension_name, surr_id, if(copies IS NULL, 'dangling', 'repeated') AS finding,
    coalesce(copies, 0) AS dimension_rows, coalesce(uses, 0) AS fact_rows,
    coalesce(sales, 0)::DECIMAL(20, 2) AS total_sales,
    (coalesce(sales, 0) * (dimension_rows - 1))::DECIMAL(24, 2) AS sales_error
FROM used FULL JOIN held USING (dimension_name, surr_id) WHERE copies IS DISTINCT FROM 1
