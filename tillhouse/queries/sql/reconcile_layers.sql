-- uses: raw_tables, sales
WITH layer_rows AS (
    SELECT 1 AS place, source_system, quantity, total_sales, batch_id FROM clean
    UNION ALL SELECT unnest([2, 3]), source_system, quantity, total_sales, batch_id FROM sales
    UNION ALL SELECT 4, source_system, quantity, total_sales, batch_id FROM caught_up_sales
),
totals AS (
    SELECT source_system, place, count(batch_id) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS quantity,
        coalesce(sum(total_sales), 0)::DECIMAL(20, 2) AS total_sales
    FROM (
        SELECT source_system, unnest([1, 2, 3, 4]) AS place
        FROM (VALUES ('sl_offline_retail'), ('sl_online_retail')) AS channels(source_system)
    )
    LEFT JOIN layer_rows USING (source_system, place)
    GROUP BY ALL
)
SELECT this.source_system, ['landing', 'mapping', 'nf', 'fact'][this.place] AS layer,
    this.row_count, this.quantity, this.total_sales,
    previous.row_count - this.row_count AS row_delta, previous.quantity - this.quantity AS quantity_delta,
    (previous.total_sales - this.total_sales)::DECIMAL(20, 2) AS sales_delta,
    CASE
        WHEN row_delta = 0 AND quantity_delta = 0 AND sales_delta = 0 THEN 'PASS'
        WHEN 20 * abs(row_delta) <= previous.row_count AND 20 * abs(quantity_delta) <= abs(previous.quantity)
            AND 20 * abs(sales_delta) <= abs(previous.total_sales) THEN 'WARN'
        ELSE 'FAIL'
    END AS status
FROM totals AS this
JOIN totals AS previous ON previous.source_system = this.source_system AND previous.place = greatest(this.place - 1, 1)
