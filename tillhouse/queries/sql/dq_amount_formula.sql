-- uses: raw_tables, sales
SELECT row_sig, source_system, transaction_id, total_sales,
    (quantity * unit_price::DECIMAL(24, 2) - discount_applied)::DECIMAL(24, 2) AS expected_sales,
    (total_sales - expected_sales)::DECIMAL(24, 2) AS sales_gap
FROM sales WHERE abs(sales_gap) > 0.01
