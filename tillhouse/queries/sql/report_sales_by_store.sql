-- uses: raw_tables, sales, one_load, employees
SELECT year(transaction_date)::INT AS year_of_date, quarter(transaction_date)::INT AS quarter_of_year,
    if(store_is_placed AND store_reference <> 'n.a.', store_state, 'n.a.') AS store_state,
    coalesce(seller.employee_position, 'n.a.') AS employee_position,
    count(*) AS line_count, sum(quantity)::BIGINT AS quantity, sum(total_sales)::DECIMAL(20, 2) AS total_sales
FROM sales LEFT JOIN employee_versions AS seller ON seller.employee_src_id = nullif(employee_reference, 'n.a.')
GROUP BY ALL
