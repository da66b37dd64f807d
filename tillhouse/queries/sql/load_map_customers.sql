-- uses: raw_tables, sales, two_loads, members
SELECT * FROM mapped_customers
