-- uses: raw_tables, sales, two_loads, members
-- open: surr_id
SELECT customer_key, gender, marital_status, birth_of_dt, membership_dt, last_purchase_dt,
    if(customer_is_placed, customer_zip_code, 'n.a.') AS customer_zip_code,
    if(customer_is_placed, customer_city, 'n.a.') AS customer_city,
    if(customer_is_placed, customer_state, 'n.a.') AS customer_state,
    load_no, dimension_was_updated AS was_updated
FROM customers
