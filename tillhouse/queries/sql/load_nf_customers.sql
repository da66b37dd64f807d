-- uses: raw_tables, sales, two_loads, members
-- open: nf_id
SELECT customer_key AS customer_src_id, customer_id AS customer_id_nk, gender, marital_status, birth_of_dt,
    membership_dt, last_purchase_dt,
    if(customer_is_placed, concat_ws('-', customer_city, customer_state, customer_zip_code), 'n.a.') AS address_src_id,
    load_no, was_updated
FROM customers
