-- uses: raw_tables, sales, one_load, members
SELECT session_id, customer_key AS customer_src_id, last_purchase_dt,
    if(customer_is_placed, concat_ws('-', customer_city, customer_state, customer_zip_code), 'n.a.') AS address_src_id,
    if(customer_is_placed, concat_ws('-', customer_city, customer_state), 'n.a.') AS city_src_id,
    if(customer_is_placed, customer_state, 'n.a.') AS state_name
FROM app_sessions JOIN customers ON customer_id = current_customer_id_nk
WHERE role_name = 'role_customer_app'
