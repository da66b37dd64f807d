SELECT session_id, customer_id, customer_id_nk, address_id,
    (row_number() OVER (PARTITION BY session_id ORDER BY customer_id))::INT AS rank_no
FROM app_sessions JOIN prior_customers ON customer_id_nk = nullif(current_customer_id_nk, '')
WHERE role_name = 'role_customer_app' AND customer_id <> -1
QUALIFY rank_no <= 20
