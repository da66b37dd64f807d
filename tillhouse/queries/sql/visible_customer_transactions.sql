SELECT session_id, row_sig, transaction_id, transaction_dt, total_sales
FROM app_sessions
JOIN prior_customers ON customer_id_nk = nullif(current_customer_id_nk, '')
JOIN prior_transactions USING (customer_id)
WHERE role_name = 'role_customer_app'
