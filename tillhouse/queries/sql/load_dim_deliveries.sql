-- uses: raw_tables, sales, two_loads, members
-- open: surr_id
SELECT delivery_key, delivery_type, delivery_status, shipping_partner, load_no FROM deliveries
