-- uses: raw_tables, sales, two_loads, members
-- open: delivery_id_nk, nf_id
SELECT delivery_key AS delivery_src_id, delivery_type, delivery_status, shipping_partner, load_no FROM deliveries
