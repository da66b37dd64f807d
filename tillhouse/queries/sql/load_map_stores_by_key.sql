-- uses: raw_tables, sales
SELECT DISTINCT store_location AS store_location_nk, store_key AS store_src_id, store_location AS store_name,
    store_zip_code, store_city, store_state, source_system, load_no
FROM clean WHERE store_key <> 'n.a.-n.a.-n.a.'
QUALIFY load_no = min(load_no) OVER (PARTITION BY store_location, store_key)
