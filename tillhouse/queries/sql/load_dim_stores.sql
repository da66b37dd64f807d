-- uses: raw_tables, sales, two_loads, members
-- open: surr_id
SELECT store_key, store_location AS store_name, store_location,
    if(store_is_placed, store_zip_code, 'n.a.') AS store_zip_code,
    if(store_is_placed, store_city, 'n.a.') AS store_city,
    if(store_is_placed, store_state, 'n.a.') AS store_state, load_no
FROM stores
