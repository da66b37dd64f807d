-- uses: raw_tables, sales, two_loads, members
-- open: nf_id
SELECT store_key AS store_src_id, store_location AS store_name, store_location AS store_location_nk,
    if(store_is_placed, concat_ws('-', store_city, store_state, store_zip_code), 'n.a.') AS address_src_id, load_no
FROM stores
