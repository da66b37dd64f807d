-- uses: raw_tables, sales, two_loads, members
-- open: nf_id
SELECT product_key AS product_src_id, product_id AS product_id_nk, product_category, product_name, product_brand,
    product_material, product_stock, product_manufacture_dt, product_expiry_dt, load_no, was_updated
FROM products
