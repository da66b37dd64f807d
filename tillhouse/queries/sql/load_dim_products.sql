-- uses: raw_tables, sales, two_loads, members
-- open: surr_id
SELECT product_key, product_category, product_name, product_brand, product_material, product_stock,
    product_manufacture_dt, product_expiry_dt, load_no, dimension_was_updated AS was_updated
FROM products
