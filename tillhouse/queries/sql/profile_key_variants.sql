-- uses: raw_tables, sales
WITH variants(entity, id_column, key_columns) AS (VALUES
    ('customer', 'customer_id', 'gender,marital_status,birth_of_dt,membership_dt'),
    ('customer', 'customer_id',
        'gender,marital_status,birth_of_dt,membership_dt,customer_zip_code,customer_city,customer_state'),
    ('product', 'product_id', 'product_name,product_category,product_brand'),
    ('product', 'product_id', 'product_name,product_category,product_brand,product_material'),
    ('promotion', 'promotion_id', 'promotion_type,promotion_channel'),
    ('promotion', 'promotion_id', 'promotion_type,promotion_channel,promotion_start_dt,promotion_end_dt'),
    ('promotion', 'promotion_id', 'promotion_type,promotion_id'),
    ('delivery', 'delivery_id', 'delivery_type,shipping_partner'),
    ('delivery', 'delivery_id', 'delivery_type,shipping_partner,delivery_status'),
    ('store', 'store_location', 'store_location,store_city,store_state'),
    ('store', 'store_location', 'store_location,store_city,store_state,store_zip_code')
),
as_maps AS (
    SELECT map(list(name), list(cell)) AS cells
    FROM (SELECT COLUMNS(*)::TEXT FROM clean)
    UNPIVOT (cell FOR name IN (COLUMNS(* EXCLUDE (source_name, batch_id, source_row_num))))
    GROUP BY source_name, batch_id, source_row_num
),
per_key AS (
    SELECT entity, key_columns, count(*) AS size, count(DISTINCT cells[id_column]) AS ids
    FROM (
        SELECT *, [coalesce(cells[name], 'n.a.') FOR name IN string_split(key_columns, ',')] AS parts
        FROM as_maps JOIN variants
            ON if(entity = 'store', cells['store_key'] <> 'n.a.-n.a.-n.a.', cells[id_column] <> 'n.a.')
    )
    GROUP BY entity, key_columns, array_to_string(parts, '-')
)
SELECT entity, key_columns, sum(size)::BIGINT AS keyed_rows, count(*) AS distinct_keys,
    count(*) FILTER (ids > 1) AS keys_with_several_ids, max(ids) AS max_ids_per_key
FROM per_key GROUP BY ALL
