-- From raw rows to clean rows with their keys, and on to sale lines.
trimmed AS (
    SELECT source_name, file_path, batch_id, source_row_num, load_type, source_file_name,
        if(load_type = 'BULK', 1, 2) AS load_no,
        nullif(trim(COLUMNS(lambda c: c NOT IN (
            'source_name', 'file_path', 'batch_id', 'source_row_num', 'load_type', 'source_file_name',
            'insert_dt', 'load_dts', 'is_new'
        )), ' '), '')
    FROM raw
),
typed AS (
    SELECT source_name, file_path, batch_id, source_row_num, load_type, source_file_name, load_no,
        coalesce(lower(COLUMNS('^(customer_id|transaction_id|engagement_id|gender)$')), 'n.a.'),
        coalesce(COLUMNS('_zip_code$'), 'n.a.'),
        coalesce(if(
            source_name = 'online',
            lower(COLUMNS('^(product|promotion|delivery)_id$')),
            COLUMNS('^(product|promotion|delivery)_id$')
        ), 'n.a.'),
        coalesce(replace(lower(COLUMNS(
            '_(status|category|brand|material|city|state|method|partner|location|channel|position|address|usage)$'
        )), ' ', '_'), 'n.a.'),
        coalesce(replace(lower(COLUMNS(
            '^(product_name|employee_name|promotion_type|delivery_type|day_of_week|social_media_engagement)$'
        )), ' ', '_'), 'n.a.'),
        try_strptime(replace(regexp_extract(
            COLUMNS('^(date_of_birth|membership_date|employee_hire_date)$'),
            '^(\d\d-\d\d-|\d\d/\d\d/)(000[1-9]|00[1-9]\d|0[1-9]\d\d|[1-9]\d{3})$'
        ), '/', '-'), '%d-%m-%Y')::DATE,
        try_strptime(replace(regexp_extract(
            COLUMNS('^(transaction|last_purchase|product_.*|promotion_.*)_date$'),
            '^(\d\d-\d\d-|\d\d/\d\d/)(000[1-9]|00[1-9]\d|0[1-9]\d\d|[1-9]\d{3}) ([01]\d|2[0-3]):[0-5]\d$'
        ), '/', '-'), '%d-%m-%Y %H:%M'),
        try_cast(regexp_extract(quantity, '^-?\d+$') AS INT) AS quantity,
        try_cast(regexp_extract(COLUMNS('_(of_year|stock|visits|calls)$'), '^\d+$') AS INT),
        try_cast(regexp_extract(COLUMNS('_(price|applied|sales|salary)$'), '^-?\d+(\.\d+)?$') AS DECIMAL(10, 2))
    FROM trimmed
),
clean AS (
    SELECT *,
        'sl_' || source_name || '_retail' AS source_system,
        concat_ws('-', gender, marital_status, coalesce(birth_of_dt::TEXT, 'n.a.'),
            coalesce(membership_dt::TEXT, 'n.a.'), customer_zip_code, customer_city, customer_state) AS customer_key,
        concat_ws('-', product_name, product_category, product_brand, product_material) AS product_key,
        promotion_type || '-' || promotion_id AS promotion_key,
        delivery_type || '-' || shipping_partner AS delivery_key,
        store_location || '-' || store_city || '-' || store_state AS store_key,
        employee_name || '-' || coalesce(employee_hire_date::TEXT, '1900-01-01') AS employee_key,
        customer_city <> 'n.a.' AND customer_state <> 'n.a.' AS customer_is_placed,
        store_city <> 'n.a.' AND store_state <> 'n.a.' AS store_is_placed,
        CASE WHEN transaction_id <> 'n.a.' AND transaction_dt IS NOT NULL THEN md5(concat_ws('|',
            source_system, 'src_' || source_name || '_retail', transaction_id, transaction_dt, customer_id,
            product_id, promotion_id, delivery_id, if(source_name = 'online', engagement_id, employee_name),
            coalesce(promotion_start_dt, TIMESTAMP '1900-01-01'), coalesce(promotion_end_dt, TIMESTAMP '1900-01-01')
        )) END AS row_sig
    FROM (
        SELECT * RENAME (
            date_of_birth AS birth_of_dt, membership_date AS membership_dt, transaction_date AS transaction_dt,
            last_purchase_date AS last_purchase_dt, product_manufacture_date AS product_manufacture_dt,
            product_expiry_date AS product_expiry_dt, promotion_start_date AS promotion_start_dt,
            promotion_end_date AS promotion_end_dt
        ) FROM typed
    )
),
sale_rows AS (
    SELECT *, row_number() OVER (PARTITION BY row_sig ORDER BY load_no, batch_id, file_path, source_row_num) AS copy_no
    FROM clean WHERE row_sig IS NOT NULL
),
sale_lines AS (
    SELECT *,
        transaction_dt::DATE AS transaction_date,
        strftime(transaction_dt, '%Y%m')::INT AS month_key,
        if(store_location = 'n.a.', 'n.a.', store_key) AS store_reference,
        if(employee_name = 'n.a.', 'n.a.', employee_key) AS employee_reference,
        if(store_is_placed, store_city || '-' || store_state, customer_city || '-' || customer_state) AS city_key
    FROM sale_rows WHERE copy_no = 1
),
sales AS (
    SELECT * REPLACE (
        coalesce(quantity, 0) AS quantity, coalesce(unit_price, 0.00) AS unit_price,
        coalesce(discount_applied, 0.00) AS discount_applied, coalesce(total_sales, 0.00) AS total_sales
    ) FROM sale_lines
),
caught_up_sales AS (
    SELECT * FROM sales
    WHERE load_no = 1 OR month_key > (SELECT coalesce(max(month_key), 0) FROM sales WHERE load_no = 1)
)
