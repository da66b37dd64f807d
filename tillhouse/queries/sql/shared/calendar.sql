-- Every day from the first sale to the last, and the load that added it.
calendar AS (
    SELECT day::DATE AS full_date, if(day BETWEEN bulk_first AND bulk_last, 1, 2) AS load_no
    FROM (
        SELECT unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY)) AS day,
            min(transaction_date) FILTER (load_no = 1) AS bulk_first,
            max(transaction_date) FILTER (load_no = 1) AS bulk_last
        FROM sales
    )
)
