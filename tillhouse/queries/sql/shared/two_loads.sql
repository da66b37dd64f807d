loaded AS (SELECT * FROM clean),
first_run AS (SELECT TIMESTAMP '2024-11-25' AS run_time, 2 AS feed_load_no)
