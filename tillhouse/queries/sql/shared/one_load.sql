loaded AS (SELECT * REPLACE (1 AS load_no) FROM clean),
first_run AS (SELECT TIMESTAMP '2025-01-11' AS run_time, 1 AS feed_load_no)
