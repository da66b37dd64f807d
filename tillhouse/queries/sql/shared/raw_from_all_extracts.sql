raw AS (SELECT * FROM extract_rows)
