raw AS (SELECT * FROM extract_rows WHERE is_new)
