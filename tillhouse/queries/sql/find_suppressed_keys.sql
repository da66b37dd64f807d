-- uses: raw_tables, sales, suppressed
SELECT * FROM suppressed
