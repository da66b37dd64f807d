-- uses: raw_tables, sales, replayed
SELECT * FROM replayed
