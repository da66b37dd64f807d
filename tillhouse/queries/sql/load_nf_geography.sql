-- uses: raw_tables, sales, two_loads, members
-- open: nf_id
SELECT * FROM geography
