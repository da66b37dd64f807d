-- uses: raw_tables, sales, one_load, members
SELECT store_location_nk,
    (row_number() OVER (ORDER BY count(DISTINCT store_src_id) DESC, count(*) DESC, store_location_nk))::INT AS rank_no,
    count(DISTINCT store_src_id) AS distinct_store_src_ids, count(*) AS total_rows
FROM mapped_stores GROUP BY store_location_nk HAVING distinct_store_src_ids > 1 QUALIFY rank_no <= 100
