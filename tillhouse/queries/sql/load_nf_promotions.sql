-- uses: raw_tables, sales, two_loads, members
-- open: nf_id
SELECT promotion_key AS promotion_src_id, promotion_id AS promotion_id_nk, promotion_type, promotion_channel,
    promotion_start_dt, promotion_end_dt, load_no
FROM promotions
