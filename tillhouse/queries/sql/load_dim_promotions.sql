-- uses: raw_tables, sales, two_loads, members
-- open: surr_id
SELECT promotion_key, promotion_type, promotion_channel, promotion_start_dt, promotion_end_dt, load_no FROM promotions
