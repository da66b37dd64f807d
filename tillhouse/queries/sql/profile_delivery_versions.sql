-- uses: raw_tables, sales
SELECT delivery_id, (row_number() OVER (ORDER BY profile_versions DESC, delivery_id))::INT AS rank_no,
    profile_versions, count(*) OVER () AS ambiguous_ids
FROM (
    SELECT delivery_id, count(DISTINCT concat_ws('|', delivery_type, delivery_status, shipping_partner))
        AS profile_versions
    FROM clean GROUP BY delivery_id HAVING profile_versions > 1
)
QUALIFY rank_no <= 20
