-- uses: prior
SELECT DISTINCT entity, member_key, member_id, min(member_id) OVER (PARTITION BY entity, member_key) AS found_id
FROM prior_members QUALIFY member_id <> found_id
