-- uses: raw_tables, sales, two_loads, members
-- open: nf_id
SELECT engagement_id AS engagement_src_id, website_visits, customer_support_calls, website_address, order_channel,
    customer_support_method, issue_status, app_usage, social_media_engagement, load_no
FROM engagements
