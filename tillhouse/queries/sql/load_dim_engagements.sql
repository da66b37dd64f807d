-- uses: raw_tables, sales, two_loads, members
-- open: surr_id
SELECT engagement_id AS engagement_key, coalesce(website_visits, 0) AS website_visits,
    coalesce(customer_support_calls, 0) AS customer_support_calls, website_address, order_channel,
    customer_support_method, issue_status, app_usage, social_media_engagement, load_no
FROM engagements
