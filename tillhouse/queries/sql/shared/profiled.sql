-- Clean rows in which the columns that a channel lacks are null.
profiled AS (
    SELECT * REPLACE (
        if(source_name = 'offline', store_location, NULL) AS store_location,
        if(source_name = 'offline', employee_name, NULL) AS employee_name,
        if(source_name = 'online', engagement_id, NULL) AS engagement_id
    ) FROM clean
)
