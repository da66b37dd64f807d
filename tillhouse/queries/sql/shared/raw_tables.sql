-- The landed rows of both channels.
raw AS (
    SELECT 'offline' AS source_name, '' AS file_path, * FROM offline_raw
    UNION ALL BY NAME
    SELECT 'online' AS source_name, '' AS file_path, * FROM online_raw
)
