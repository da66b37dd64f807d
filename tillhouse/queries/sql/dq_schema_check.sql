WITH declarations AS (
    SELECT '_off.csv' AS suffix, list(column_name)[:44] AS declared FROM (DESCRIBE offline_raw)
    UNION ALL SELECT '_on.csv', list(column_name)[:45] FROM (DESCRIBE online_raw)
),
headers AS (
    SELECT file_path, max(line_text) FILTER (line_no = 1 AND trim(line_text, ' ') <> '') AS header
    FROM extract_lines GROUP BY file_path
)
SELECT file_path,
    list_sort([name FOR name IN declared IF NOT list_contains(found, name)]) AS missing_columns,
    list_sort(list_distinct([name FOR name IN found IF NOT list_contains(declared, name)])) AS extra_columns,
    len([
        name FOR name IN declared
        IF list_contains(found, name) AND found[list_position(declared, name)] IS DISTINCT FROM name
    ])::INT AS misplaced_columns,
    if(found = declared, 'PASS', 'FAIL') AS status
FROM (
    SELECT *, coalesce([lower(trim(replace(name, '"', ''), ' ')) FOR name IN string_split(header, ',')], []) AS found
    FROM headers
)
JOIN declarations ON ends_with(file_path, suffix)
