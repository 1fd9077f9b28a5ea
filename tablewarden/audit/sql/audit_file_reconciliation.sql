WITH lines AS (
    SELECT file_path, trim(line_text, ' ') = '' AS is_blank,
           coalesce(json_type(try_cast(line_text AS JSON)) = 'OBJECT', false) AS is_object
    FROM landing_lines WHERE feed = 'audit'
)
SELECT file_path, count(*) AS delivered_lines, count(*) FILTER (is_blank) AS blank_lines,
       count(*) FILTER (is_object) AS stored_lines, count(*) FILTER (NOT is_blank AND NOT is_object) AS rejected_lines,
       0::BIGINT AS missing_lines
FROM lines
GROUP BY file_path
