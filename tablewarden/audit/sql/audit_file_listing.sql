SELECT
    file_path,
    string_split(file_path, '/')[-1] AS file_name,
    count(*) AS line_count,
    sum(strlen(line_text) + 1)::BIGINT AS size_bytes,
    max(delivered_at) AS modified_at
FROM landing_lines
WHERE feed = 'audit'
GROUP BY file_path
