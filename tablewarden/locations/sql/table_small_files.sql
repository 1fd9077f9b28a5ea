WITH folders AS (
    SELECT securable, securable_type, storage_url || if(ends_with(storage_url, '/'), '', '/') AS folder
    FROM securables
    WHERE storage_url <> ''
)
SELECT
    securable AS table_name,
    count(*) AS files,
    count(*) FILTER (size_bytes < 33554432) AS small_files,
    coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM storage_listing JOIN folders ON starts_with(entry_path, folder)
WHERE securable_type = 'TABLE' AND NOT ends_with(entry_path, '/')
GROUP BY securable
HAVING small_files >= 2
