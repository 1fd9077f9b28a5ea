WITH folders AS (
    SELECT securable, securable_type, storage_url || if(ends_with(storage_url, '/'), '', '/') AS folder
    FROM securables
    WHERE storage_url <> ''
),
files AS (
    SELECT
        coalesce(size_bytes, 0) AS size,
        first(securable ORDER BY length(folder) DESC, securable) FILTER (securable_type = 'EXTERNAL LOCATION')
            AS location_name,
        count(*) FILTER (securable_type = 'TABLE') = 0 AS is_loose
    FROM storage_listing LEFT JOIN folders ON starts_with(entry_path, folder)
    WHERE NOT ends_with(entry_path, '/')
    GROUP BY entry_path, size_bytes
)
SELECT
    location_name,
    count(*) AS files,
    sum(size)::BIGINT AS total_bytes,
    count(*) FILTER (is_loose) AS loose_files,
    coalesce(sum(size) FILTER (is_loose), 0)::BIGINT AS loose_bytes
FROM files
GROUP BY location_name
