WITH locations AS (
    SELECT parent_name, if(ends_with(storage_url, '/'), storage_url, storage_url || '/') AS folder
    FROM securables WHERE securable_type = 'EXTERNAL LOCATION' AND storage_url <> ''
), uncovered AS (
    SELECT regexp_extract(entry_path, '^[^/]+://[^/]+/') AS url, count(*) AS files,
           sum(coalesce(size_bytes, 0))::BIGINT AS total_bytes
    FROM storage_listing
    WHERE NOT ends_with(entry_path, '/') AND NOT EXISTS (FROM locations WHERE starts_with(entry_path, folder))
    GROUP BY url
)
SELECT 'ext_' || regexp_replace(url, '[^\p{L}\p{N}_]+', '_', 'g') || left(sha1(url), 8) AS location_name, url,
       (SELECT min(parent_name) FROM locations WHERE starts_with(folder, url)) AS credential_name, files, total_bytes
FROM uncovered
WHERE url <> ''
