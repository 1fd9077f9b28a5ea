WITH happens AS (
    SELECT
        count(*) FILTER (securable = 'loc_customers') = 0 AS creates,
        count(*) FILTER (securable = 'loc_shared') = 0
            AND count(*) FILTER (securable = 'loc_core' AND securable_type = 'EXTERNAL LOCATION') > 0 AS renames
    FROM securables
),
stages AS (
    SELECT stage, renames AND stage <> 'create' AS is_renamed
    FROM happens, (VALUES ('create'), ('rename'), ('drop')) AS named(stage)
),
locations AS (
    SELECT stage, if(is_renamed AND securable = 'loc_core', 'loc_shared', securable) AS location_name, created.*
    FROM stages, (
        SELECT securable, storage_url, parent_name AS credential_name, NULL AS comment
        FROM securables WHERE securable_type = 'EXTERNAL LOCATION'
        UNION ALL
        SELECT 'loc_customers', 'store://lake-core.example/data/acl/', 'cred_core', 'Customer files'
        FROM happens WHERE creates
    ) AS created
    WHERE NOT (stage = 'drop' AND securable = 'loc_customers')
),
granted AS (
    SELECT
        stage,
        if(is_renamed AND securable = 'loc_core', 'loc_shared', securable) AS location_name,
        count(DISTINCT principal) AS grantees
    FROM stages, (
        SELECT securable, principal FROM grant_log WHERE verb = 'GRANT'
        UNION ALL
        SELECT 'loc_customers', 'account users' FROM happens WHERE creates
    )
    GROUP BY ALL
),
placed AS (
    SELECT stage, first(location_name ORDER BY length(folder) DESC, location_name) AS location_name
    FROM storage_listing JOIN (
        SELECT *, storage_url || if(ends_with(storage_url, '/'), '', '/') AS folder FROM locations WHERE storage_url <> ''
    ) ON starts_with(entry_path, folder)
    WHERE NOT ends_with(entry_path, '/')
    GROUP BY stage, entry_path
)
SELECT
    stage, location_name, storage_url, credential_name, comment,
    coalesce(grantees, 0) AS grantees,
    coalesce(files, 0) AS files
FROM locations
LEFT JOIN granted USING (stage, location_name)
LEFT JOIN (SELECT stage, location_name, count(*) AS files FROM placed GROUP BY ALL) USING (stage, location_name)
