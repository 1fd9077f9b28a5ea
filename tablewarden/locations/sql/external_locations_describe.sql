WITH grants AS (
    SELECT * FROM (
        SELECT *, upper(trim(unnest(string_split(privilege_list, ',')), ' ')) AS privilege
        FROM grant_log
        WHERE verb = 'GRANT' AND principal IS NOT NULL
    )
    WHERE privilege <> ''
),
owners AS (
    SELECT securable, first(principal ORDER BY issued_at DESC, statement_id DESC) AS last_owner
    FROM grant_log
    WHERE verb = 'OWNER' AND principal IS NOT NULL
    GROUP BY securable
),
folders AS (
    SELECT securable, securable_type, storage_url || if(ends_with(storage_url, '/'), '', '/') AS folder
    FROM securables
    WHERE storage_url <> '' AND securable_type = 'EXTERNAL LOCATION'
),
neighbours AS (
    SELECT
        own.securable,
        first(other.securable ORDER BY length(other.folder) DESC, other.securable) FILTER (other.folder <> own.folder)
            AS enclosed_by,
        min(other.securable) FILTER (other.folder = own.folder AND other.securable < own.securable) AS shadowed_by
    FROM folders own JOIN folders other ON starts_with(own.folder, other.folder)
    GROUP BY own.securable
)
SELECT
    securable AS location_name,
    storage_url AS url,
    parent_name AS credential_name,
    coalesce(last_owner, first_owner) AS owner_name,
    enclosed_by,
    shadowed_by,
    count(DISTINCT principal) FILTER (privilege IN ('READ FILES', 'ALL PRIVILEGES')) AS reading_principals,
    count(DISTINCT principal) FILTER (privilege IN ('WRITE FILES', 'ALL PRIVILEGES')) AS writing_principals
FROM securables
LEFT JOIN owners USING (securable)
LEFT JOIN neighbours USING (securable)
LEFT JOIN (SELECT * FROM grants WHERE securable IN (SELECT securable FROM neighbours WHERE shadowed_by IS NULL))
    USING (securable)
WHERE securables.securable_type = 'EXTERNAL LOCATION'
GROUP BY ALL
