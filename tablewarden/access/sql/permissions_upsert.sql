WITH source AS (
    SELECT analyst_email, country_filter, gdpr_filter
    FROM permission_feed
    QUALIFY analyst_email IS NULL
        OR row_number() OVER (PARTITION BY analyst_email ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT source.*, 'updated' AS outcome FROM analyst_permissions JOIN source USING (analyst_email)
UNION ALL
SELECT *, 'kept' FROM analyst_permissions ANTI JOIN source USING (analyst_email)
UNION ALL
SELECT *, 'inserted' FROM source ANTI JOIN analyst_permissions USING (analyst_email)
