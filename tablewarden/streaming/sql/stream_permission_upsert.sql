SELECT analyst_email, country_filter, gdpr_filter, changed_at, change_id
FROM permission_feed
WHERE analyst_email IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY analyst_email ORDER BY changed_at DESC, change_id DESC) = 1
