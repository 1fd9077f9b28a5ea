WITH RECURSIVE grants AS (
    SELECT securable, principal, upper(trim(unnest(string_split(privilege_list, ',')), ' ')) AS privilege
    FROM grant_log
    WHERE verb = 'GRANT'
),
exposed(table_name, column_name) AS (
    SELECT 'core.acl.customers', unnest(['customer_firstname', 'customer_lastname', 'customer_email'])
    UNION
    SELECT target_table, target_column
    FROM exposed JOIN lineage_log ON source_table = table_name AND source_column = column_name
    WHERE target_table IS NOT NULL AND target_column IS NOT NULL AND transform_kind IS DISTINCT FROM 'HASH'
),
acts_as(email, principal) AS (
    SELECT analyst_email, analyst_email
    FROM analyst_permissions
    GROUP BY analyst_email
    HAVING bool_and(gdpr_filter IS NOT DISTINCT FROM 1)
    UNION
    SELECT email, group_name FROM acts_as JOIN group_members ON member_name = principal AND group_scope = 'account'
),
ways AS (
    SELECT email, table_name, count(DISTINCT column_name) AS exposed_columns
    FROM acts_as JOIN grants USING (principal) JOIN exposed ON table_name = securable
    WHERE privilege IN ('SELECT', 'ALL PRIVILEGES')
    GROUP BY ALL
),
requested AS (
    SELECT event_id, user_identity.email AS email, request_params['table_full_name'] AS table_name
    FROM audit_events
    WHERE action_name = 'generateTemporaryTableCredential' AND response.status_code = 200
)
SELECT email, table_name, exposed_columns, count(DISTINCT event_id) AS requests
FROM ways LEFT JOIN requested USING (email, table_name)
GROUP BY ALL
