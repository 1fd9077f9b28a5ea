WITH countries AS (
    SELECT country, count(*) AS customer_rows FROM customers GROUP BY country
),
from_groups AS (
    SELECT DISTINCT member_name AS email, country, 'clear' AS access
    FROM group_members JOIN countries ON group_name = 'ANALYST_' || country
    WHERE group_scope = 'account'
),
from_permissions AS (
    SELECT
        analyst_email AS email,
        country_filter AS country,
        CASE WHEN count(*) = count(*) FILTER (gdpr_filter = 1) THEN 'masked' ELSE 'clear' END AS access
    FROM analyst_permissions
    GROUP BY analyst_email, country_filter
)
SELECT email, country, coalesce(g.access, 'none') AS by_group,
    coalesce(p.access, 'none') AS by_permission, customer_rows
FROM from_groups g FULL JOIN from_permissions p USING (email, country) JOIN countries USING (country)
WHERE contains(email, '@') AND g.access IS DISTINCT FROM p.access
