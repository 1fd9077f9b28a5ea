WITH allowed AS (
    SELECT country_filter, bool_or(gdpr_filter IS DISTINCT FROM 0) AS masks
    FROM analyst_permissions
    WHERE analyst_email = 'lead.analyst@corp.example'
    GROUP BY country_filter
)
SELECT
    id, creation_date, country, gender, age_group,
    CASE WHEN masks THEN sha1(customer_firstname) ELSE customer_firstname END AS customer_firstname,
    CASE WHEN masks THEN sha1(customer_lastname) ELSE customer_lastname END AS customer_lastname,
    CASE WHEN masks THEN sha1(customer_email) ELSE customer_email END AS customer_email
FROM customers JOIN allowed ON country = country_filter
