SELECT
    analyst_email,
    count(row_no) AS view_rows,
    count(DISTINCT row_no) AS visible_customers,
    count(DISTINCT row_no) FILTER (gdpr_filter IS DISTINCT FROM 1) AS clear_customers,
    visible_customers - clear_customers AS masked_customers
FROM analyst_permissions
LEFT JOIN (SELECT country, row_number() OVER () AS row_no FROM customers) ON country = country_filter
WHERE analyst_email IS NOT NULL
GROUP BY analyst_email
