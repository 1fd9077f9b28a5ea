WITH changed AS (
    SELECT 'USA' AS country_filter FROM analyst_permissions WHERE analyst_email = 'lead.analyst@corp.example'
)
SELECT
    id, creation_date, country, gender, age_group,
    sha1(customer_firstname) AS customer_firstname,
    sha1(customer_lastname) AS customer_lastname,
    sha1(customer_email) AS customer_email
FROM customers JOIN changed ON country = country_filter
