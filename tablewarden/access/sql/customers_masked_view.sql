SELECT
    id, creation_date, country, gender, age_group,
    CASE WHEN gdpr_filter = 1 THEN sha1(customer_firstname) ELSE customer_firstname END AS customer_firstname,
    CASE WHEN gdpr_filter = 1 THEN sha1(customer_lastname) ELSE customer_lastname END AS customer_lastname,
    CASE WHEN gdpr_filter = 1 THEN sha1(customer_email) ELSE customer_email END AS customer_email
FROM customers JOIN analyst_permissions ON country = country_filter
WHERE analyst_email = 'lead.analyst@corp.example'
