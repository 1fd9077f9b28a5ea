SELECT
    id, creation_date, country, gender, age_group,
    sha1(customer_firstname) AS customer_firstname,
    sha1(customer_lastname) AS customer_lastname,
    sha1(customer_email) AS customer_email
FROM customers
