WITH objects AS (
    SELECT file_path, line_no, delivered_at, try_cast(line_text AS JSON) AS doc
    FROM landing_lines
    WHERE feed = 'customers' AND json_type(try_cast(line_text AS JSON)) = 'OBJECT'
),
loaded AS (
    SELECT
        try_cast(doc ->> 'id' AS BIGINT) AS id,
        doc ->> 'creation_date' AS creation_date,
        doc ->> 'customer_firstname' AS customer_firstname,
        doc ->> 'customer_lastname' AS customer_lastname,
        doc ->> 'country' AS country,
        doc ->> 'customer_email' AS customer_email,
        doc ->> 'address' AS address,
        try_cast(doc ->> 'gender' AS DOUBLE) AS gender,
        try_cast(doc ->> 'age_group' AS DOUBLE) AS age_group
    FROM objects
    WHERE (coalesce(json_type(doc, 'id'), 'NULL') = 'NULL' OR json_type(doc, 'id') LIKE '%BIGINT' AND id IS NOT NULL)
      AND coalesce(json_type(doc, 'gender'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
      AND coalesce(json_type(doc, 'age_group'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
),
own_rows AS (
    SELECT unnest(range(greatest(count(*), 1))) FROM permission_feed WHERE analyst_email = 'lead.analyst@corp.example'
),
stages AS (
    SELECT 'before' AS stage, 'FR' AS country_filter FROM own_rows
    UNION ALL
    SELECT 'after', 'USA' FROM own_rows
)
SELECT
    stage, id, creation_date, country, gender, age_group,
    CASE WHEN stage = 'after' THEN sha1(customer_firstname) ELSE customer_firstname END AS customer_firstname,
    CASE WHEN stage = 'after' THEN sha1(customer_lastname) ELSE customer_lastname END AS customer_lastname,
    CASE WHEN stage = 'after' THEN sha1(customer_email) ELSE customer_email END AS customer_email
FROM loaded JOIN stages ON country = country_filter
