WITH variants AS (
    SELECT DISTINCT * FROM customers
),
checks(check_name, failed_rows) AS (
    SELECT 'missing_id', count(*) FROM customers WHERE id IS NULL
    UNION ALL
    SELECT 'repeated_row', count(*) - (SELECT count(*) FROM variants) FROM customers
    UNION ALL
    SELECT 'conflicting_id', count(*) FROM customers
    WHERE id IN (SELECT id FROM variants GROUP BY id HAVING count(*) > 1)
    UNION ALL
    SELECT 'bad_creation_date', count(*) FROM customers
    WHERE (strftime(try_strptime(creation_date, '%m-%d-%Y %H:%M:%S'), '%m-%d-%Y %H:%M:%S') = creation_date) IS NOT TRUE
    UNION ALL
    SELECT 'bad_gender', count(*) FROM customers WHERE (gender IN (0, 1)) IS NOT TRUE
    UNION ALL
    SELECT 'bad_age_group', count(*) FROM customers WHERE (age_group IN (SELECT * FROM range(11))) IS NOT TRUE
    UNION ALL
    SELECT 'unreachable_country', count(*) FROM customers
    WHERE (country IN (SELECT country_filter FROM analyst_permissions WHERE analyst_email IS NOT NULL)) IS NOT TRUE
)
SELECT *, (SELECT count(*) FROM customers) AS total_rows FROM checks
