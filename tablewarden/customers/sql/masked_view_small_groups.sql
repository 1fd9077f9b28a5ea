SELECT
    country,
    gender,
    age_group,
    CASE WHEN strftime(try_strptime(creation_date, '%m-%d-%Y %H:%M:%S'), '%m-%d-%Y %H:%M:%S') = creation_date
        THEN creation_date[7:10] || '-' || creation_date[1:2]
    END AS creation_month,
    count(*) AS group_size
FROM (SELECT DISTINCT * FROM customers)
GROUP BY ALL
HAVING count(*) < 5
