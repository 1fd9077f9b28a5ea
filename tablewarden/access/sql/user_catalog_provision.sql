WITH users AS (
    SELECT DISTINCT lower(left(entry_name, -1)) AS user_name
    FROM storage_listing
    WHERE starts_with(entry_path, '/Users/')
),
stems AS (
    SELECT
        user_name,
        CASE WHEN contains(user_name[2:], '@') THEN left(user_name, -instr(reverse(user_name), '@'))
            ELSE user_name END AS stem
    FROM users
),
catalogs AS (
    SELECT user_name, 'demos_' || regexp_replace(stem, '[^\pL\pN_]+', '_', 'g') AS catalog_name FROM stems
)
SELECT
    user_name,
    catalog_name,
    catalog_name IN (SELECT securable FROM securables WHERE securable_type = 'CATALOG') AS existed,
    count(*) OVER (PARTITION BY catalog_name) AS users_sharing
FROM catalogs
