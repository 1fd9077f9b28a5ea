WITH RECURSIVE grants AS (
    SELECT securable, principal, upper(trim(unnest(string_split(privilege_list, ',')), ' ')) AS privilege
    FROM grant_log
    WHERE verb = 'GRANT'
),
holders(securable, privilege, holder) AS (
    SELECT securable, privilege, principal FROM grants
    UNION
    SELECT securable, privilege, member_name
    FROM holders JOIN group_members ON group_name = holder AND group_scope = 'account'
),
folders AS (
    SELECT securable, securable_type, storage_url || if(ends_with(storage_url, '/'), '', '/') AS folder
    FROM securables
    WHERE storage_url <> ''
),
placed AS (
    SELECT t.securable AS table_name, first(l.securable ORDER BY length(l.folder) DESC, l.securable) AS location_name
    FROM folders t JOIN folders l ON starts_with(t.folder, l.folder)
    WHERE t.securable_type = 'TABLE' AND l.securable_type = 'EXTERNAL LOCATION'
    GROUP BY t.securable
),
needs(on_files, on_table) AS (VALUES ('READ FILES', 'SELECT'), ('WRITE FILES', 'MODIFY')),
with_files AS (
    SELECT table_name, location_name, on_table, holder
    FROM placed JOIN holders ON securable = location_name JOIN needs ON privilege IN (on_files, 'ALL PRIVILEGES')
    WHERE contains(holder, '@')
),
with_table AS (
    SELECT securable AS table_name, on_table, holder FROM holders JOIN needs ON privilege IN (on_table, 'ALL PRIVILEGES')
)
SELECT
    table_name,
    location_name,
    count(DISTINCT holder) FILTER (on_table = 'SELECT') AS bypass_readers,
    count(DISTINCT holder) FILTER (on_table = 'MODIFY') AS bypass_writers
FROM with_files ANTI JOIN with_table USING (table_name, on_table, holder)
GROUP BY ALL
