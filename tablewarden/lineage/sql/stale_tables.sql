WITH edges AS (
    SELECT DISTINCT source_table AS src, target_table AS dst
    FROM lineage_log
    WHERE source_table IS NOT NULL AND target_table IS NOT NULL
),
writes AS (
    SELECT target_table AS name, max(run_at) AS written_at FROM lineage_log GROUP BY target_table
)
SELECT
    dst AS table_name,
    target.written_at,
    count(*) OVER (PARTITION BY dst) AS newer_sources,
    src AS newest_source,
    source.written_at AS source_written_at
FROM edges JOIN writes source ON source.name = src JOIN writes target ON target.name = dst
WHERE source.written_at > target.written_at
QUALIFY row_number() OVER (PARTITION BY dst ORDER BY source.written_at DESC, src) = 1
