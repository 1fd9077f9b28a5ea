WITH runs AS (
    SELECT *, first_value(run_id) OVER (PARTITION BY target_table ORDER BY run_at DESC, run_id DESC) AS latest_run
    FROM lineage_log
)
SELECT
    source_table, source_column, target_table, target_column,
    count(DISTINCT run_id) AS runs,
    bool_or(run_id = latest_run) AS is_current
FROM runs
WHERE source_table IS NOT NULL AND source_column IS NOT NULL AND target_table IS NOT NULL AND target_column IS NOT NULL
GROUP BY ALL
