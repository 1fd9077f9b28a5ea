SELECT source_table, target_table, count(DISTINCT run_id) AS runs,
    min(run_at) AS first_run_at, max(run_at) AS last_run_at
FROM lineage_log
WHERE source_table IS NOT NULL AND target_table IS NOT NULL
GROUP BY ALL
