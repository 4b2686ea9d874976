-- Per source and merged column: rows, nulls, NaNs and -1 sentinels.
WITH merged AS (
    SELECT 'normal1' AS source, * FROM trace_normal1
    UNION ALL BY NAME SELECT 'normal2' AS source, * FROM trace_normal2
    UNION ALL BY NAME SELECT 'bug1' AS source, * FROM trace_bug1
)
SELECT source, 'n_syscall' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE n_syscall IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE n_syscall = -1) AS BIGINT) AS sentinels FROM merged GROUP BY source
UNION ALL SELECT source, 'n_malloc' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE n_malloc IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE n_malloc = -1) AS BIGINT) AS sentinels FROM merged GROUP BY source
UNION ALL SELECT source, 'n_free' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE n_free IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE n_free = -1) AS BIGINT) AS sentinels FROM merged GROUP BY source
UNION ALL SELECT source, 'stack_depth' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE stack_depth IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE stack_depth = -1) AS BIGINT) AS sentinels FROM merged GROUP BY source
UNION ALL SELECT source, 'cpu_ms' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE cpu_ms IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE isnan(cpu_ms)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE cpu_ms = -1) AS BIGINT) AS sentinels FROM merged GROUP BY source
UNION ALL SELECT source, 'irq_count' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE irq_count IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE irq_count = -1) AS BIGINT) AS sentinels FROM merged GROUP BY source
UNION ALL SELECT source, 'response' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE response IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE response = -1) AS BIGINT) AS sentinels FROM merged GROUP BY source
UNION ALL SELECT source, 'mem_kb' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE mem_kb IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE isnan(mem_kb)) AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE mem_kb = -1) AS BIGINT) AS sentinels FROM merged GROUP BY source
UNION ALL SELECT source, 'n_lock' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE n_lock IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE n_lock = -1) AS BIGINT) AS sentinels FROM merged GROUP BY source
UNION ALL SELECT source, 'ctx_switches' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE ctx_switches IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE ctx_switches = -1) AS BIGINT) AS sentinels FROM merged GROUP BY source
UNION ALL SELECT source, 'retry_count' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE retry_count IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE retry_count = -1) AS BIGINT) AS sentinels FROM merged GROUP BY source
UNION ALL SELECT source, 'page_faults' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE page_faults IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE page_faults = -1) AS BIGINT) AS sentinels FROM merged GROUP BY source
