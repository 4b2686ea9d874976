-- 64-bit sum and count of each integer counter over the merged traces.
WITH merged AS (
    SELECT 'normal1' AS source, * FROM trace_normal1
    UNION ALL BY NAME SELECT 'normal2' AS source, * FROM trace_normal2
    UNION ALL BY NAME SELECT 'bug1' AS source, * FROM trace_bug1
)
SELECT 'n_syscall' AS column_name, CAST(sum(n_syscall) AS BIGINT) AS total, CAST(count(n_syscall) AS BIGINT) AS n FROM merged
UNION ALL SELECT 'n_malloc' AS column_name, CAST(sum(n_malloc) AS BIGINT) AS total, CAST(count(n_malloc) AS BIGINT) AS n FROM merged
UNION ALL SELECT 'n_free' AS column_name, CAST(sum(n_free) AS BIGINT) AS total, CAST(count(n_free) AS BIGINT) AS n FROM merged
UNION ALL SELECT 'stack_depth' AS column_name, CAST(sum(stack_depth) AS BIGINT) AS total, CAST(count(stack_depth) AS BIGINT) AS n FROM merged
UNION ALL SELECT 'irq_count' AS column_name, CAST(sum(irq_count) AS BIGINT) AS total, CAST(count(irq_count) AS BIGINT) AS n FROM merged
UNION ALL SELECT 'n_lock' AS column_name, CAST(sum(n_lock) AS BIGINT) AS total, CAST(count(n_lock) AS BIGINT) AS n FROM merged
UNION ALL SELECT 'ctx_switches' AS column_name, CAST(sum(ctx_switches) AS BIGINT) AS total, CAST(count(ctx_switches) AS BIGINT) AS n FROM merged
UNION ALL SELECT 'retry_count' AS column_name, CAST(sum(retry_count) AS BIGINT) AS total, CAST(count(retry_count) AS BIGINT) AS n FROM merged
UNION ALL SELECT 'page_faults' AS column_name, CAST(sum(page_faults) AS BIGINT) AS total, CAST(count(page_faults) AS BIGINT) AS n FROM merged
