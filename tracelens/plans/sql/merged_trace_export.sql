-- The zero-filled merged traces in first-seen column order, as written to CSV.
WITH merged AS (
    SELECT 'normal1' AS source, * FROM trace_normal1
    UNION ALL BY NAME SELECT 'normal2' AS source, * FROM trace_normal2
    UNION ALL BY NAME SELECT 'bug1' AS source, * FROM trace_bug1
),
filled AS (
    SELECT source, _c0, response,
           CAST(coalesce(n_syscall, 0) AS BIGINT) AS n_syscall,
           coalesce(n_malloc, 0) AS n_malloc,
           coalesce(n_free, 0) AS n_free,
           coalesce(stack_depth, 0) AS stack_depth,
           CASE WHEN cpu_ms IS NULL OR isnan(cpu_ms) THEN 0.0 ELSE cpu_ms END AS cpu_ms,
           coalesce(irq_count, 0) AS irq_count,
           CASE WHEN mem_kb IS NULL OR isnan(mem_kb) THEN 0.0 ELSE mem_kb END AS mem_kb,
           coalesce(n_lock, 0) AS n_lock,
           coalesce(ctx_switches, 0) AS ctx_switches,
           coalesce(retry_count, 0) AS retry_count,
           coalesce(page_faults, 0) AS page_faults
    FROM merged
)
SELECT n_syscall, n_malloc, n_free, stack_depth, cpu_ms, irq_count, response, mem_kb, n_lock, ctx_switches,
       retry_count, page_faults
FROM filled
