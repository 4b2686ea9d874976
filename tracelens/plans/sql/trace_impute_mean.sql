-- Merged traces with feature gaps set to the column mean (truncated toward zero in integer columns).
WITH merged AS (
    SELECT 'normal1' AS source, * FROM trace_normal1
    UNION ALL BY NAME SELECT 'normal2' AS source, * FROM trace_normal2
    UNION ALL BY NAME SELECT 'bug1' AS source, * FROM trace_bug1
)
SELECT source, _c0, response,
       CAST(coalesce(n_syscall, trunc(coalesce((SELECT avg(n_syscall) FILTER (WHERE n_syscall IS NOT NULL) FROM merged), 0))) AS BIGINT) AS n_syscall,
       CAST(coalesce(n_malloc, trunc(coalesce((SELECT avg(n_malloc) FILTER (WHERE n_malloc IS NOT NULL) FROM merged), 0))) AS INTEGER) AS n_malloc,
       CAST(coalesce(n_free, trunc(coalesce((SELECT avg(n_free) FILTER (WHERE n_free IS NOT NULL) FROM merged), 0))) AS INTEGER) AS n_free,
       CAST(coalesce(stack_depth, trunc(coalesce((SELECT avg(stack_depth) FILTER (WHERE stack_depth IS NOT NULL) FROM merged), 0))) AS INTEGER) AS stack_depth,
       CASE WHEN cpu_ms IS NULL OR isnan(cpu_ms) THEN coalesce((SELECT avg(cpu_ms) FILTER (WHERE cpu_ms IS NOT NULL AND NOT isnan(cpu_ms)) FROM merged), 0.0) ELSE cpu_ms END AS cpu_ms,
       CAST(coalesce(irq_count, trunc(coalesce((SELECT avg(irq_count) FILTER (WHERE irq_count IS NOT NULL) FROM merged), 0))) AS INTEGER) AS irq_count,
       CASE WHEN mem_kb IS NULL OR isnan(mem_kb) THEN coalesce((SELECT avg(mem_kb) FILTER (WHERE mem_kb IS NOT NULL AND NOT isnan(mem_kb)) FROM merged), 0.0) ELSE mem_kb END AS mem_kb,
       CAST(coalesce(n_lock, trunc(coalesce((SELECT avg(n_lock) FILTER (WHERE n_lock IS NOT NULL) FROM merged), 0))) AS INTEGER) AS n_lock,
       CAST(coalesce(ctx_switches, trunc(coalesce((SELECT avg(ctx_switches) FILTER (WHERE ctx_switches IS NOT NULL) FROM merged), 0))) AS INTEGER) AS ctx_switches,
       CAST(coalesce(retry_count, trunc(coalesce((SELECT avg(retry_count) FILTER (WHERE retry_count IS NOT NULL) FROM merged), 0))) AS INTEGER) AS retry_count,
       CAST(coalesce(page_faults, trunc(coalesce((SELECT avg(page_faults) FILTER (WHERE page_faults IS NOT NULL) FROM merged), 0))) AS INTEGER) AS page_faults
FROM merged
