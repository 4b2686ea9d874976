-- The three exports stacked by column name, _c0 dropped, label first.
WITH merged AS (
    SELECT 'normal1' AS source, * FROM trace_normal1
    UNION ALL BY NAME SELECT 'normal2' AS source, * FROM trace_normal2
    UNION ALL BY NAME SELECT 'bug1' AS source, * FROM trace_bug1
)
SELECT response, n_syscall, n_malloc, n_free, stack_depth, cpu_ms, irq_count, mem_kb, n_lock, ctx_switches, retry_count, page_faults FROM merged
