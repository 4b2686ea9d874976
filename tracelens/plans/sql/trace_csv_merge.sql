SELECT source, _c0, response, n_syscall::BIGINT AS n_syscall, n_malloc, n_free, stack_depth, cpu_ms, irq_count,
       mem_kb, n_lock, ctx_switches, retry_count, page_faults
FROM (SELECT 'normal1' AS source, * FROM trace_normal1
      UNION ALL BY NAME SELECT 'normal2' AS source, * FROM trace_normal2
      UNION ALL BY NAME SELECT 'bug1' AS source, * FROM trace_bug1)
