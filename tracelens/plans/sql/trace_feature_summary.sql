-- Per feature and label: n, mean, sample stddev, min and max of non-null, non-NaN values.
WITH merged AS (
    SELECT 'normal1' AS source, * FROM trace_normal1
    UNION ALL BY NAME SELECT 'normal2' AS source, * FROM trace_normal2
    UNION ALL BY NAME SELECT 'bug1' AS source, * FROM trace_bug1
)
SELECT 'n_syscall' AS column_name, response, CAST(count(*) FILTER (WHERE n_syscall IS NOT NULL) AS BIGINT) AS n, avg(CAST(n_syscall AS DOUBLE)) FILTER (WHERE n_syscall IS NOT NULL) AS mean, stddev_samp(CAST(n_syscall AS DOUBLE)) FILTER (WHERE n_syscall IS NOT NULL) AS stddev, min(CAST(n_syscall AS DOUBLE)) FILTER (WHERE n_syscall IS NOT NULL) AS min, max(CAST(n_syscall AS DOUBLE)) FILTER (WHERE n_syscall IS NOT NULL) AS max FROM merged GROUP BY response
UNION ALL SELECT 'n_malloc' AS column_name, response, CAST(count(*) FILTER (WHERE n_malloc IS NOT NULL) AS BIGINT) AS n, avg(CAST(n_malloc AS DOUBLE)) FILTER (WHERE n_malloc IS NOT NULL) AS mean, stddev_samp(CAST(n_malloc AS DOUBLE)) FILTER (WHERE n_malloc IS NOT NULL) AS stddev, min(CAST(n_malloc AS DOUBLE)) FILTER (WHERE n_malloc IS NOT NULL) AS min, max(CAST(n_malloc AS DOUBLE)) FILTER (WHERE n_malloc IS NOT NULL) AS max FROM merged GROUP BY response
UNION ALL SELECT 'n_free' AS column_name, response, CAST(count(*) FILTER (WHERE n_free IS NOT NULL) AS BIGINT) AS n, avg(CAST(n_free AS DOUBLE)) FILTER (WHERE n_free IS NOT NULL) AS mean, stddev_samp(CAST(n_free AS DOUBLE)) FILTER (WHERE n_free IS NOT NULL) AS stddev, min(CAST(n_free AS DOUBLE)) FILTER (WHERE n_free IS NOT NULL) AS min, max(CAST(n_free AS DOUBLE)) FILTER (WHERE n_free IS NOT NULL) AS max FROM merged GROUP BY response
UNION ALL SELECT 'stack_depth' AS column_name, response, CAST(count(*) FILTER (WHERE stack_depth IS NOT NULL) AS BIGINT) AS n, avg(CAST(stack_depth AS DOUBLE)) FILTER (WHERE stack_depth IS NOT NULL) AS mean, stddev_samp(CAST(stack_depth AS DOUBLE)) FILTER (WHERE stack_depth IS NOT NULL) AS stddev, min(CAST(stack_depth AS DOUBLE)) FILTER (WHERE stack_depth IS NOT NULL) AS min, max(CAST(stack_depth AS DOUBLE)) FILTER (WHERE stack_depth IS NOT NULL) AS max FROM merged GROUP BY response
UNION ALL SELECT 'cpu_ms' AS column_name, response, CAST(count(*) FILTER (WHERE cpu_ms IS NOT NULL AND NOT isnan(cpu_ms)) AS BIGINT) AS n, avg(CAST(cpu_ms AS DOUBLE)) FILTER (WHERE cpu_ms IS NOT NULL AND NOT isnan(cpu_ms)) AS mean, stddev_samp(CAST(cpu_ms AS DOUBLE)) FILTER (WHERE cpu_ms IS NOT NULL AND NOT isnan(cpu_ms)) AS stddev, min(CAST(cpu_ms AS DOUBLE)) FILTER (WHERE cpu_ms IS NOT NULL AND NOT isnan(cpu_ms)) AS min, max(CAST(cpu_ms AS DOUBLE)) FILTER (WHERE cpu_ms IS NOT NULL AND NOT isnan(cpu_ms)) AS max FROM merged GROUP BY response
UNION ALL SELECT 'irq_count' AS column_name, response, CAST(count(*) FILTER (WHERE irq_count IS NOT NULL) AS BIGINT) AS n, avg(CAST(irq_count AS DOUBLE)) FILTER (WHERE irq_count IS NOT NULL) AS mean, stddev_samp(CAST(irq_count AS DOUBLE)) FILTER (WHERE irq_count IS NOT NULL) AS stddev, min(CAST(irq_count AS DOUBLE)) FILTER (WHERE irq_count IS NOT NULL) AS min, max(CAST(irq_count AS DOUBLE)) FILTER (WHERE irq_count IS NOT NULL) AS max FROM merged GROUP BY response
UNION ALL SELECT 'mem_kb' AS column_name, response, CAST(count(*) FILTER (WHERE mem_kb IS NOT NULL AND NOT isnan(mem_kb)) AS BIGINT) AS n, avg(CAST(mem_kb AS DOUBLE)) FILTER (WHERE mem_kb IS NOT NULL AND NOT isnan(mem_kb)) AS mean, stddev_samp(CAST(mem_kb AS DOUBLE)) FILTER (WHERE mem_kb IS NOT NULL AND NOT isnan(mem_kb)) AS stddev, min(CAST(mem_kb AS DOUBLE)) FILTER (WHERE mem_kb IS NOT NULL AND NOT isnan(mem_kb)) AS min, max(CAST(mem_kb AS DOUBLE)) FILTER (WHERE mem_kb IS NOT NULL AND NOT isnan(mem_kb)) AS max FROM merged GROUP BY response
UNION ALL SELECT 'n_lock' AS column_name, response, CAST(count(*) FILTER (WHERE n_lock IS NOT NULL) AS BIGINT) AS n, avg(CAST(n_lock AS DOUBLE)) FILTER (WHERE n_lock IS NOT NULL) AS mean, stddev_samp(CAST(n_lock AS DOUBLE)) FILTER (WHERE n_lock IS NOT NULL) AS stddev, min(CAST(n_lock AS DOUBLE)) FILTER (WHERE n_lock IS NOT NULL) AS min, max(CAST(n_lock AS DOUBLE)) FILTER (WHERE n_lock IS NOT NULL) AS max FROM merged GROUP BY response
UNION ALL SELECT 'ctx_switches' AS column_name, response, CAST(count(*) FILTER (WHERE ctx_switches IS NOT NULL) AS BIGINT) AS n, avg(CAST(ctx_switches AS DOUBLE)) FILTER (WHERE ctx_switches IS NOT NULL) AS mean, stddev_samp(CAST(ctx_switches AS DOUBLE)) FILTER (WHERE ctx_switches IS NOT NULL) AS stddev, min(CAST(ctx_switches AS DOUBLE)) FILTER (WHERE ctx_switches IS NOT NULL) AS min, max(CAST(ctx_switches AS DOUBLE)) FILTER (WHERE ctx_switches IS NOT NULL) AS max FROM merged GROUP BY response
UNION ALL SELECT 'retry_count' AS column_name, response, CAST(count(*) FILTER (WHERE retry_count IS NOT NULL) AS BIGINT) AS n, avg(CAST(retry_count AS DOUBLE)) FILTER (WHERE retry_count IS NOT NULL) AS mean, stddev_samp(CAST(retry_count AS DOUBLE)) FILTER (WHERE retry_count IS NOT NULL) AS stddev, min(CAST(retry_count AS DOUBLE)) FILTER (WHERE retry_count IS NOT NULL) AS min, max(CAST(retry_count AS DOUBLE)) FILTER (WHERE retry_count IS NOT NULL) AS max FROM merged GROUP BY response
UNION ALL SELECT 'page_faults' AS column_name, response, CAST(count(*) FILTER (WHERE page_faults IS NOT NULL) AS BIGINT) AS n, avg(CAST(page_faults AS DOUBLE)) FILTER (WHERE page_faults IS NOT NULL) AS mean, stddev_samp(CAST(page_faults AS DOUBLE)) FILTER (WHERE page_faults IS NOT NULL) AS stddev, min(CAST(page_faults AS DOUBLE)) FILTER (WHERE page_faults IS NOT NULL) AS min, max(CAST(page_faults AS DOUBLE)) FILTER (WHERE page_faults IS NOT NULL) AS max FROM merged GROUP BY response
