-- Mean fill values of every feature from the training rows only.
WITH merged AS (
    SELECT 'normal1' AS source, * FROM trace_normal1
    UNION ALL BY NAME SELECT 'normal2' AS source, * FROM trace_normal2
    UNION ALL BY NAME SELECT 'bug1' AS source, * FROM trace_bug1
),
train AS (SELECT * FROM merged WHERE CAST(('0x' || substr(md5('1234:' || source || ':' || _c0), 1, 8)) AS BIGINT) / 4294967296.0 < 0.7)
SELECT 'n_syscall' AS column_name, CAST(coalesce(trunc(avg(n_syscall) FILTER (WHERE n_syscall IS NOT NULL)), 0) AS DOUBLE) AS fill, CAST(count(*) FILTER (WHERE n_syscall IS NOT NULL) AS BIGINT) AS train_values FROM train
UNION ALL SELECT 'n_malloc' AS column_name, CAST(coalesce(trunc(avg(n_malloc) FILTER (WHERE n_malloc IS NOT NULL)), 0) AS DOUBLE) AS fill, CAST(count(*) FILTER (WHERE n_malloc IS NOT NULL) AS BIGINT) AS train_values FROM train
UNION ALL SELECT 'n_free' AS column_name, CAST(coalesce(trunc(avg(n_free) FILTER (WHERE n_free IS NOT NULL)), 0) AS DOUBLE) AS fill, CAST(count(*) FILTER (WHERE n_free IS NOT NULL) AS BIGINT) AS train_values FROM train
UNION ALL SELECT 'stack_depth' AS column_name, CAST(coalesce(trunc(avg(stack_depth) FILTER (WHERE stack_depth IS NOT NULL)), 0) AS DOUBLE) AS fill, CAST(count(*) FILTER (WHERE stack_depth IS NOT NULL) AS BIGINT) AS train_values FROM train
UNION ALL SELECT 'cpu_ms' AS column_name, coalesce(avg(cpu_ms) FILTER (WHERE cpu_ms IS NOT NULL AND NOT isnan(cpu_ms)), 0.0) AS fill, CAST(count(*) FILTER (WHERE cpu_ms IS NOT NULL AND NOT isnan(cpu_ms)) AS BIGINT) AS train_values FROM train
UNION ALL SELECT 'irq_count' AS column_name, CAST(coalesce(trunc(avg(irq_count) FILTER (WHERE irq_count IS NOT NULL)), 0) AS DOUBLE) AS fill, CAST(count(*) FILTER (WHERE irq_count IS NOT NULL) AS BIGINT) AS train_values FROM train
UNION ALL SELECT 'mem_kb' AS column_name, coalesce(avg(mem_kb) FILTER (WHERE mem_kb IS NOT NULL AND NOT isnan(mem_kb)), 0.0) AS fill, CAST(count(*) FILTER (WHERE mem_kb IS NOT NULL AND NOT isnan(mem_kb)) AS BIGINT) AS train_values FROM train
UNION ALL SELECT 'n_lock' AS column_name, CAST(coalesce(trunc(avg(n_lock) FILTER (WHERE n_lock IS NOT NULL)), 0) AS DOUBLE) AS fill, CAST(count(*) FILTER (WHERE n_lock IS NOT NULL) AS BIGINT) AS train_values FROM train
UNION ALL SELECT 'ctx_switches' AS column_name, CAST(coalesce(trunc(avg(ctx_switches) FILTER (WHERE ctx_switches IS NOT NULL)), 0) AS DOUBLE) AS fill, CAST(count(*) FILTER (WHERE ctx_switches IS NOT NULL) AS BIGINT) AS train_values FROM train
UNION ALL SELECT 'retry_count' AS column_name, CAST(coalesce(trunc(avg(retry_count) FILTER (WHERE retry_count IS NOT NULL)), 0) AS DOUBLE) AS fill, CAST(count(*) FILTER (WHERE retry_count IS NOT NULL) AS BIGINT) AS train_values FROM train
UNION ALL SELECT 'page_faults' AS column_name, CAST(coalesce(trunc(avg(page_faults) FILTER (WHERE page_faults IS NOT NULL)), 0) AS DOUBLE) AS fill, CAST(count(*) FILTER (WHERE page_faults IS NOT NULL) AS BIGINT) AS train_values FROM train
