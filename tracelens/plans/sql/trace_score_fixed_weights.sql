-- Hold-out confusion counts and rates of a fixed weight vector.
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
),
test AS (
    SELECT response, CASE WHEN 0.01 * n_syscall + 0.05 * n_malloc + -0.08 * n_free + -0.1 * stack_depth + -0.02 * cpu_ms + -0.05 * irq_count + 0 * mem_kb + -0.1 * n_lock + -0.2 * ctx_switches + -0.01 * retry_count + -0.05 * page_faults > 0 THEN 1 ELSE 0 END AS prediction
    FROM filled
    WHERE response IS NOT NULL AND CAST(('0x' || substr(md5('1234:' || source || ':' || _c0), 1, 8)) AS BIGINT) / 4294967296.0 >= 0.7
),
counts AS (
    SELECT CAST(count(*) FILTER (WHERE response = 1 AND prediction = 1) AS BIGINT) AS tp,
           CAST(count(*) FILTER (WHERE response = 0 AND prediction = 1) AS BIGINT) AS fp,
           CAST(count(*) FILTER (WHERE response = 1 AND prediction = 0) AS BIGINT) AS fn,
           CAST(count(*) FILTER (WHERE response = 0 AND prediction = 0) AS BIGINT) AS tn
    FROM test
)
SELECT tp, fp, fn, tn,
       round(100.0 * (tp + tn) / nullif(tp + fp + fn + tn, 0), 2) AS accuracy,
       round(100.0 * tp / nullif(tp + fp, 0), 2) AS precision,
       round(100.0 * tp / nullif(tp + fn, 0), 2) AS recall
FROM counts
