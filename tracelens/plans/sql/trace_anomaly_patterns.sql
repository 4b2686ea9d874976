-- Combinations of up to three counter ranges that at least 5 % of the anomalous executions show.
WITH executions AS (
    SELECT row_number() OVER () AS id, *
    FROM (
        SELECT * EXCLUDE (_c0) FROM trace_normal1
        UNION ALL BY NAME SELECT * EXCLUDE (_c0) FROM trace_normal2
        UNION ALL BY NAME SELECT * EXCLUDE (_c0) FROM trace_bug1
    )
    WHERE response IN (0, 1)
),
measured AS (
    SELECT id, response, counter, value
    FROM (
        SELECT id, response, unnest([
            {'counter': 'n_syscall', 'value': CAST(n_syscall AS DOUBLE)}, {'counter': 'n_malloc', 'value': n_malloc},
            {'counter': 'n_free', 'value': n_free}, {'counter': 'stack_depth', 'value': stack_depth},
            {'counter': 'cpu_ms', 'value': cpu_ms}, {'counter': 'irq_count', 'value': irq_count},
            {'counter': 'mem_kb', 'value': mem_kb}, {'counter': 'n_lock', 'value': n_lock},
            {'counter': 'ctx_switches', 'value': ctx_switches}, {'counter': 'retry_count', 'value': retry_count},
            {'counter': 'page_faults', 'value': page_faults}], recursive := true)
        FROM executions
    )
    WHERE value IS NOT NULL AND NOT isnan(value)
),
parts AS (
    SELECT id, response, counter,
           counter || '=' || CAST((4 * count(*) OVER (PARTITION BY counter ORDER BY value)
                                   + count(*) OVER (PARTITION BY counter) - 1) // count(*) OVER (PARTITION BY counter) AS BIGINT) AS part
    FROM measured
),
pairs AS (
    SELECT a.id, a.response, b.counter, a.part || ',' || b.part AS pattern
    FROM parts a JOIN parts b ON a.id = b.id AND a.counter < b.counter
),
shown AS (
    SELECT response, part AS pattern FROM parts
    UNION ALL SELECT response, pattern FROM pairs
    UNION ALL SELECT a.response, a.pattern || ',' || b.part FROM pairs a JOIN parts b ON a.id = b.id AND a.counter < b.counter
),
counted AS (
    SELECT pattern, count(*) FILTER (WHERE response = 0) AS anomalous, count(*) FILTER (WHERE response = 1) AS normal
    FROM shown
    GROUP BY pattern
)
SELECT pattern, anomalous, normal, 100.0 * anomalous / (anomalous + normal) AS anomalous_pct
FROM counted
WHERE anomalous > 0 AND 100 * anomalous >= 5 * (SELECT count(*) FROM executions WHERE response = 0)
