-- Each row's system-call count and its square.
WITH merged AS (
    SELECT 'normal1' AS source, * FROM trace_normal1
    UNION ALL BY NAME SELECT 'normal2' AS source, * FROM trace_normal2
    UNION ALL BY NAME SELECT 'bug1' AS source, * FROM trace_bug1
)
SELECT source, _c0, CAST(n_syscall AS BIGINT) AS n_syscall, CAST(n_syscall AS BIGINT) * CAST(n_syscall AS BIGINT) AS squared
FROM merged
