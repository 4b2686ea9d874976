-- Keyed draw u and part of every merged row.
WITH merged AS (
    SELECT 'normal1' AS source, * FROM trace_normal1
    UNION ALL BY NAME SELECT 'normal2' AS source, * FROM trace_normal2
    UNION ALL BY NAME SELECT 'bug1' AS source, * FROM trace_bug1
)
SELECT source, _c0, CAST(('0x' || substr(md5('1234:' || source || ':' || _c0), 1, 8)) AS BIGINT) / 4294967296.0 AS u,
       CASE WHEN CAST(('0x' || substr(md5('1234:' || source || ':' || _c0), 1, 8)) AS BIGINT) / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS part
FROM merged
