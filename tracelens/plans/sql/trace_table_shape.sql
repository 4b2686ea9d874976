-- Row and column counts (without _c0) of each export and of their merge.
SELECT 'normal1' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 7 AS column_count FROM trace_normal1
UNION ALL SELECT 'normal2', CAST(count(*) AS BIGINT), 7 FROM trace_normal2
UNION ALL SELECT 'bug1', CAST(count(*) AS BIGINT), 11 FROM trace_bug1
UNION ALL SELECT 'merged', CAST((SELECT count(*) FROM trace_normal1) + (SELECT count(*) FROM trace_normal2)
                               + (SELECT count(*) FROM trace_bug1) AS BIGINT), 12
