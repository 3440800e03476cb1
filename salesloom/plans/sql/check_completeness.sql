WITH exp(dimension, expected) AS (VALUES ('format', 13), ('class', 65), ('subclass', 173), ('department', 12), ('genre', 80)),
st AS (SELECT e.dimension, e.expected,
              (SELECT COUNT(*) FROM dw_lookups l WHERE l.dimension = e.dimension) AS rows,
              (SELECT COUNT(*) FROM dw_lookups l WHERE l.dimension = e.dimension AND (l.id IS NULL OR l.value IS NULL)) AS nulls
       FROM exp e)
SELECT 'row_count' AS check_name, 'dim_' || dimension AS table_name, CAST(expected AS BIGINT) AS expected,
       CAST(rows AS BIGINT) AS actual, rows = expected AS passed FROM st
UNION ALL
SELECT 'null_members', 'dim_' || dimension, 0, nulls, nulls = 0 FROM st
