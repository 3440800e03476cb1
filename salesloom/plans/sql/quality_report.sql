SELECT * FROM (
SELECT 'not_empty' AS check_name, 'fact_sales' AS table_name, CAST(0 AS BIGINT) AS expected,
       CAST(COUNT(*) AS BIGINT) AS actual, COUNT(*) > 0 AS passed FROM dw_fact_sales
UNION ALL
SELECT 'not_empty', 'dim_products', 0, COUNT(*), COUNT(*) > 0 FROM dw_products
)
UNION ALL
SELECT * FROM (
WITH s AS (SELECT COUNT(*) AS n FROM (SELECT sku FROM dw_products WHERE sku IS NOT NULL GROUP BY sku HAVING COUNT(*) > 1)),
     t AS (SELECT COUNT(*) AS n FROM (SELECT value FROM dw_lookups WHERE dimension = 'type' AND value IS NOT NULL GROUP BY value HAVING COUNT(*) > 1))
SELECT 'unique_sku' AS check_name, 'dim_products' AS table_name, CAST(0 AS BIGINT) AS expected,
       CAST(n AS BIGINT) AS actual, n = 0 AS passed FROM s
UNION ALL
SELECT 'unique_type', 'dim_type', 0, n, n = 0 FROM t
)
UNION ALL
SELECT * FROM (
WITH u AS (SELECT COUNT(*) AS n FROM dw_products p
           WHERE p.sku IS NULL OR NOT EXISTS (SELECT 1 FROM dw_fact_sales f WHERE f.sku = p.sku))
SELECT 'products_sold' AS check_name, 'dim_products' AS table_name, CAST(0 AS BIGINT) AS expected,
       CAST(n AS BIGINT) AS actual, n = 0 AS passed FROM u
)
UNION ALL
SELECT * FROM (
WITH u AS (SELECT COUNT(*) AS n FROM dw_products
           WHERE sku IS NULL OR name IS NULL OR typeID IS NULL OR formatID IS NULL OR classID IS NULL
              OR subclassID IS NULL OR departmentID IS NULL OR genreID IS NULL)
SELECT 'products_not_null' AS check_name, 'dim_products' AS table_name, CAST(0 AS BIGINT) AS expected,
       CAST(n AS BIGINT) AS actual, n = 0 AS passed FROM u
)
UNION ALL
SELECT * FROM (
WITH exp(dimension, expected) AS (VALUES ('format', 13), ('class', 65), ('subclass', 173), ('department', 12), ('genre', 80)),
st AS (SELECT e.dimension, e.expected,
              (SELECT COUNT(*) FROM dw_lookups l WHERE l.dimension = e.dimension) AS rows,
              (SELECT COUNT(*) FROM dw_lookups l WHERE l.dimension = e.dimension AND (l.id IS NULL OR l.value IS NULL)) AS nulls
       FROM exp e)
SELECT 'row_count' AS check_name, 'dim_' || dimension AS table_name, CAST(expected AS BIGINT) AS expected,
       CAST(rows AS BIGINT) AS actual, rows = expected AS passed FROM st
UNION ALL
SELECT 'null_members', 'dim_' || dimension, 0, nulls, nulls = 0 FROM st
)
