WITH s AS (SELECT COUNT(*) AS n FROM (SELECT sku FROM dw_products WHERE sku IS NOT NULL GROUP BY sku HAVING COUNT(*) > 1)),
     t AS (SELECT COUNT(*) AS n FROM (SELECT value FROM dw_lookups WHERE dimension = 'type' AND value IS NOT NULL GROUP BY value HAVING COUNT(*) > 1))
SELECT 'unique_sku' AS check_name, 'dim_products' AS table_name, CAST(0 AS BIGINT) AS expected,
       CAST(n AS BIGINT) AS actual, n = 0 AS passed FROM s
UNION ALL
SELECT 'unique_type', 'dim_type', 0, n, n = 0 FROM t
