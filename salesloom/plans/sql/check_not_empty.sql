SELECT 'not_empty' AS check_name, 'fact_sales' AS table_name, CAST(0 AS BIGINT) AS expected,
       CAST(COUNT(*) AS BIGINT) AS actual, COUNT(*) > 0 AS passed FROM dw_fact_sales
UNION ALL
SELECT 'not_empty', 'dim_products', 0, COUNT(*), COUNT(*) > 0 FROM dw_products
