WITH u AS (SELECT COUNT(*) AS n FROM dw_products p
           WHERE p.sku IS NULL OR NOT EXISTS (SELECT 1 FROM dw_fact_sales f WHERE f.sku = p.sku))
SELECT 'products_sold' AS check_name, 'dim_products' AS table_name, CAST(0 AS BIGINT) AS expected,
       CAST(n AS BIGINT) AS actual, n = 0 AS passed FROM u
