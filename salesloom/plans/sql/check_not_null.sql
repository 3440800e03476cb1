WITH u AS (SELECT COUNT(*) AS n FROM dw_products
           WHERE sku IS NULL OR name IS NULL OR typeID IS NULL OR formatID IS NULL OR classID IS NULL
              OR subclassID IS NULL OR departmentID IS NULL OR genreID IS NULL)
SELECT 'products_not_null' AS check_name, 'dim_products' AS table_name, CAST(0 AS BIGINT) AS expected,
       CAST(n AS BIGINT) AS actual, n = 0 AS passed FROM u
