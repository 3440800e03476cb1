SELECT sku, CAST(COUNT(*) AS BIGINT) AS sales FROM dw_fact_sales GROUP BY sku
