SELECT f.sku, CAST(SUM(f.quantitySold) AS BIGINT) AS quantitySold
FROM dw_fact_sales f JOIN dw_products p ON f.sku = p.sku
GROUP BY f.sku
ORDER BY quantitySold DESC NULLS LAST, f.sku
