SELECT p.sku, p.name
FROM dw_products p
WHERE p.sku IS NULL OR NOT EXISTS (SELECT 1 FROM dw_fact_sales f WHERE f.sku = p.sku)
