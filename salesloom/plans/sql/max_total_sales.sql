SELECT p.name, f.totalPrice
FROM dw_fact_sales f JOIN dw_products p ON f.sku = p.sku
WHERE f.totalPrice = (SELECT MAX(totalPrice) FROM dw_fact_sales)
ORDER BY f.id, p.name NULLS FIRST
LIMIT 5
