SELECT f.sku, p.name, c.customerName,
       CAST(SUM(CAST(f.totalPrice AS DECIMAL(18,2))) AS DOUBLE) AS total
FROM dw_fact_sales f
JOIN dw_products p ON f.sku = p.sku
JOIN dw_customers c ON f.customerID = c.customerID
GROUP BY f.sku, p.name, c.customerName
ORDER BY total DESC NULLS LAST, f.sku NULLS FIRST, p.name NULLS FIRST, c.customerName NULLS FIRST
LIMIT 100
