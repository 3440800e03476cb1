SELECT f.id, p.name, f.quantitySold, f.salePrice, f.totalPrice
FROM dw_fact_sales f JOIN dw_products p ON f.sku = p.sku
ORDER BY f.salePrice DESC NULLS LAST, f.id, p.name NULLS FIRST
