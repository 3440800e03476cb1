WITH prod AS (
  SELECT sku, departmentID FROM (
    SELECT sku, departmentID, ROW_NUMBER() OVER (PARTITION BY sku
      ORDER BY priceUpdateDate DESC NULLS LAST, departmentID NULLS LAST, genreID NULLS LAST) AS rn
    FROM dw_products) WHERE rn = 1),
dept AS (SELECT id, MIN(value) AS department FROM dw_lookups WHERE dimension = 'department' GROUP BY id)
SELECT strftime(d.saleDate, '%Y-%m') AS month, dept.department,
       CAST(COUNT(*) AS BIGINT) AS sales, CAST(SUM(f.quantitySold) AS BIGINT) AS quantity,
       CAST(SUM(CAST(f.totalPrice AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM dw_fact_sales f
LEFT JOIN dw_dates d ON f.dateID = d.dateID
LEFT JOIN prod ON f.sku = prod.sku
LEFT JOIN dept ON prod.departmentID = dept.id
GROUP BY 1, 2
